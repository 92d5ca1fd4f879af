"""Accept or block web addresses by rules, and by how they read where no rule applies.

Addresses that a rule decides teach two models of characters, one of accepted
and one of blocked addresses.  A character's probability comes from the longest
context seen, smoothed with those of shorter contexts.  An address is accepted
when the difference of its log probabilities, divided by its length, reaches a
threshold.  The threshold is set on ruled addresses that the models haven't
seen.

The models stay tables.  Each step joins n-grams with their contexts, so a key
has at most one row for each character.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
# Characters before the one predicted.
CONTEXT = 5
# One ruled address in so many sets the threshold instead of teaching.
JUDGING_SHARE = 5
# N-grams that make up more than 1 / COMMON_GRAMS of all text are looked up in a
# broadcast table; there can't be more than COMMON_GRAMS of them.
COMMON_GRAMS = 10_000
# Scores are compared in steps of 0.01 between -20 and 20 when the threshold is set.
_STEP, _WIDEST = 0.01, 2000
_START, _END = "\u0001", "\u0002"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_address(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both are empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _ADDRESS, part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (verdict, host/path) that fits, as a struct with rule and verdict."""
    fits = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        same = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fits.append(F.when(same, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size: int, rule: string, verdict: string>")


def _grams(text: Column) -> Column:
    """Each character of a text and its end, with the characters before it."""
    padded = F.concat(F.lit(_START * CONTEXT), text, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{CONTEXT + 1}}}))."), F.lit(1))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log probability of the last character when accepted, less that when blocked.

    ``grams`` holds gram, allow and block, its counts in either kind of text.
    A context leaves to shorter ones as much weight as it has distinct
    followers; where it was never seen, the shorter ones decide alone.
    """
    levels = [grams.select("gram", "allow", "block")]
    for _ in range(CONTEXT):
        shorter = levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        levels.append(stored(shorter, "grams"))
    sides = ("allow", "block")
    seen = [part for side in sides for part in (F.coalesce(F.sum(side), F.lit(0)).alias(f"{side}_total"), F.count_if(F.col(side) > 0).alias(f"{side}_kinds"))]
    chances = None
    for size, level in enumerate(reversed(levels)):
        if chances is None:
            whole = level.agg(*seen, F.count("*").alias("kinds")).first()
            rows = level.withColumns({name: F.lit(whole[name]) for side in sides for name in (f"{side}_total", f"{side}_kinds")}
                                     | {f"{side}_lower": F.lit(1.0 / (whole.kinds + 1)) for side in sides})
        else:
            contexts = level.groupBy(F.expr(f"substring(gram, 1, {size})").alias("context")).agg(*seen)
            lower = chances.select(F.col("gram").alias("lower"), *[F.col(f"{side}_p").alias(f"{side}_lower") for side in sides])
            rows = level.withColumns({"context": F.expr(f"substring(gram, 1, {size})"), "lower": F.expr("substring(gram, 2)")})
            rows = rows.join(contexts, "context").join(lower, "lower")
        chances = rows.select("gram", *[
            F.when(F.col(f"{side}_total") > 0, (F.col(side) + F.col(f"{side}_kinds") * F.col(f"{side}_lower")) / (F.col(f"{side}_total") + F.col(f"{side}_kinds")))
            .otherwise(F.col(f"{side}_lower")).alias(f"{side}_p") for side in sides])
    return chances.select("gram", F.log(F.col("allow_p") / F.col("block_p")).alias("ratio"))


def _scores(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """(number, score) of each text: its mean ratio."""
    ratios = stored(grams.select("gram", "uses").join(gram_ratios(grams), "gram"), "ratios")
    total = ratios.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    common = F.col("uses") * COMMON_GRAMS > total
    looked = texts.select("number", F.explode(_grams(F.col("text"))).alias("gram")).join(
        F.broadcast(ratios.where(common).select("gram", "ratio")), "gram", "left")
    # Most of a text is found at once; only its other n-grams travel.
    found = stored(looked.groupBy("number").agg(F.sum("ratio").alias("found"), F.count("*").alias("length"),
                                                F.collect_list(F.when(F.col("ratio").isNull(), F.col("gram"))).alias("rest")), "found")
    rest = found.select("number", F.explode("rest").alias("gram")).join(ratios.where(~common).select("gram", "ratio"), "gram")
    rest = rest.groupBy("number").agg(F.sum("ratio").alias("more"))
    total = F.coalesce("found", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))
    return found.join(rest, "number", "left").select("number", (total / F.col("length")).alias("score"))


def best_threshold(judged: DataFrame) -> float:
    """The score from which accepting makes the fewest mistakes, as a share of each verdict; 0 without both verdicts.

    It lies halfway between the scores on either side.
    """
    step = F.greatest(F.lit(-_WIDEST), F.least(F.lit(_WIDEST), F.floor(F.col("score") / _STEP))).alias("step")
    steps = judged.groupBy(step).agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    # At most one row for each step.
    below, whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    right = (F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole)
             - F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole))
    both = (F.sum("block").over(whole) > 0) & (F.sum("allow").over(whole) > 0)
    middle = (F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step") + F.col("step")) * (_STEP / 2)
    steps = steps.select(F.when(both, right).alias("right"), middle.alias("middle")).where("right is not null")
    best = steps.orderBy(F.desc("right"), F.abs("middle"), "middle").first()
    return best.middle if best else 0.0


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``.

    A rule is a host, which stands for its subdomains too, and the start of a
    path; the longest that fits decides.  Returns page_id, host, path, rule,
    verdict (allow or block), score and threshold.  Only addresses without a
    rule have a score.  A missing url, or one without ``://``, has no host and
    nothing to judge, so it is allowed; all others are too while rules have
    given only one verdict.  An address may be of any length; repeated rows
    are judged alike and teach once.
    """
    host, path = split_address(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumns({"ruled": longest_rule(F.col("host"), F.col("path"), rules), "text": F.concat("host", "path")})
    rows = rows.select("page_id", "host", "path", "ruled.rule", "ruled.verdict", "text")
    texts = rows.where("host <> ''").groupBy("text", "verdict").agg(F.lit(1).alias("one"))
    judging = F.col("verdict").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(JUDGING_SHARE)) == 0)
    texts = stored(texts.select(F.monotonically_increasing_id().alias("number"), "text", "verdict", judging.alias("judging")), "addresses")

    teaches = ~F.col("judging")
    grams = texts.select(F.explode(_grams(F.col("text"))).alias("gram"), "verdict", "judging").groupBy("gram").agg(
        F.count("*").alias("uses"), *[F.count_if(teaches & (F.col("verdict") == side)).alias(side) for side in ("allow", "block")])
    open_texts = texts.where("verdict is null or judging")
    scores = stored(open_texts.join(_scores(open_texts, stored(grams, "grams")), "number").select("text", "verdict", "score"), "scores")
    taught = {row.verdict for row in texts.where(teaches & F.col("verdict").isNotNull()).select("verdict").distinct().collect()}
    threshold = best_threshold(scores.where("verdict is not null")) if len(taught) == 2 else float("-inf")

    scores = scores.where("verdict is null").select("text", "score")
    judged = rows.join(scores, "text", "left")
    read = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", read).alias("verdict"), "score", F.lit(threshold).alias("threshold"))


def address_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on every address of the ``pages`` table in ``folder``."""
    return judge_addresses(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
