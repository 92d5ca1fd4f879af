"""Find personal data with patterns and a classifier learned without labels.

Strict rules give base spans of e-mail addresses, IP addresses, card numbers
and phone numbers.  They miss numbers that stand next to each other, because
the longest match is then no valid number.  So each looser candidate is judged
by labelers: its format, its checksum or length, a gazetteer of prefixes, the
words before it and what touches it.  Expectation-maximisation over all
candidates tells how reliable each labeler is, without any labelled text.  Its
verdicts train a classifier on the candidate's own shape, and what that
accepts with confidence is added to the base spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import read_documents, stored

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters starts or the last match ended,
# and repetitions give nothing back: long runs are read once, not once for
# each of their characters.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = {
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9])",
}
# What a text must contain to be searched at all.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# First digits of payment cards, and calling codes of regions.
CARD_PREFIX = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CARD_WORDS = r"(?i)(?:card|visa|credit|debit|account|pay)[^.\n]{0,16}$"
PHONE_WORDS = r"(?i)(?:call|phone|tel|fax|mobile|cell|contact|reach)[^.\n]{0,16}$"
OTHER_NUMBERS = r"(?i)(?:isbn|order|invoice|serial|version|item|part|no\.?|#)[:\x20]{0,2}$"

LABELERS = ("format", "checked", "gazetteer", "context", "alone")
CONFIDENCE = 0.95
_ROUNDS = 50


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    """The rule that a match of a kind must meet."""
    digits = _digits(text)
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, needed: str) -> Column:
    """All matches as (start, end, text), in characters.

    Their places follow from the lengths of the matches and of the text
    between them.
    """
    nothing = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(needed), found).otherwise(nothing)


def _votes(kind: str, text: Column, span: Column) -> Column:
    """Votes of the labelers on a candidate: 1 for, -1 against, 0 for none; and its shape."""
    said, digits = span["text"], _digits(span["text"])
    before = F.substring(text, F.greatest(F.lit(1), span["start"] - 31), F.least(span["start"], F.lit(32)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    words, known = (CARD_WORDS, digits.rlike(CARD_PREFIX)) if kind == "card" else (PHONE_WORDS, said.rlike(CALLING_CODE))
    grouped = said.rlike(r"^[0-9]{16}$|^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$" if kind == "card" else r"\([0-9]{3}\)[\x20]?[0-9]{3}-[0-9]{4}$|(?:[\x20.-][0-9]{2,4}){3}$")
    touched = before.rlike(r"[\p{L}0-9_=/#-]$") | after.rlike(r"[\p{L}0-9_=/@]")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    vote(grouped, F.lit(False)).alias("format"), vote(_valid(kind, said), F.lit(True)).alias("checked"),
                    vote(known, F.lit(True)).alias("gazetteer"), vote(before.rlike(words), before.rlike(OTHER_NUMBERS)).alias("context"),
                    vote(~touched, F.lit(True)).alias("alone"),
                    F.length(digits).alias("digits"), F.regexp_replace(F.regexp_replace(said, "[0-9]+", "9"), r"\x20", "_").alias("shape"))


def scan(documents: DataFrame) -> DataFrame:
    """Base spans and judged candidates of each text, which is read once."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"))

    def base(order: int, kind: str) -> Column:
        valid = F.filter(matches(F.col("text"), BASE_PATTERNS[kind], NEEDED[kind]), lambda s: _valid(kind, s["text"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end")))

    def judged(kind: str) -> Column:
        return F.transform(matches(F.col("text"), CANDIDATE_PATTERNS[kind], NEEDED[kind]), lambda s: _votes(kind, F.col("text"), s))

    bases = [base(order, kind) for order, kind in enumerate(KINDS)]
    candidates = [judged(kind) for kind in CANDIDATE_PATTERNS]
    return rows.select("doc_id", F.concat(*bases).alias("base"), F.concat(*candidates).alias("candidates"))


def labeler_reliability(patterns: list[dict]) -> list[float]:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    A pattern holds a vote for each labeler and how often it occurs.  Labelers
    are taken to err independently; those that agree with the others gain
    weight, round by round.
    """
    belief = [min(0.9, max(0.1, 0.5 + sum(p[name] for name in LABELERS) / 8)) for p in patterns]
    for _ in range(_ROUNDS):
        weights = [[b * p["count"] for b, p in zip(belief, patterns)], [(1 - b) * p["count"] for b, p in zip(belief, patterns)]]
        totals = [sum(w) + 1 for w in weights]
        rates = [{(name, v): (sum(w for w, p in zip(ws, patterns) if p[name] == v) + 0.5) / (total + 0.5)
                  for name in LABELERS for v in (-1, 0, 1)} for ws, total in zip(weights, totals)]
        prior = math.log(totals[0] / totals[1])
        odds = [prior + sum(math.log(rates[0][name, p[name]] / rates[1][name, p[name]]) for name in LABELERS) for p in patterns]
        belief = [1 / (1 + math.exp(-max(-30, min(30, x)))) for x in odds]
    return belief


def accepted_shapes(scanned: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """(kind, shape, checked) that the span classifier accepts.

    Candidates are summed by vote pattern and shape before anything leaves the
    tasks.  The patterns allow for few combinations of shape and votes.
    """
    spans = scanned.select(F.explode("candidates").alias("c")).select("c.*")
    table = [row.asDict() for row in spans.groupBy("kind", "shape", "digits", *LABELERS).count().collect()]
    patterns: dict[tuple, int] = {}
    for row in table:
        key = tuple(row[name] for name in LABELERS)
        patterns[key] = patterns.get(key, 0) + row["count"]
    keys = list(patterns)
    belief = dict(zip(keys, labeler_reliability([dict(zip(LABELERS, k), count=patterns[k]) for k in keys]))) if keys else {}
    # Naive Bayes on the span's own shape, length and check, from the expected labels.
    features = ("shape", "digits", "checked", "alone")
    good, bad = {}, {}
    total = [1.0, 1.0]
    for row in table:
        p = belief[tuple(row[name] for name in LABELERS)]
        total[0] += p * row["count"]
        total[1] += (1 - p) * row["count"]
        for name in features:
            key = (row["kind"], name, row[name])
            good[key] = good.get(key, 0.5) + p * row["count"]
            bad[key] = bad.get(key, 0.5) + (1 - p) * row["count"]
    rows = set()
    for row in table:
        odds = math.log(total[0] / total[1]) + sum(
            math.log(good[row["kind"], f, row[f]] / total[0]) - math.log(bad[row["kind"], f, row[f]] / total[1]) for f in features)
        if odds > math.log(confidence / (1 - confidence)) and row["checked"] == 1:
            rows.add((row["kind"], *(row[f] for f in features)))
    return scanned.sparkSession.createDataFrame(sorted(rows), "kind string, shape string, digits int, checked int, alone int")


def personal_data_spans(documents: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Personal data in each text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (base spans), base and
    spans: arrays of (start, order, end), order being the kind's place in
    ``KINDS``, start and end in characters, end exclusive.  ``spans`` adds what
    the classifier accepts where no base span lies.  A missing text is empty.
    """
    scanned = stored(scan(documents), "candidates")
    accepted = [F.concat_ws("|", "kind", "shape", "digits", "checked", "alone")]
    shapes = [row[0] for row in accepted_shapes(scanned, confidence).select(*accepted).collect()]
    allowed = F.array(*map(F.lit, shapes)) if shapes else F.array().cast("array<string>")

    def fits(c: Column) -> Column:
        name = F.concat_ws("|", c["kind"], c["shape"], c["digits"].cast("string"), c["checked"].cast("string"), c["alone"].cast("string"))
        free = ~F.exists("base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"]))
        return F.array_contains(allowed, name) & free

    order = F.array(*map(F.lit, KINDS))
    added = F.transform(F.filter("candidates", fits), lambda c: F.struct(
        c["start"].alias("start"), (F.array_position(order, c["kind"]) - 1).cast("int").alias("order"), c["end"].alias("end")))

    def count(order: int) -> Column:
        return F.size(F.filter("base", lambda b: b["order"] == order)).cast("long").alias(f"n_{KINDS[order]}")

    counts = [count(order) for order in range(len(KINDS))]
    return scanned.select("doc_id", *counts, F.sort_array("base").alias("base"), F.sort_array(F.concat("base", added)).alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table in ``folder``, spans as kind:start:end."""
    found = personal_data_spans(read_documents(spark, folder))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
