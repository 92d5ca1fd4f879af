"""Address filter: rules, and the character models against a plain version.  All addresses are made up for the test."""

import collections
import math
import random

import pytest

SCHEMA = "page_id long, url string, host string, score double, text string"
RULES = [("allow", "good.example/"), ("block", "bad.example/"), ("allow", "bad.example/help"), ("allow", "net/")]


def plain_ratio(texts, text, context=5):
    """texts: {verdict: list of texts}; sum over the characters of ``text`` and its end."""
    sides = {}
    characters = {c for t in texts["all"] for c in t + "\u0002"}
    for side in ("allow", "block"):
        followers = collections.defaultdict(collections.Counter)
        for t in texts[side]:
            padded = "\u0001" * context + t + "\u0002"
            for i in range(context, len(padded)):
                for size in range(context + 1):
                    followers[padded[i - size:i]][padded[i]] += 1
        total, padded = 0.0, "\u0001" * context + text + "\u0002"
        for i in range(context, len(padded)):
            p = 1 / (len(characters) + 1)
            for size in range(context + 1):
                seen = followers.get(padded[i - size:i])
                if seen:
                    p = (seen[padded[i]] + len(seen) * p) / (sum(seen.values()) + len(seen))
            total += math.log(p)
        sides[side] = total
    return (sides["allow"] - sides["block"]) / (len(text) + 1)


@pytest.fixture(scope="module")
def addresses():
    pick = random.Random(4)
    good, bad = ["garden", "library", "school", "museum"], ["casino", "winbig", "pills", "jackpot"]
    rows = [f"https://{pick.choice(good)}{i}.good.example/{pick.choice(good)}/{i}?x=1" for i in range(120)]
    rows += [f"http://{pick.choice(bad)}{i}.bad.example/{pick.choice(bad)}/{i}#top" for i in range(120)]
    rows += [f"http://{pick.choice(good)}-{pick.choice(good)}.test/{pick.choice(good)}" for _ in range(30)]
    rows += [f"http://{pick.choice(bad)}-{pick.choice(bad)}.test/{pick.choice(bad)}" for _ in range(30)]
    return rows


def test_splitting_and_rules(spark):
    from hexcab.llm.url_filter import judge_addresses

    urls = {None: ("", "", None), "": ("", "", None), "no address": ("", "", None), "HTTP://A.Good.Example/Path?q=1": ("a.good.example", "/Path", "good.example/"),
            "http://good.example": ("good.example", "", None), "http://verygood.example/x": ("verygood.example", "/x", None),
            "http://x.bad.example/helpful#a/b": ("x.bad.example", "/helpful", "bad.example/help"), "x://É.NET/a\nb://c?": ("É.net", "/a\nb://c", "net/"),
            "http://bad.example?/help": ("bad.example", "", None), "http://bad.example/hel": ("bad.example", "/hel", "bad.example/")}
    pages = spark.createDataFrame([(i, u, "x", 1.0, "y") for i, u in enumerate(urls)], SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_addresses(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_addresses(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_addresses(pages, []).collect()} == {"allow"}


def test_scores_match_plain_models(spark, addresses, monkeypatch):
    from pyspark.sql import functions as F

    from hexcab.llm import url_filter

    # With few common n-grams, both ways to look them up are used.
    monkeypatch.setattr(url_filter, "COMMON_GRAMS", 200)
    long_one = "http://long.test/" + "garden/" * 3000
    pages = spark.createDataFrame([(i, u, "x", 1.0, "y") for i, u in enumerate(addresses + addresses[-5:] + [long_one])], SCHEMA)
    got = url_filter.judge_addresses(pages, RULES).withColumn("text", F.concat("host", "path")).withColumn(
        "judging", F.pmod(F.xxhash64("text"), F.lit(url_filter.JUDGING_SHARE)) == 0).collect()
    texts = {side: sorted({r.text for r in got if r.rule and r.verdict == side and not r.judging}) for side in ("allow", "block")}
    texts["all"] = {r.text for r in got}
    for r in got:
        if r.rule:
            assert r.score is None
        elif r.page_id % 7 == 0 or r.page_id >= 300:
            assert r.score == pytest.approx(plain_ratio(texts, r.text), abs=1e-9)
    # Addresses without a rule are told apart by their words.
    assert all(r.verdict == ("allow" if 240 <= r.page_id < 270 else "block") for r in got if 240 <= r.page_id < 300)
