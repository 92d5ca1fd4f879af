"""Phrase mining against plain counting."""

import collections
import random
import re

import pytest


def plain_phrases(rows, least, top):
    """rows: (text, lang) pairs."""
    sizes, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    vocabulary = ["On", "the", "river", "bank", "é", "naïve", "stone", "light", "a b", "x"] + [f"w{i}" for i in range(40)]
    weights = [8] * 10 + [1] * 40
    texts = [(" ".join(w + pick.choice(["", "", "", ",", ".\n", "\t"]) for w in pick.choices(vocabulary, weights, k=pick.randrange(200))),
              pick.choice(["en", "fr", None])) for _ in range(120)]
    return texts + [(None, "en"), ("", None), (" \t\n", "en"), ("the the the the the " * 300, "de"), ("copied passage of five words here; " * 3, "en")] + texts[:20] * 3


def test_phrases_match_plain_counting(spark, rows):
    from hexcab.llm.phrases import mine_phrases

    documents = spark.createDataFrame([(t, g, "x", 1, 2) for t, g in rows], "text string, lang string, word string, key long, count long")
    for least, top in ((30, 2000), (4, 25)):
        got = sorted(tuple(r) for r in mine_phrases(documents.repartition(3), least, top).collect())
        assert got == plain_phrases(rows, least, top)
        assert got


def test_no_documents(spark):
    from hexcab.llm.phrases import mine_phrases

    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert mine_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
