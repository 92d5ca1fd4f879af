"""Stages of the corpus pipeline on rows with repeated ids, missing values and clashing column names."""

import collections
import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, named int"


def words(seed, count):
    picked = random.Random(seed)
    return " ".join(picked.choice("tree house river green walks slowly under bridge".split()) + str(picked.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    # One id stands for two texts, some rows have none, and some are repeated whole.
    texts = [(n % 50 if n % 9 else None, words(n, 40), "en", f"s{n % 3}", f"key{n}", n) for n in range(90)]
    return texts + texts[:4] + [(None, None, None, None, None, None), (3, "", "en", "s1", None, 7)]


def test_every_stage_takes_and_returns_rows(spark, rows, tmp_path):
    from corpus_pipeline import STAGES

    labels = [(n, 1) for n in range(50)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame(rows, SCHEMA)
    given = collections.Counter(rows)
    for name, stage in STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = collections.Counter(tuple(r) for r in kept.collect())
        assert found and set(found) <= set(given), name
        if "dedup" in name:
            assert len({row[1] for row in found if row[1]}) == sum(times for row, times in found.items() if row[1])
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_mix_plans_and_returns_the_same_rows(spark, rows):
    from corpus_pipeline import balanced_documents

    docs = spark.createDataFrame(rows, SCHEMA)
    taken = collections.Counter()
    for row in balanced_documents(spark, docs, "").collect():
        taken[row.source] += len(row.text.split())
    sizes = collections.Counter()
    for row in rows:
        sizes[row[3]] += len((row[1] or "").split())
    # Weights 3, 1 and 2 share 1.5 times all words, at most twice a source's own; whole documents are given.
    budget = 1.5 * sum(sizes.values())
    first = min(2 * sizes["s0"], budget / 2)
    for source, target in (("s0", first), ("s1", (budget - first) / 3), ("s2", (budget - first) * 2 / 3)):
        assert 0 <= taken[source] - target <= 40


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary file")
def test_whole_run(spark, rows, tmp_path):
    from corpus_pipeline import run

    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, 1) for n in range(50)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = run(spark, str(tmp_path)).collect()
    assert packed and all(0 < r.length <= 4096 for r in packed)
