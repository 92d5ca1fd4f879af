"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns where every piece of text lies
in the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexcab.llm.common import discard, read_documents, stored
from hexcab.llm.exact_duplicates import exact_duplicate_groups
from hexcab.llm.mixing import mixed_documents
from hexcab.llm.near_duplicates import near_duplicate_groups
from hexcab.llm.packing import pack_documents
from hexcab.llm.quality import judge_quality


def _by_row(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with doc_id replaced by a key that tells all rows apart.

    The key is the doc_id itself where that does, else a stored number.  Also
    returns the names of two added columns: the doc_id as it was, and the key.
    """
    named, key = (next(name for name in (base + "_" * n for n in count()) if name not in docs.columns) for base in ("named", "row_key"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        rows = docs.withColumn(key, F.col("doc_id"))
    else:
        rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    return rows.withColumns({named: F.col("doc_id"), "doc_id": F.col(key)}), named, key


def _as_before(rows: DataFrame, docs: DataFrame, named: str) -> DataFrame:
    return rows.select(*[F.col(named).alias(c) if c == "doc_id" else F.col(c) for c in docs.columns])


def _kept(docs: DataFrame, judge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``judge`` doesn't reject; it decides on each row, and can look up the ids (doc_id, named) that rows had."""
    rows, named, key = _by_row(docs)
    judged = judge(rows, rows.select("doc_id", F.col(named).alias("named")))
    rejected = judged.where("not kept").select(F.col("doc_id").alias(key))
    return _as_before(rows.join(rejected, key, "left_anti"), docs, named)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select(F.col("doc_id").alias("named"), "quality")
    return _kept(docs, lambda rows, names: judge_quality(rows, names.join(labels, "named").select("doc_id", "quality")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, lambda rows, names: exact_duplicate_groups(rows))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _kept(docs, lambda rows, names: near_duplicate_groups(rows))


def balanced_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, some of them twice."""
    rows, named, _ = _by_row(docs)
    return _as_before(mixed_documents(rows), docs, named)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenized pieces with their place in full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", balanced_documents),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for place, (name, stage) in enumerate(STAGES):
        kept = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        if place:
            discard(docs)
        docs = kept
    return docs
