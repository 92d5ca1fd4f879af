"""Exact duplicates by content-defined chunk recipes.

A text without its white space is cut into chunks at punctuation, so that the
cuts depend on the content alone.  Its recipe is the ordered list of chunk
identifiers; texts are equal when their recipes are.  Only recipes are
compared and moved, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import SPACE_CLASS, read_documents, stored

# A chunk ends at the first punctuation mark after 2,048 characters, or after 8,192.
CHUNK_PATTERN = r"(?s).{2047,8191}?[.,;:!?]|.{1,8192}"


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """doc_id, n_chars, text_sha256 and chunks (short and full identifier) of each text."""
    text = F.coalesce("text", F.lit(""))
    bare = documents.select("doc_id", F.length(text).cast("long").alias("n_chars"),
                            F.regexp_replace(text, SPACE_CLASS + "+", "").alias("bare"))
    chunks = F.transform(F.regexp_extract_all("bare", F.lit(CHUNK_PATTERN), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("short"), F.sha2(c, 256).alias("full")))
    return bare.select("doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), chunks.alias("chunks"))


def chunk_store(recipes: DataFrame) -> DataFrame:
    """The distinct chunks and how often each is used."""
    return recipes.select(F.explode("chunks").alias("chunk")).groupBy("chunk.short", "chunk.full").agg(F.count("*").alias("uses"))


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal when white space is ignored.

    Returns one row per document: doc_id, keep_id (the longest original text,
    then the smallest doc_id, stays), group_size, kept and text_sha256 of the
    text without white space.  A missing text is empty; all empty texts are
    equal.  Rows that repeat a doc_id share its fate; a row without doc_id
    stays only if its group has no row with one.
    """
    recipes = stored(chunk_recipes(documents), "recipes")
    # Short identifiers serve once the store shows that each names one chunk.
    # Equal recipes then mean equal texts.
    unclear = chunk_store(recipes).groupBy("short").count().where("count > 1")
    identifier = "full" if not unclear.isEmpty() else "short"
    listed = recipes.select("doc_id", "n_chars", "text_sha256", F.col(f"chunks.{identifier}").alias("recipe"))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = listed.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("recipe", F.col("best.doc_id").alias("keep_id"), "group_size")
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark, folder: str) -> DataFrame:
    """Exact-duplicate groups of the ``documents`` table in ``folder``."""
    return exact_duplicate_groups(read_documents(spark, folder))
