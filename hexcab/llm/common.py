"""Helpers that several corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path

# Characters that separate words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps start from the table, so a lost executor costs no more than
    the tasks it ran, and nothing above it is computed twice.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


# Where the tables of this run lie.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once what is made of them is stored too.

    Spark deletes shuffle files when the driver's garbage collector finds their
    plans unused, so a collection frees those of the finished steps.
    """
    jvm = SparkSession.active().sparkContext._jvm
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    gc.collect()
    jvm.System.gc()


def read_documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def hash_buckets(spark) -> int:
    """How many buckets to deal rows into: some for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, group: str, bucket: str, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` before this one.

    ``bucket`` must rise with ``order``.  Buckets are summed first and their
    running totals joined back, so a group of any size is spread over as many
    tasks as it has buckets.
    """
    from pyspark.sql import Window

    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(out, total).drop("_group", "_bucket", "_start")


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of each row's text; a missing text is empty."""
    values = batch.column(column)
    for start in range(0, len(values), 256):
        for value in values.slice(start, 256).cast(pa.binary()).to_pylist():
            yield value or b""


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=None)
def odd_numbers(seed: int, count: int) -> np.ndarray:
    """``count`` fixed random odd 64-bit numbers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)
