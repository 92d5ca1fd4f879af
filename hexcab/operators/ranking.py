"""Ordering helpers: top-k lists and a distributed global rank.

``top_k`` plans as TakeOrderedAndProject: every task keeps its own k best
rows and only those reach the final merge, so the cost does not grow with the
number of groups.  ``global_rank`` numbers all rows of a large table without
moving them into one task: a range-partitioned sort, a per-partition count
(one row per partition), and a running offset added back to each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path


def popularity_order(count_col: str, key: str) -> list[Column]:
    """Count descending, then key ascending with NULL last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, count_col: str, key: str, k: int = 5) -> DataFrame:
    """The k largest groups by count, ties broken by key (NULL last)."""
    return df.orderBy(*popularity_order(count_col, key)).limit(k)


def rank_rows(df: DataFrame, count_col: str, key: str, out: str = "rank") -> DataFrame:
    """Number a short list 1..n in popularity order.  Use after ``top_k``:
    the window has no partition, so it must only ever see k rows."""
    w = Window.orderBy(*popularity_order(count_col, key))
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def top_k_per_group(df: DataFrame, group: str, count_col: str, key: str, k: int = 5, out: str = "rank") -> DataFrame:
    """The k largest groups within each value of ``group`` (NULL a value).

    A ranking window partitioned by ``group`` and filtered to rank <= k; Spark
    inserts a per-task group limit before the shuffle, so only k rows per
    group and task move.
    """
    w = Window.partitionBy(group).orderBy(*popularity_order(count_col, key))
    return df.withColumn(out, F.row_number().over(w).cast("long")).where(F.col(out) <= k)


def global_rank(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` with no single-task step."""
    ordered = df.orderBy(*order).withColumns({
        "_gr_part": F.spark_partition_id(),
        "_gr_pos": F.monotonically_increasing_id(),
    })
    ordered = ordered.withColumn("_gr_pos", F.col("_gr_pos") - F.shiftleft(F.col("_gr_part").cast("long"), 33))
    # The rows are read twice, for the sizes and for the ranks: store them, so
    # that both see the same partitions.
    path = fresh_path(df.sparkSession, "ranked")
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.parquet(path)
    sizes = ordered.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_n"))
    # One row per partition: a running sum over it is cheap and bounded.
    offsets = sizes.withColumn(
        "_gr_off",
        F.sum("_gr_n").over(Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_gr_part", F.coalesce("_gr_off", F.lit(0)).alias("_gr_off"))
    ranked = ordered.join(F.broadcast(offsets), "_gr_part")
    return ranked.withColumn(out, (F.col("_gr_off") + F.col("_gr_pos") + 1).cast("long")).drop(
        "_gr_part", "_gr_pos", "_gr_off"
    )
