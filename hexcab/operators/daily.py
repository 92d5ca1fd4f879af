"""Daily-table checks: rows per day and export/reload comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_range(df_like: DataFrame, first_day: str, days: int) -> DataFrame:
    """One row per day of [first_day, first_day + days - 1]."""
    spark = df_like.sparkSession
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.date_add(F.to_date(F.lit(first_day)), days - 1)))
        .alias("pickup_date")
    )


def shard_name(day) -> F.Column:
    return F.concat(F.lit("taxi_"), F.date_format(day, "yyyyMMdd"))


def shard_row_counts(shards: DataFrame, first_day: str, days: int) -> DataFrame:
    """Rows of each daily table for every day in the range, 0 when absent."""
    wanted = day_range(shards, first_day, days).withColumn("shard", shard_name(F.col("pickup_date")))
    counts = shards.join(wanted.select("shard"), "shard", "left_semi").groupBy("shard").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    out = wanted.join(counts, "shard", "left")
    return out.select("pickup_date", "shard", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def widen_integers(df: DataFrame) -> DataFrame:
    """Every integer column as a 64-bit float; names, order, other types kept."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.IntegralType) else F.col(f.name)
        for f in df.schema.fields
    ])


def compare_by_day(source: DataFrame, loaded: DataFrame, columns: list[str]) -> DataFrame:
    """Per pickup day: source rows, loaded rows and rows on one side only.

    Multisets are compared with EXCEPT ALL on every column plus the day, so
    NULL matches NULL and NaN matches NaN.
    """
    src = widen_integers(source.select(*columns)).withColumn("pickup_date", F.to_date("pickup_datetime"))
    day = F.to_date(F.regexp_extract("shard", r"taxi_([0-9]{8})", 1), "yyyyMMdd")
    got = loaded.select(day.alias("pickup_date"), *columns)
    got = got.select(*columns, "pickup_date")
    src_n = src.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("source_rows"))
    got_n = got.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("loaded_rows"))
    only = src.exceptAll(got).unionByName(got.exceptAll(src))
    miss = only.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("mismatched_rows"))
    out = src_n.join(got_n, "pickup_date", "full").join(miss, "pickup_date", "left")
    return out.select(
        "pickup_date",
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("mismatched_rows", F.lit(0)).cast("long").alias("mismatched_rows"),
    )


# SQL statement of shard_row_counts(first_day='2014-02-26', days=10) over a
# ``trip_shards`` view.
SHARD_ROW_COUNTS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS pickup_date
  FROM range(TIMESTAMP '2014-02-26', TIMESTAMP '2014-03-08', INTERVAL 1 DAY) t(d)),
counts AS (SELECT shard, count(*) AS n FROM trip_shards GROUP BY shard)
SELECT pickup_date, 'taxi_' || strftime(pickup_date, '%Y%m%d') AS shard, coalesce(n, 0) AS row_count
FROM days LEFT JOIN counts ON counts.shard = 'taxi_' || strftime(pickup_date, '%Y%m%d')
"""
