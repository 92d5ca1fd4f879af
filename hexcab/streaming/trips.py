"""Structured Streaming jobs over arriving trip records and landed files.

Counting streams keep their counts in a table instead of Spark's state store.
``foreachBatch`` adds each micro-batch to the totals before it and stores the
new totals.  No count is ever released, so a record that arrives days late
still lands in its hour.

Progress (which input has been read) lives in the query's checkpoint folder,
so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.trips import clock_hour, route
from ..operators import cleaning, enrichment
from ..operators.ranking import top_k_per_group
from ..sources import landing
from ..sources.exports import path_exists


def clean_enrich(stream: DataFrame, keep: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Clean and enrich arriving records; stateless, one row per clean row."""
    return enrichment.enrich_trips(cleaning.clean_trips(stream, keep), keep=keep)


def run_append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append all rows that have arrived to a Parquet table; exactly once per row."""
    (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(sink).awaitTermination())


def _each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def _write_batch(df: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Store a batch's rows as its own partition; a repeated batch replaces it."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch").parquet(path))


# ---- running counts ------------------------------------------------------------------

def run_totals(stream: DataFrame, count_batch: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Keep the sums of ``trips`` over all batches, per value of the other
    columns of ``count_batch(batch)``, up to date at ``table``.

    Two copies take turns: a batch reads the totals before it from one and
    replaces the other.  So a batch that is repeated after a failure starts
    from the same totals and counts nothing twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = count_batch(batch)
        keys = [c for c in totals.columns if c != "trips"]
        before = f"{table}/{(batch_id + 1) % 2}"
        if batch_id > 0 and path_exists(batch.sparkSession, before):
            totals = totals.unionByName(batch.sparkSession.read.parquet(before).drop("batch"))
            totals = totals.groupBy(*keys).agg(F.sum("trips").alias("trips"))
        totals.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{table}/{batch_id % 2}")

    _each_batch(stream, write, checkpoint)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals that :func:`run_totals` stored last."""
    copies = [f"{table}/{n}" for n in (0, 1) if path_exists(spark, f"{table}/{n}/_SUCCESS")]
    both = spark.read.parquet(*copies)
    return both.where(F.col("batch") == both.select(F.max("batch")).scalar()).drop("batch")


def pickup_cell_trips(batch: DataFrame) -> DataFrame:
    return clean_enrich(batch, keep=()).groupBy("pickup_hexagon").agg(F.count(F.lit(1)).alias("trips"))


def hourly_cell_trips(batch: DataFrame) -> DataFrame:
    rows = clean_enrich(batch, keep=()).where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy("pickup_hexagon", clock_hour("pickup_datetime").alias("window_start")).agg(F.count(F.lit(1)).alias("trips"))


def hourly_route_trips(batch: DataFrame) -> DataFrame:
    rows = clean_enrich(batch, keep=()).where(F.col("pickup_datetime").isNotNull())
    rows = rows.withColumn("route", route()).where(F.col("route").isNotNull())
    return rows.groupBy(clock_hour("pickup_datetime").alias("window_start"), "route").agg(F.count(F.lit(1)).alias("trips"))


def top_routes_per_hour(totals: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(totals, "window_start", "trips", "route", k).select("window_start", "rank", "route", "trips")


# ---- lateness ------------------------------------------------------------------------

def late_record_monitor(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Per batch: how far its records lag the newest pickup seen before it.

    The newest pickup of all earlier batches is read back from the monitor's
    own table (one small row per batch), so the measure survives restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = None
        if path_exists(spark, sink):
            earlier = spark.read.parquet(sink).where(F.col("batch") < batch_id)
            seen = earlier.agg(F.max("newest_pickup").cast("string")).first()[0]
        # As text the time keeps its clock reading in any session time zone.
        newest_before = F.lit(seen).cast("timestamp_ntz")
        lag = F.timestamp_diff("SECOND", F.col("pickup_datetime"), newest_before) / 60.0
        stats = batch.where(F.col("pickup_datetime").isNotNull()).agg(
            F.count(F.lit(1)).alias("records"),
            F.max("pickup_datetime").alias("newest_pickup"),
            F.count(F.when(lag > 0, 1)).alias("late_records"),
            F.max(F.when(lag > 0, lag)).alias("max_minutes_late"),
            F.avg(F.when(lag > 0, lag)).alias("avg_minutes_late"),
        )
        _write_batch(stats.select(F.lit(batch_id).cast("long").alias("batch_id"), "*", newest_before.alias("newest_before")), batch_id, sink)

    _each_batch(stream, write, checkpoint)


# ---- landed files --------------------------------------------------------------------

def ingest_files(spark: SparkSession, folder: str, fields: DataFrame, tables: str, quarantine: str, checkpoint: str) -> None:
    """Load the daily CSV files that have landed in ``folder``, each file once.

    Good lines are appended to the daily tables (partitioned by shard), bad
    ones to the quarantine table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        good, rejected = landing.loaded_shards(landing.numbered_lines(batch), fields)
        _write_batch(good, batch_id, tables, "shard")
        _write_batch(rejected, batch_id, quarantine)

    _each_batch(landing.open_landed_files(spark.readStream, folder), write, checkpoint)
