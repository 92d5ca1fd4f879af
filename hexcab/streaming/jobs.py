"""Runnable streaming jobs over a folder of trip tables.

Each job reads the files of ``green_trips`` as a stream, processes all that
have arrived, and returns its result table.  ``work`` names the folder for
progress and results: started again with the same one, a job goes on where it
stopped and reads only files that are new.  Without it, a job starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path
from ..sources.tables import stream_table
from . import trips


def _totals(spark: SparkSession, sf_dir: str, count_batch: Callable[[DataFrame], DataFrame], work: str | None) -> DataFrame:
    work = work or fresh_path(spark, "stream")
    trips.run_totals(stream_table(spark, sf_dir, "green_trips"), count_batch, f"{work}/totals", f"{work}/checkpoint")
    return trips.read_totals(spark, f"{work}/totals")


def stream_clean_enrich(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Valid trips with daypart and cells, appended as they arrive."""
    work = work or fresh_path(spark, "stream")
    trips.run_append(trips.clean_enrich(stream_table(spark, sf_dir, "green_trips")), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def stream_pickup_cell_counts(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Valid trips per pickup cell, up to date after each batch."""
    return _totals(spark, sf_dir, trips.pickup_cell_trips, work)


def stream_hourly_cell_counts(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Valid trips per pickup cell and clock hour, however late they arrive."""
    return _totals(spark, sf_dir, trips.hourly_cell_trips, work)


def stream_top_routes_windowed(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """The five busiest routes of each clock hour."""
    return trips.top_routes_per_hour(_totals(spark, sf_dir, trips.hourly_route_trips, work))
