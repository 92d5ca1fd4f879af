"""Runnable jobs over a folder of trip tables.

Each job takes a SparkSession and the folder that holds the tables
(``green_trips``, ``trip_shards``, ``trip_file_lines``, ``source_fields`` as
Parquet) and returns a DataFrame.  Jobs that must store a table write it under
the session's shared folder (see :mod:`hexcab.session`), or at ``target`` where
that is given, and return what they read back, so the result is what a downstream consumer would see.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import with_cell
from ..functions.trips import pickup_date
from ..operators import cleaning, daily, enrichment, fleet, graph, hot_spots, models, popularity, sketches, stands, summaries, timelines
from ..session import fresh_path, table_path
from ..sources import exports, landing
from ..sources.tables import read_table
from . import pipeline

# The week that the weekly jobs report on, and the whole span of the data.
WEEK_START = "2014-03-01"
WEEK_DAYS = 7
SPAN_FIRST = "2014-02-22"
SPAN_LAST = "2014-03-14"


def _write(df: DataFrame, spark: SparkSession, sf_dir: str, name: str, target: str | None, *, order: str | None = None) -> DataFrame:
    """Store ``df`` at ``target``, or else as table ``name`` in the shared
    folder, replacing any earlier one; read it back."""
    path = target or table_path(spark, sf_dir, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return out.orderBy(order) if order else out


def green_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "green_trips")


def trip_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trip_shards")


def clean_green(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.clean_trips(green_trips(spark, sf_dir), keep)


def enriched_green(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return enrichment.enrich_trips(clean_green(spark, sf_dir, keep), keep=keep)


def pickup_side(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean source trips with daypart and pickup cell only (no drop-off cell
    is computed for jobs that never read it)."""
    return enrichment.add_pickup_hexagon(enrichment.add_daypart(clean_green(spark, sf_dir, keep)))


def dropoff_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrichment.add_dropoff_hexagon(enrichment.add_daypart(clean_green(spark, sf_dir)))


def in_dates(df: DataFrame, first: str, last: str) -> DataFrame:
    """Rows whose pickup date lies in [first, last]; pushed to the scan as a
    timestamp range."""
    return df.where(pickup_date().between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))


# ---- clean, enrich, report -------------------------------------------------

def clean_trips(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """All daily tables, valid trips only, the 17 clean columns; stored."""
    return _write(cleaning.clean_trips(trip_shards(spark, sf_dir)), spark, sf_dir, "clean_trips", target)


def enrich_trips(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Clean trips of the daily tables with daypart and cells; stored."""
    enriched = enrichment.enrich_trips(cleaning.clean_trips(trip_shards(spark, sf_dir)))
    return _write(enriched, spark, sf_dir, "enriched_trips", target)


def popularity_report(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Top five pickup cells, drop-off cells and routes of the daily tables."""
    enriched = enrichment.enrich_trips(cleaning.clean_trips(trip_shards(spark, sf_dir)))
    return _write(popularity.popularity_report(enriched), spark, sf_dir, "popularity_report", target, order="rank")


def popularity_report_range(spark: SparkSession, sf_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST,
                            k: int = 5) -> DataFrame:
    """The popularity report over clean source trips picked up in [first, last]."""
    rows = enrichment.enrich_trips(cleaning.clean_trips(in_dates(green_trips(spark, sf_dir), first, last)))
    return popularity.popularity_report(rows, k)


# ---- row labels -------------------------------------------------------------

def index_trip_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrichment.index_trip_cells(green_trips(spark, sf_dir))


def label_dayparts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return enrichment.label_dayparts(green_trips(spark, sf_dir))


# ---- counts and rankings ----------------------------------------------------

def pickup_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return popularity.cell_counts(pickup_side(spark, sf_dir), "pickup_hexagon")


def dropoff_cell_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return popularity.cell_counts(dropoff_side(spark, sf_dir), "dropoff_hexagon")


def route_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return popularity.route_popularity(popularity.pair_counts(enriched_green(spark, sf_dir)))


def pickup_cell_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return popularity.cell_ranking(pickup_cell_counts(spark, sf_dir), "pickup_hexagon")


def _by_group(enriched: DataFrame, group: str, side: str, k: int = 5) -> DataFrame:
    if side == "route":
        counts, key = popularity.route_popularity(popularity.pair_counts(enriched, group), group), "route"
    else:
        key = f"{side}_hexagon"
        counts = popularity.cell_counts(enriched, key, group)
    return popularity.top_cells_by_group(counts, group, key, k)


def popularity_by_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _by_group(pickup_side(spark, sf_dir), "daypart", "pickup")


def dropoff_popularity_by_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _by_group(dropoff_side(spark, sf_dir), "daypart", "dropoff")


def route_popularity_by_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _by_group(enriched_green(spark, sf_dir), "daypart", "route")


def _week_enriched(spark: SparkSession, sf_dir: str, both_ends: bool = True) -> DataFrame:
    week = cleaning.clean_trips(in_dates(green_trips(spark, sf_dir), WEEK_START, _week_last()))
    out = enrichment.enrich_trips(week) if both_ends else enrichment.add_pickup_hexagon(week)
    return out.withColumn("pickup_date", pickup_date())


def _week_last() -> str:
    return (datetime.date.fromisoformat(WEEK_START) + datetime.timedelta(days=WEEK_DAYS - 1)).isoformat()


def popularity_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _by_group(_week_enriched(spark, sf_dir, both_ends=False), "pickup_date", "pickup")


def popular_cell_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many days in a row each pickup cell stays among the five most popular."""
    days = pickup_side(spark, sf_dir).withColumn("pickup_date", pickup_date()).where("pickup_date IS NOT NULL")
    return popularity.popular_streaks(popularity.cell_counts(days, "pickup_hexagon", "pickup_date"))


def route_popularity_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _by_group(_week_enriched(spark, sf_dir), "pickup_date", "route")


def multi_resolution_popularity(spark: SparkSession, sf_dir: str, resolutions=(7, 8, 9)) -> DataFrame:
    """Clean pickups per cell at several resolutions, each indexed directly."""
    clean = clean_green(spark, sf_dir).select("pickup_latitude", "pickup_longitude")
    out = None
    for res in resolutions:
        counts = (
            with_cell(clean, "pickup_latitude", "pickup_longitude", "pickup_hexagon", res)
            .groupBy("pickup_hexagon").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(res).alias("resolution"), "pickup_hexagon", "trips")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


# ---- summaries --------------------------------------------------------------

def hourly_cell_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.hourly_cell_demand(pickup_side(spark, sf_dir))


def cell_flow_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.cell_flow_balance(popularity.pair_counts(enriched_green(spark, sf_dir)))


def cell_trip_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.cell_trip_stats(pickup_side(spark, sf_dir))


def daily_trip_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.daily_trip_summary(clean_green(spark, sf_dir))


def daypart_trip_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_green(spark, sf_dir)
    return summaries.daypart_trip_summary(enrichment.add_daypart(clean))


def weekly_popularity_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.weekly_popularity_change(pickup_side(spark, sf_dir), WEEK_START, WEEK_DAYS)


def route_duration_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.route_duration_stats(enriched_green(spark, sf_dir))


def average_speed_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.average_speed_by_hour(green_trips(spark, sf_dir))


def passenger_count_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.passenger_count_distribution(green_trips(spark, sf_dir))


def fare_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.fare_consistency_check(green_trips(spark, sf_dir))


def store_forward_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.store_forward_share(green_trips(spark, sf_dir))


def trip_duration_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.trip_duration_faults(green_trips(spark, sf_dir))


# ---- record quality ---------------------------------------------------------

def quarantine_invalid_trips(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Store failing trips with all source columns; return their rule flags."""
    stored = _write(cleaning.quarantine_invalid_trips(green_trips(spark, sf_dir)), spark, sf_dir, "quarantined_trips", target)
    return cleaning.quarantine_summary(stored)


def cleaning_rule_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.cleaning_rule_counts(green_trips(spark, sf_dir))


def duplicate_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.duplicate_trip_report(green_trips(spark, sf_dir))


def dedupe_trip_records(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    return _write(cleaning.dedupe_trip_records(green_trips(spark, sf_dir)), spark, sf_dir, "deduped_trips", target)


def trip_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.trip_quality_profile(green_trips(spark, sf_dir))


# ---- landed files, daily tables and the weekly pipeline --------------------

def trip_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trip_file_lines")


def source_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "source_fields")


def landed_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.landed_file_manifest(trip_file_lines(spark, sf_dir))


def validate_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.validate_daily_files(trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir))


def late_file_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.late_file_records(trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir))


def shard_row_counts(spark: SparkSession, sf_dir: str, first_day: str = "2014-02-26", days: int = 10) -> DataFrame:
    """Rows per daily table for each day of a range; days without a table show 0."""
    return daily.shard_row_counts(trip_shards(spark, sf_dir), first_day, days)


def load_daily_files(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Load the landed files over the daily tables; return the tables after it."""
    result = pipeline.load_daily_files(
        spark, trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir), trip_shards(spark, sf_dir),
        target or fresh_path(spark, "daily_tables"), table_path(spark, sf_dir, "rejected_lines"),
    )
    return result.tables


def rolling_week_report(spark: SparkSession, sf_dir: str, workdir: str | None = None, daily_name: str | None = None,
                        reports_name: str | None = None) -> DataFrame:
    """Daily run: load landed files, then update the report of every seven-day span.

    With a ``workdir`` of its own a run goes on from the one before; without
    names the catalog tables are called after the folder.
    """
    workdir = workdir or fresh_path(spark, "rolling")
    tag = re.sub(r"\W", "_", workdir.rstrip("/").rsplit("/", 1)[-1])
    return pipeline.rolling_reports(
        spark, trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir), trip_shards(spark, sf_dir), workdir,
        daily_name or f"daily_trips_{tag}", reports_name or f"week_reports_{tag}")


def refresh_report_after_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily run: load landed files, then rebuild clean, enriched and report."""
    result = pipeline.load_daily_files(
        spark, trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir), trip_shards(spark, sf_dir),
        fresh_path(spark, "refresh_daily_tables"), table_path(spark, sf_dir, "refresh_rejected_lines"),
    )
    return pipeline.build_report(result.tables, pipeline.Tables.under(table_path(spark, sf_dir, "refresh")))


def catch_up_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed files one day per run; rows per daily table after each."""
    work = fresh_path(spark, "catch_up")
    return pipeline.catch_up_daily_loads(
        spark, trip_file_lines(spark, sf_dir), source_fields(spark, sf_dir), trip_shards(spark, sf_dir), f"{work}/daily", f"{work}/rejected")


def export_week_files(spark: SparkSession, sf_dir: str, first_day: str = WEEK_START, days: int = WEEK_DAYS) -> DataFrame:
    """Export the week once as daily CSV folders; return the exported records."""
    source = green_trips(spark, sf_dir)
    path = table_path(spark, sf_dir, f"week_export_{first_day}_{days}")
    exports.export_if_absent(spark, exports.week_records(source, first_day, days), path)
    return exports.read_export(spark, path, source.schema)


def verify_export_roundtrip(spark: SparkSession, sf_dir: str, first_day: str = WEEK_START,
                            days: int = WEEK_DAYS) -> DataFrame:
    """Export the week to a fresh place, load it back, compare per day."""
    source = green_trips(spark, sf_dir)
    path = fresh_path(spark, "roundtrip")
    week = exports.week_records(source, first_day, days).where(F.col("pickup_datetime").isNotNull())
    exports.export_daily_csv(week, f"{path}/export")
    schema = landing.source_schema(source_fields(spark, sf_dir))
    loaded = exports.load_export(spark, f"{path}/export", schema)
    loaded.write.mode("overwrite").partitionBy("shard").parquet(f"{path}/daily")
    return daily.compare_by_day(week, spark.read.parquet(f"{path}/daily"), [n for n, _ in schema])


def run_trip_week(spark: SparkSession, sf_dir: str, start: str = WEEK_START, days: int = WEEK_DAYS) -> DataFrame:
    """Export, load, clean, enrich and report one week; restartable."""
    return pipeline.run_pipeline(spark, green_trips(spark, sf_dir), source_fields(spark, sf_dir),
                                 table_path(spark, sf_dir, f"trip_week_{start}_{days}"), start, days)


# ---- trips in time ------------------------------------------------------------

def trips_under_way(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timelines.trips_under_way(clean_green(spark, sf_dir, keep=("trip_id",)))


def next_pickup_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timelines.next_pickup_wait(enriched_green(spark, sf_dir))


def shareable_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timelines.shareable_trips(enriched_green(spark, sf_dir, keep=("trip_id",)))


def report_ready_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When enough of each pickup date's records had come in to run its report."""
    return timelines.report_ready_times(read_table(spark, sf_dir, "trip_deliveries"), green_trips(spark, sf_dir))


# ---- sketches, graphs and models ---------------------------------------------

def approx_distinct_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.approx_distinct_areas(enriched_green(spark, sf_dir))


def approx_heavy_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.heavy_routes(popularity.pair_counts(enriched_green(spark, sf_dir)))


def fare_quantiles_by_daypart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.fare_quantiles_by_daypart(enrichment.add_daypart(clean_green(spark, sf_dir)))


def distance_quantiles_by_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sketches.distance_quantiles_by_cell(pickup_side(spark, sf_dir))


def route_graph_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = popularity.pair_counts(enriched_green(spark, sf_dir))
    edges = pairs.where(F.col("pickup_hexagon").isNotNull() & F.col("dropoff_hexagon").isNotNull()).select(
        F.col("pickup_hexagon").alias("src"), F.col("dropoff_hexagon").alias("dst"),
        F.col("trips").cast("double").alias("weight"))
    return graph.pagerank(edges).withColumnRenamed("node", "hexagon")


def busy_cell_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.busy_cell_regions(pickup_side(spark, sf_dir))


def cell_ring_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.cell_ring_demand(pickup_side(spark, sf_dir))


def nearest_busy_stands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where drivers should look for the next fare: the busy pickup areas nearest to each drop-off."""
    trips = clean_green(spark, sf_dir, keep=("trip_id",))
    return stands.nearest_busy_stands(enrichment.add_pickup_hexagon(trips), trips=trips)


def plan_daily_cabs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How few cabs could have driven each day's trips, and which trips each would take."""
    return fleet.plan_daily_cabs(clean_green(spark, sf_dir, keep=("trip_id",)))


def pickup_hot_spots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stands, stretches of street and other spots of any shape where many trips start close together."""
    return hot_spots.pickup_hot_spots(clean_green(spark, sf_dir, keep=("trip_id",)))


def travel_time_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.travel_time_map(enriched_green(spark, sf_dir))


def tip_amount_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.tip_amount_model(green_trips(spark, sf_dir))


def trip_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.trip_duration_model(green_trips(spark, sf_dir))


def cell_demand_forecast(spark: SparkSession, sf_dir: str, day: str = SPAN_LAST) -> DataFrame:
    return models.cell_demand_forecast(pickup_side(spark, sf_dir), day)


def fare_outlier_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.fare_outlier_scores(enriched_green(spark, sf_dir, keep=("trip_id",)))


def pickup_point_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.pickup_point_clusters(clean_green(spark, sf_dir))


def daily_zone_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return models.daily_zone_summary(clean_green(spark, sf_dir))


def route_demand_estimates(spark: SparkSession, sf_dir: str, first: str = SPAN_FIRST, resolution: int = 7) -> DataFrame:
    """Trips to expect between any two areas in the week after the two weeks from ``first`` on."""
    start = datetime.date.fromisoformat(first)
    trips = clean_green(spark, sf_dir).where(pickup_date().between(F.lit(start), F.lit(start + datetime.timedelta(days=13))))
    trips = trips.withColumn("week", F.floor(F.date_diff(pickup_date(), F.lit(start)) / 7))
    for end in ("pickup", "dropoff"):
        trips = with_cell(trips, f"{end}_latitude", f"{end}_longitude", f"{end}_area", resolution)
    return graph.route_demand_estimates(trips)
