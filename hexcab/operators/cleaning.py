"""Validity rules, the clean table, and record-level data quality jobs.

None of the row-level rules shuffles: they are one filter and one projection,
which Spark pushes into the Parquet scan where it can.  Jobs that speak of
"one row per trip_id" or of repeated records shuffle once, on the record key,
with map-side pre-aggregation so that a record sent many times costs one row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.trips import coordinates_ok, distance_ok, is_clean, passengers_ok
from ..schema import CLEAN_COLUMNS


def clean_trips(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid trips with the 17 clean columns; repeats kept, values unchanged.

    ``keep`` names extra leading columns to carry along (e.g. a record id).
    """
    return df.where(is_clean()).select(*keep, *CLEAN_COLUMNS)


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add one boolean per cleaning rule, true when the row fails it."""
    return df.withColumns({
        "bad_coordinates": ~coordinates_ok(),
        "bad_passengers": ~F.coalesce(passengers_ok(), F.lit(False)),
        "bad_distance": ~F.coalesce(distance_ok(), F.lit(False)),
    })


def one_row_per_trip(df: DataFrame) -> DataFrame:
    """Collapse records that share a trip_id; such records are identical."""
    return df.dropDuplicates(["trip_id"])


def quarantine_invalid_trips(df: DataFrame) -> DataFrame:
    """Records that cleaning drops, repeats included, every source column
    kept, plus a flag per failed rule."""
    flagged = with_rule_flags(df)
    return flagged.where(F.col("bad_coordinates") | F.col("bad_passengers") | F.col("bad_distance"))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """The rules that each quarantined trip fails, one row per trip_id."""
    return one_row_per_trip(quarantined).select("trip_id", "bad_coordinates", "bad_passengers", "bad_distance")


def cleaning_rule_counts(df: DataFrame) -> DataFrame:
    """Rows failing each rule, failing any, passing all, and in total.

    One pass and one tiny global aggregate; the result is unpivoted to rows.
    """
    flagged = with_rule_flags(df)
    anybad = F.col("bad_coordinates") | F.col("bad_passengers") | F.col("bad_distance")

    def n(c: str):
        return F.sum(F.col(c).cast("long"))

    totals = flagged.agg(
        F.coalesce(n("bad_coordinates"), F.lit(0)).alias("coordinates"),
        F.coalesce(n("bad_passengers"), F.lit(0)).alias("passengers"),
        F.coalesce(n("bad_distance"), F.lit(0)).alias("distance"),
        F.coalesce(F.sum(anybad.cast("long")), F.lit(0)).alias("any"),
        F.coalesce(F.sum((~anybad).cast("long")), F.lit(0)).alias("clean"),
        F.count(F.lit(1)).alias("all"),
    )
    return totals.unpivot([], ["coordinates", "passengers", "distance", "any", "clean", "all"], "rule", "row_count")


def duplicate_trip_report(df: DataFrame) -> DataFrame:
    """Trips recorded more than once; records with one trip_id are identical."""
    return (
        df.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("trip_id", "copies")
    )


def dedupe_trip_records(df: DataFrame) -> DataFrame:
    """One row per distinct record, all columns unchanged."""
    return df.dropDuplicates()


def trip_quality_profile(df: DataFrame) -> DataFrame:
    """NULLs, zeros, NaNs and blank strings per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    kinds = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        text = isinstance(f.dataType, T.StringType)
        kinds[f.name] = (numeric, floating, text)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"{f.name}__nulls"))
        if numeric:
            aggs.append(F.sum(F.coalesce((c == 0).cast("long"), F.lit(0))).alias(f"{f.name}__zeros"))
        if floating:
            aggs.append(F.sum(F.isnan(c).cast("long")).alias(f"{f.name}__nans"))
        if text:
            aggs.append(F.sum(F.coalesce((F.trim(c, F.lit("\t\n\r\f\v ")) == "").cast("long"), F.lit(0)))
                        .alias(f"{f.name}__empties"))
    totals = df.agg(*aggs)
    rows = []
    for name, (numeric, floating, text) in kinds.items():
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col("__rows").alias("row_count"),
            F.coalesce(F.col(f"{name}__nulls"), F.lit(0)).alias("nulls"),
            (F.coalesce(F.col(f"{name}__zeros"), F.lit(0)) if numeric else F.lit(None).cast("long")).alias("zeros"),
            (F.coalesce(F.col(f"{name}__nans"), F.lit(0)) if floating else F.lit(None).cast("long")).alias("nans"),
            (F.coalesce(F.col(f"{name}__empties"), F.lit(0)) if text else F.lit(None).cast("long")).alias("empties"),
        ))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# SQL statements of the same results over a ``green_trips`` view.
CLEANING_RULE_COUNTS_SQL = """
WITH f AS (
  SELECT
    NOT (coalesce(pickup_longitude <> 0 AND NOT isnan(pickup_longitude), false)
      OR coalesce(pickup_latitude <> 0 AND NOT isnan(pickup_latitude), false)
      OR coalesce(dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude), false)
      OR coalesce(dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude), false)) AS bc,
    NOT coalesce(passenger_count > 0, false) AS bp,
    NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false) AS bd
  FROM green_trips)
SELECT 'coordinates' AS rule, count(*) FILTER (WHERE bc) AS row_count FROM f
UNION ALL SELECT 'passengers', count(*) FILTER (WHERE bp) FROM f
UNION ALL SELECT 'distance', count(*) FILTER (WHERE bd) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE bc OR bp OR bd) FROM f
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT (bc OR bp OR bd)) FROM f
UNION ALL SELECT 'all', count(*) FROM f
"""

DUPLICATE_TRIP_REPORT_SQL = """
SELECT trip_id, count(*) AS copies FROM green_trips GROUP BY ALL HAVING count(*) > 1
"""

QUARANTINE_INVALID_TRIPS_SQL = """
SELECT * FROM (
  SELECT DISTINCT trip_id,
    NOT (coalesce(pickup_longitude <> 0 AND NOT isnan(pickup_longitude), false)
      OR coalesce(pickup_latitude <> 0 AND NOT isnan(pickup_latitude), false)
      OR coalesce(dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude), false)
      OR coalesce(dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude), false)) AS bad_coordinates,
    NOT coalesce(passenger_count > 0, false) AS bad_passengers,
    NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false) AS bad_distance
  FROM green_trips)
WHERE bad_coordinates OR bad_passengers OR bad_distance
"""

DEDUPE_TRIP_RECORDS_SQL = """
SELECT DISTINCT * FROM green_trips
"""
