"""Per-group summaries of trips: time, money, speed, flow and demand.

All are single aggregations with map-side partial aggregation, so a hot key
(a busy stand, a common passenger count) is combined inside each task before
anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.trips import CLEAN_PREDICATE_SQL, clock_hour, is_clean, pickup_date
from ..schema import CHARGE_COLUMNS
from .cleaning import one_row_per_trip


def duration_minutes(start: str = "pickup_datetime", end: str = "dropoff_datetime"):
    """Minutes from start to end, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def positive_duration():
    return F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull() & (
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    )


def fare_consistency_check(df: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Trips whose total is missing, NaN, or off the sum of charges by more
    than the tolerance; NULL charges count as 0."""
    trips = df.select("trip_id", "total_amount", *CHARGE_COLUMNS)
    expected = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS[1:]), F.coalesce(F.col(CHARGE_COLUMNS[0]), F.lit(0.0)))
    out = trips.select("trip_id", "total_amount", expected.alias("expected_total"))
    out = out.withColumn("difference", F.col("total_amount") - F.col("expected_total"))
    bad = F.col("total_amount").isNull() | F.isnan("total_amount") | (F.abs(F.col("difference")) > tolerance)
    return one_row_per_trip(out.where(bad)).select("trip_id", "total_amount", "expected_total", "difference")


def store_forward_share(df: DataFrame) -> DataFrame:
    """Per vendor and pickup date: records, held-and-sent-late, unknown flags."""
    flag = F.upper(F.trim(F.col("store_and_fwd_flag"), F.lit("\t\n\r\f\v ")))
    held = F.coalesce(flag == "Y", F.lit(False))
    known = F.coalesce(flag.isin("Y", "N"), F.lit(False))
    out = df.groupBy("vendor_id", pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(held.cast("long")).alias("held"),
        F.sum((~known).cast("long")).alias("unknown"),
    )
    return out.withColumn("held_share", F.col("held") / F.col("records"))


def average_speed_by_hour(df: DataFrame) -> DataFrame:
    """Clean trips with a positive duration, by hour of pickup: mph overall."""
    rows = df.where(is_clean() & positive_duration())
    out = rows.groupBy(F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(duration_minutes() / 60.0).alias("hours"),
        F.sum("trip_distance").alias("_miles"),
    )
    return out.select("pickup_hour", "trips", "hours", (F.col("_miles") / F.col("hours")).alias("mph"))


def passenger_count_distribution(df: DataFrame) -> DataFrame:
    """Rows per passenger count in all records and in clean ones."""
    return df.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(is_clean(), 1)).alias("clean_rows"),
    )


def route_duration_stats(enriched: DataFrame) -> DataFrame:
    """Mean and longest duration per non-NULL route, positive durations only."""
    rows = enriched.where(positive_duration() & F.col("pickup_hexagon").isNotNull() & F.col("dropoff_hexagon").isNotNull())
    rows = rows.withColumn("minutes", duration_minutes())
    out = rows.groupBy("pickup_hexagon", "dropoff_hexagon").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    return out.select(F.concat("pickup_hexagon", F.lit("-"), "dropoff_hexagon").alias("route"),
                      "trips", "avg_minutes", "max_minutes")


def trip_duration_faults(df: DataFrame) -> DataFrame:
    """Trips with a missing time, a drop-off before pickup, or over 24 hours."""
    trips = df.select("trip_id", "pickup_datetime", "dropoff_datetime")
    minutes = duration_minutes()
    missing = F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull()
    fault = (
        F.when(missing, F.lit("missing_time"))
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("reversed"))
        .when(minutes > 24 * 60, F.lit("over_24h"))
    )
    out = trips.select("trip_id", fault.alias("fault"), F.when(~missing, minutes).alias("minutes"))
    return one_row_per_trip(out.where(F.col("fault").isNotNull()))


def hourly_cell_demand(enriched: DataFrame) -> DataFrame:
    """Clean pickups per cell per clock hour; hours without trips are absent."""
    rows = enriched.where(F.col("pickup_datetime").isNotNull())
    return rows.groupBy("pickup_hexagon", clock_hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def cell_flow_balance(pairs: DataFrame) -> DataFrame:
    """Pickups, drop-offs and net inflow per cell, from pair counts.

    Both sides are stacked and summed in one aggregation instead of a full
    outer join, so a cell present on one side only needs no join at all.
    """
    ends = pairs.select(
        F.explode(F.array(
            F.struct(F.col("pickup_hexagon").alias("hexagon"), F.col("trips").alias("p"), F.lit(0).cast("long").alias("d")),
            F.struct(F.col("dropoff_hexagon").alias("hexagon"), F.lit(0).cast("long").alias("p"), F.col("trips").alias("d")),
        )).alias("e")
    ).select("e.*")
    out = ends.groupBy("hexagon").agg(F.sum("p").alias("pickups"), F.sum("d").alias("dropoffs"))
    return out.withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))


def cell_trip_stats(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and distance, card tip rate per pickup cell."""
    card = (F.col("payment_type") == "1") & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
    out = enriched.groupBy("pickup_hexagon").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum(F.when(card, F.col("tip_amount"))).alias("_tips"),
        F.sum(F.when(card, F.col("fare_amount"))).alias("_fares"),
        F.count(F.when(card, F.lit(1))).alias("_cards"),
    )
    rate = F.when(F.col("_cards") > 0, F.col("_tips") / F.col("_fares"))
    return out.select("pickup_hexagon", "trips", "revenue", "avg_fare", "avg_distance", rate.alias("card_tip_rate"))


def daily_trip_summary(clean: DataFrame) -> DataFrame:
    """Trips, passengers, miles, revenue and mean fare per pickup date."""
    return clean.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("trip_distance").alias("miles"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def daypart_trip_summary(enriched: DataFrame) -> DataFrame:
    """Volume, mean fare and distance, and card share per daypart."""
    return enriched.groupBy("daypart").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(F.coalesce((F.col("payment_type") == "1").cast("double"), F.lit(0.0))).alias("card_share"),
    )


def weekly_popularity_change(enriched: DataFrame, week_start: str, days: int = 7) -> DataFrame:
    """Pickups per cell in a week against the same number of days before it."""
    d = pickup_date()
    start = F.to_date(F.lit(week_start))
    this_week = d.between(start, F.date_add(start, days - 1))
    prev_week = d.between(F.date_sub(start, days), F.date_sub(start, 1))
    rows = enriched.where(this_week | prev_week)
    out = rows.groupBy("pickup_hexagon").agg(
        F.sum(this_week.cast("long")).alias("this_week"),
        F.sum(prev_week.cast("long")).alias("prev_week"),
    )
    return out.withColumn("change", F.col("this_week") - F.col("prev_week"))


# SQL statements of the same results over a ``green_trips`` view.
PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT passenger_count, count(*) AS row_count,
       count(*) FILTER (WHERE {CLEAN_PREDICATE_SQL}) AS clean_rows
FROM green_trips GROUP BY passenger_count
"""

TRIP_DURATION_FAULTS_SQL = """
SELECT trip_id, fault, minutes FROM (
  SELECT trip_id,
    CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
         WHEN dropoff_datetime < pickup_datetime THEN 'reversed'
         WHEN epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) > 86400000000 THEN 'over_24h' END AS fault,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS minutes
  FROM (SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime FROM green_trips))
WHERE fault IS NOT NULL
"""

DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(trip_distance) AS miles,
       sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare
FROM green_trips WHERE {CLEAN_PREDICATE_SQL} GROUP BY 1
"""

FARE_CONSISTENCY_CHECK_SQL = """
SELECT trip_id, total_amount, expected_total, total_amount - expected_total AS difference FROM (
  SELECT DISTINCT trip_id, total_amount,
    coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
      + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0) AS expected_total
  FROM green_trips)
WHERE total_amount IS NULL OR isnan(total_amount) OR abs(total_amount - expected_total) > 0.005
"""

STORE_FORWARD_SHARE_SQL = """
WITH t AS (
  SELECT vendor_id, CAST(pickup_datetime AS DATE) AS pickup_date,
         upper(trim(store_and_fwd_flag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS flag
  FROM green_trips)
SELECT vendor_id, pickup_date, count(*) AS records,
       count(*) FILTER (WHERE flag = 'Y') AS held,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('Y', 'N')) AS unknown,
       count(*) FILTER (WHERE flag = 'Y') / count(*) AS held_share
FROM t GROUP BY 1, 2
"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       sum((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS hours,
       sum(trip_distance) / sum((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS mph
FROM green_trips
WHERE {CLEAN_PREDICATE_SQL} AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND dropoff_datetime > pickup_datetime
GROUP BY 1
"""

DAYPART_TRIP_SUMMARY_SQL = f"""
SELECT daypart, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(CASE WHEN payment_type = '1' THEN 1.0 ELSE 0.0 END) AS card_share
FROM (
  SELECT *, CASE WHEN tod BETWEEN 0 AND 21599 THEN 'Night'
                 WHEN tod BETWEEN 21600 AND 43199 THEN 'Morning'
                 WHEN tod BETWEEN 43200 AND 64799 THEN 'Noon'
                 WHEN tod BETWEEN 64800 AND 86399 THEN 'Evening' END AS daypart
  FROM (SELECT *, (epoch_us(pickup_datetime) - epoch_us(date_trunc('day', pickup_datetime))) / 1000000.0 AS tod
        FROM green_trips WHERE {CLEAN_PREDICATE_SQL}))
GROUP BY daypart
"""
