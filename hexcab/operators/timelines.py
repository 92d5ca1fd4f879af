"""Trips in relation to each other in time: how many are under way at once,
how soon a cab finds the next fare, which trips could share a cab.

A busy stand or route can hold a large share of all trips.  So trips are first
counted per moment or per stretch of time, and only these counts are put in
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trips import clock_hour, route
from .cleaning import one_row_per_trip
from .summaries import duration_minutes, positive_duration


def trips_under_way(clean: DataFrame) -> DataFrame:
    """Trips started, under way at the peak, and on average, per clock hour.

    A trip is under way from its pickup until just before its drop-off.  Trips
    without both times, or of more than 24 hours, don't count.
    """
    trips = one_row_per_trip(clean.where(positive_duration() & (duration_minutes() <= 24 * 60)).select(
        "trip_id", F.col("pickup_datetime").alias("up"), F.col("dropoff_datetime").alias("off")))
    last_moment = trips.withColumn("last", F.expr("off - INTERVAL '0.000001' SECOND"))
    hours = last_moment.withColumn("clock_hour", F.explode(F.sequence(clock_hour("up"), clock_hour("last"), F.expr("INTERVAL 1 HOUR"))))
    next_hour = F.expr("clock_hour + INTERVAL 1 HOUR")
    spent = F.timestamp_diff("MICROSECOND", F.greatest("up", "clock_hour"), F.least(F.col("off"), next_hour))
    hours = hours.groupBy("clock_hour").agg(
        F.count(F.when(F.col("up") >= F.col("clock_hour"), 1)).alias("started"), (F.sum(spent) / 3.6e9).alias("avg_trips"))

    # Net change per moment.  Each hour begins with a moment of its own, so
    # that trips from before count in it.
    changes = trips.select(F.explode(F.array(F.struct(F.col("up").alias("at"), F.lit(1).alias("change")),
                                             F.struct(F.col("off").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    changes = changes.union(hours.select("clock_hour", F.lit(0)))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("clock_hour", clock_hour("at"))
    within = Window.partitionBy("clock_hour").orderBy("at")
    peaks = moments.withColumn("level", F.sum("change").over(within)).groupBy("clock_hour").agg(
        F.max("level").alias("rise"), F.sum("change").alias("change"))
    # One row per hour of the calendar.
    before = Window.orderBy("clock_hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = peaks.select("clock_hour", (F.col("rise") + F.coalesce(F.sum("change").over(before), F.lit(0))).alias("peak_trips"))
    return hours.join(peaks, "clock_hour").select("clock_hour", "started", "peak_trips", "avg_trips")


def next_pickup_wait(enriched: DataFrame) -> DataFrame:
    """Per drop-off cell: drop-offs, those followed by a pickup there, and the
    mean minutes until it."""
    offs = enriched.where(positive_duration()).select(F.col("dropoff_hexagon").alias("hexagon"), F.col("dropoff_datetime").alias("at"),
                                                      F.lit(1).alias("off"), F.lit(None).cast("timestamp_ntz").alias("pickup"))
    ups = enriched.select(F.col("pickup_hexagon").alias("hexagon"), F.col("pickup_datetime").alias("at"), F.lit(0).alias("off"),
                          F.col("pickup_datetime").alias("pickup"))
    moments = offs.union(ups).where("hexagon IS NOT NULL AND at IS NOT NULL").groupBy("hexagon", "at").agg(
        F.sum("off").alias("dropoffs"), F.min("pickup").alias("pickup")).withColumn("hour", clock_hour("at"))
    # The next pickup is in the same hour, or the first of a later hour.
    rest = Window.partitionBy("hexagon", "hour").orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moments = moments.withColumn("next", F.min("pickup").over(rest))
    later = Window.partitionBy("hexagon").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = moments.groupBy("hexagon", "hour").agg(F.min("pickup").alias("first")).select("hexagon", "hour", F.min("first").over(later).alias("later"))
    waits = moments.where("dropoffs > 0").join(hours, ["hexagon", "hour"]).withColumn("next", F.coalesce("next", "later"))
    followed = F.when(F.col("next").isNotNull(), F.col("dropoffs")).otherwise(0)
    return waits.groupBy("hexagon").agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum(followed).alias("followed"),
        F.try_divide(F.sum(F.col("dropoffs") * duration_minutes("at", "next")), F.sum(followed)).alias("avg_wait_minutes"))


def shareable_trips(enriched: DataFrame, minutes: int = 10) -> DataFrame:
    """Per pickup date: trips, and those with another trip on the same route
    at most ``minutes`` earlier or later."""
    trips = one_row_per_trip(enriched.select("trip_id", "pickup_datetime", route().alias("route")).where("route IS NOT NULL AND pickup_datetime IS NOT NULL"))
    day = F.to_date("pickup_datetime")
    slot = F.floor(F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), F.col("pickup_datetime")) / (60 * minutes))
    # Trips of one slot are less than ``minutes`` apart.  A trip alone in its
    # slot can only share with the nearest ones before and after it.
    slots = trips.groupBy("route", day.alias("pickup_date"), slot.alias("slot")).agg(
        F.count("*").alias("trips"), F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"))
    by_time = Window.partitionBy("route").orderBy("first")
    slots = slots.withColumns({"before": F.lag("last").over(by_time), "after": F.lead("first").over(by_time)})
    near = F.coalesce(duration_minutes("before", "first") <= minutes, F.lit(False)) | F.coalesce(duration_minutes("last", "after") <= minutes, F.lit(False))
    return slots.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"), F.sum(F.when((F.col("trips") > 1) | near, F.col("trips")).otherwise(0)).alias("shareable_trips"))


def report_ready_times(deliveries: DataFrame, trips: DataFrame, percent: int = 99) -> DataFrame:
    """When ``percent`` of each pickup date's records had been received, and when all had.

    ``deliveries`` has a row for each record received (trip_id, delivered_at).
    Records that aren't in ``trips``, or have no pickup time there, don't
    count.  ready_hours is the time from the end of the pickup date.
    """
    dates = one_row_per_trip(trips.select("trip_id", F.to_date("pickup_datetime").alias("pickup_date"))).where("pickup_date IS NOT NULL")
    came = deliveries.join(dates, "trip_id").groupBy("pickup_date", "delivered_at").agg(F.count("*").alias("records"))
    # One row for each date and delivery.
    by_date = Window.partitionBy("pickup_date")
    so_far = by_date.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    came = came.withColumns({"so_far": F.sum("records").over(so_far), "all": F.sum("records").over(by_date)})
    enough = 100 * F.col("so_far") >= percent * F.col("all")
    times = came.groupBy("pickup_date").agg(F.sum("records").alias("records"), F.min(F.when(enough, F.col("delivered_at"))).alias("ready_at"),
                                            F.max("delivered_at").alias("complete_at"))
    day_end = F.date_add("pickup_date", 1).cast("timestamp_ntz")
    return times.withColumn("ready_hours", F.timestamp_diff("MICROSECOND", day_end, F.col("ready_at")) / 3.6e9)
