import numpy as np
from pyspark.sql import functions as F

from hexcab.functions.cells import with_cell
from hexcab.plans import jobs


def test_route_demand_beats_last_weeks_counts(spark, sf001):
    trips = jobs.clean_green(spark, sf001).withColumn("date", F.to_date("pickup_datetime"))
    for end in ("pickup", "dropoff"):
        trips = with_cell(trips, f"{end}_latitude", f"{end}_longitude", f"{end}_area", 7)
    counts = {(r.pickup_area, r.dropoff_area, r.later): r["count"] for r in trips.dropna(subset=["date", "pickup_area", "dropoff_area"]).groupBy(
        "pickup_area", "dropoff_area", (F.col("date") > "2014-03-07").alias("later")).count().collect()}
    seen = {key[:2]: n for key, n in counts.items() if not key[2]}
    rows = jobs.route_demand_estimates(spark, sf001).collect()
    assert len(rows) == len({up for up, _ in seen}) * len({off for _, off in seen})
    error = plain_error = 0.0
    for up, off, trips_seen, expected in rows:
        assert trips_seen == seen.get((up, off), 0) and expected >= 0
        actual = counts.get((up, off, True), 0)
        error += (expected - actual) ** 2
        plain_error += (trips_seen / 2 - actual) ** 2
    assert error <= 0.8 * plain_error
