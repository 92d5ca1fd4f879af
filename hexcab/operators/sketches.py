"""Approximate answers: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog++ sketches merged across tasks; quantiles use
Spark's mergeable percentile sketch per group.  Heavy hitters are counted
exactly with a partial aggregation, which is cheaper than a sketch here:
every task folds its rows into per-route counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.trips import route

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketches: 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def approx_distinct_areas(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated numbers of distinct pickup cells, drop-off cells and routes."""
    return enriched.agg(
        F.approx_count_distinct("pickup_hexagon", rsd).cast("double").alias("pickup_cells"),
        F.approx_count_distinct("dropoff_hexagon", rsd).cast("double").alias("dropoff_cells"),
        F.approx_count_distinct(route(), rsd).cast("double").alias("routes"),
    )


def heavy_routes(pairs: DataFrame, share: float = 0.001) -> DataFrame:
    """Routes holding at least ``share`` of all rows with a route, with counts."""
    routes = pairs.where(F.col("pickup_hexagon").isNotNull() & F.col("dropoff_hexagon").isNotNull())
    total = routes.select(F.sum("trips")).scalar()
    heavy = routes.where(F.col("trips") >= F.lit(share) * total)
    return heavy.select(route().alias("route"), F.col("trips").cast("double").alias("est_trips"))


def fare_quantiles_by_daypart(enriched: DataFrame) -> DataFrame:
    fares = enriched.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = fares.groupBy("daypart").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("daypart", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distance_quantiles_by_cell(enriched: DataFrame) -> DataFrame:
    q = F.percentile_approx("trip_distance", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = enriched.groupBy("pickup_hexagon").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("pickup_hexagon", "trips", F.col("_q")[0].alias("median_miles"),
                      F.col("_q")[1].alias("p90_miles"))
