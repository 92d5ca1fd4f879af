"""Popularity of pickup cells, drop-off cells and routes.

Every list starts from one aggregation over (pickup cell, drop-off cell)
pairs.  Map-side partial aggregation shrinks each task's rows to its distinct
pairs before the shuffle, so a busy stand that holds a large share of all
trips costs one row per task.  The three lists are then sums over the much
smaller pair table; Spark reuses the one pair exchange for all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trips import route
from ..schema import REPORT_COLUMNS
from .ranking import global_rank, popularity_order, rank_rows, top_k, top_k_per_group


def pair_counts(enriched: DataFrame, *group: str, total: str | None = None) -> DataFrame:
    """Rows per (group..., pickup_hexagon, dropoff_hexagon); NULL a value.

    Rows that are counts already are added up by their column ``total``.
    """
    trips = F.sum(total) if total else F.count(F.lit(1))
    return enriched.groupBy(*group, "pickup_hexagon", "dropoff_hexagon").agg(trips.alias("trips"))


def cell_counts(rows: DataFrame, key: str, *group: str) -> DataFrame:
    """Rows per (group..., key); NULL a value.  For jobs that need one end only."""
    return rows.groupBy(*group, key).agg(F.count(F.lit(1)).alias("trips"))


def pickup_popularity(pairs: DataFrame, *group: str) -> DataFrame:
    return pairs.groupBy(*group, "pickup_hexagon").agg(F.sum("trips").alias("trips"))


def dropoff_popularity(pairs: DataFrame, *group: str) -> DataFrame:
    return pairs.groupBy(*group, "dropoff_hexagon").agg(F.sum("trips").alias("trips"))


def route_popularity(pairs: DataFrame, *group: str) -> DataFrame:
    """Rows per directed route; every pair with a NULL end is the NULL route."""
    return pairs.withColumn("route", route()).groupBy(*group, "route").agg(F.sum("trips").alias("trips"))


def popularity_report(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Top-k pickup cells, drop-off cells and routes, side by side by rank.

    The pickup list drives the rows; the drop-off list joins on rank and the
    route list on the drop-off rank, so a missing drop-off entry blanks the
    route too.  Every join side holds at most k rows.
    """
    pairs = pair_counts(enriched)
    pick = rank_rows(top_k(pickup_popularity(pairs), "trips", "pickup_hexagon", k), "trips", "pickup_hexagon")
    drop = rank_rows(top_k(dropoff_popularity(pairs), "trips", "dropoff_hexagon", k), "trips", "dropoff_hexagon")
    rout = rank_rows(top_k(route_popularity(pairs), "trips", "route", k), "trips", "route")
    p = pick.select(F.col("rank"), F.col("pickup_hexagon").alias(REPORT_COLUMNS[1]), F.col("trips").alias(REPORT_COLUMNS[2]))
    d = drop.select(F.col("rank").alias("_drank"), F.col("dropoff_hexagon").alias(REPORT_COLUMNS[3]),
                    F.col("trips").alias(REPORT_COLUMNS[4]))
    r = rout.select(F.col("rank").alias("_rrank"), F.col("route").alias(REPORT_COLUMNS[5]),
                    F.col("trips").alias(REPORT_COLUMNS[6]))
    joined = p.join(F.broadcast(d), p["rank"] == d["_drank"], "left")
    joined = joined.join(F.broadcast(r), joined["_drank"] == r["_rrank"], "left")
    return joined.select(*REPORT_COLUMNS).orderBy("rank")


def popularity_reports(pairs: DataFrame, group: str, k: int = 5) -> DataFrame:
    """The popularity report of each value of ``group``, from its pair counts.

    The lists join as in ``popularity_report``.
    """
    lists = []
    for counts, key, names in ((pickup_popularity(pairs, group), "pickup_hexagon", REPORT_COLUMNS[1:3]),
                               (dropoff_popularity(pairs, group), "dropoff_hexagon", REPORT_COLUMNS[3:5]),
                               (route_popularity(pairs, group), "route", REPORT_COLUMNS[5:7])):
        lists.append(top_k_per_group(counts, group, "trips", key, k).select(group, "rank", F.col(key).alias(names[0]), F.col("trips").alias(names[1])))
    pick, drop, routes = lists
    return pick.join(drop.join(routes, [group, "rank"], "left"), [group, "rank"], "left").select(group, *REPORT_COLUMNS)


def cell_ranking(counts: DataFrame, key: str = "pickup_hexagon") -> DataFrame:
    """Rank every group by trips (desc), key ascending NULL last; add its share."""
    total = counts.select(F.sum("trips")).scalar()
    ranked = global_rank(counts, popularity_order("trips", key))
    return ranked.select("rank", key, "trips", (F.col("trips") / total).cast("double").alias("share"))


def top_cells_by_group(counts: DataFrame, group: str, key: str, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(counts, group, "trips", key, k)
    return ranked.select(group, "rank", key, "trips")


def popular_streaks(counts: DataFrame, key: str = "pickup_hexagon", k: int = 5) -> DataFrame:
    """Runs of consecutive days on which a cell is among the day's k most popular.

    ``counts`` has pickup_date, the key and trips.  A day without trips ends
    every run; NULL is a cell like any other.
    """
    top = top_cells_by_group(counts, "pickup_date", key, k)
    # Within a run the date and the row number rise together.
    number = F.row_number().over(Window.partitionBy(key).orderBy("pickup_date"))
    runs = top.withColumn("run", F.date_sub("pickup_date", number)).groupBy(key, "run")
    return runs.agg(F.min("pickup_date").alias("first_date"), F.max("pickup_date").alias("last_date"), F.count("*").alias("days"),
                    F.sum("trips").alias("trips"), F.min("rank").alias("best_rank")).drop("run")
