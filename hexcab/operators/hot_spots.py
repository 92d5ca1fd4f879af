"""Pickup hot spots of any shape, from the points themselves.

A trip is dense if enough others start near it; dense trips near each other
form a hot spot.  Comparing all points of a busy stand with each other would
take the square of its trips.  So the map is cut into small cells, and cells
are compared first: their distance mostly tells that all of their points are
near each other, or none.  Single points are only compared between cells where
that leaves the answer open.

Few cells need comparing at all: where a block and those around it hold too few
trips, none is dense.  At most 9 / share blocks remain, however many trips
there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.trips import EARTH_METRES, arc_between
from .cleaning import one_row_per_trip
from .graph import connected_regions, stored
from .stands import LATITUDES, LONGITUDES

# Cells along each side of a block.  All points of a quarter block are near each other.
SPLIT = 16
CELL, NEAR_CELL, POINT = ["row", "column"], ["near_row", "near_column"], ["latitude", "longitude"]


def _cell_sides(metres: float) -> tuple[float, float]:
    """Height and width of a cell in degrees, so that a block is nowhere narrower than ``metres``."""
    height = math.degrees(metres / EARTH_METRES) * 1.001 / SPLIT
    return height, height / math.cos(math.radians(LATITUDES[1]))


def _block(cell: str) -> Column:
    return F.floor(F.col(cell) / SPLIT)


def _around(df: DataFrame) -> DataFrame:
    """Each row once for each of the nine blocks at and around its own (block_row, block_column)."""
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    return df.withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps)).withColumns(
        {"block_row": F.col("block_row") + F.col("up"), "block_column": F.col("block_column") + F.col("right")}).drop("up", "right")


def _metres(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    return EARTH_METRES * arc_between(latitude, longitude, to_latitude, to_longitude)


def _near_cells(cells: DataFrame, others: DataFrame, metres: float) -> DataFrame:
    """Pairs of cells that can hold points at most ``metres`` apart; ``sure`` where all their points are."""
    height, width = _cell_sides(metres)
    in_blocks = {"block_row": _block("row"), "block_column": _block("column")}
    named = others.withColumns(in_blocks).withColumnsRenamed(dict(zip(CELL, NEAR_CELL)))
    pairs = _around(cells.select(*CELL).withColumns(in_blocks)).join(named, ["block_row", "block_column"]).drop("block_row", "block_column")
    middles = [(F.col(place) + 0.5) * side + start for row, column in (CELL, NEAR_CELL)
               for place, side, start in ((row, height, LATITUDES[0]), (column, width, LONGITUDES[0]))]
    # From a cell's middle to its farthest corner, where cells are widest.
    reach = EARTH_METRES * math.hypot(math.radians(height), math.radians(width) * math.cos(math.radians(LATITUDES[0]))) / 2 * 1.001
    return pairs.withColumn("apart", _metres(*middles)).where(F.col("apart") <= metres + 2 * reach).withColumn(
        "sure", F.col("apart") <= metres - 2 * reach).drop("apart")


def _near_points(pairs: DataFrame, points: DataFrame, others: DataFrame, metres: float) -> DataFrame:
    """Points at most ``metres`` apart in pairs of cells."""
    named = others.withColumnsRenamed({name: f"near_{name}" for name in CELL + POINT})
    found = pairs.join(points, CELL).join(named, NEAR_CELL)
    return found.where(_metres(*map(F.col, POINT), F.col("near_latitude"), F.col("near_longitude")) <= metres)


def _dense_trips(trips: DataFrame, metres: float, per_mille: int) -> DataFrame:
    """Trips with at least ``per_mille`` of all trips at most ``metres`` away."""
    cells = stored(trips.groupBy(*CELL).agg(F.count("*").alias("trips")))
    total = cells.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]

    def enough(count: str) -> Column:
        return F.col(count) * 1000 >= per_mille * total

    blocks = cells.groupBy(_block("row").alias("block_row"), _block("column").alias("block_column")).agg(F.sum("trips").alias("trips"))
    busy = _around(blocks).groupBy("block_row", "block_column").agg(F.sum("trips").alias("trips")).where(enough("trips"))
    asked = cells.join(busy, (_block("row") == F.col("block_row")) & (_block("column") == F.col("block_column")), "left_semi")
    pairs = stored(_near_cells(asked, cells, metres))
    levels = stored(pairs.groupBy(*CELL).agg(
        F.sum(F.when(F.col("sure"), F.col("trips")).otherwise(0)).alias("surely"), F.sum("trips").alias("possibly")).where(enough("possibly")))

    # A point with many trips makes its whole cell dense, so no cell left open
    # holds a large part of all trips.
    left_open = levels.where(~enough("surely")).select(*CELL, "surely")
    edges = pairs.where("not sure").select(*CELL, *NEAR_CELL).join(left_open, CELL)
    points = trips.join(left_open, CELL, "left_semi").select(*CELL, *POINT).distinct()
    others = trips.join(edges.select(F.col("near_row").alias("row"), F.col("near_column").alias("column")), CELL, "left_semi").groupBy(
        *CELL, *POINT).agg(F.count("*").alias("trips"))
    dense_points = _near_points(edges, points, others, metres).groupBy(*CELL, *POINT).agg(
        (F.first("surely") + F.sum("trips")).alias("near")).where(enough("near"))
    in_cells = trips.join(levels.where(enough("surely")), CELL, "left_semi")
    return in_cells.unionByName(trips.join(dense_points, [*CELL, *POINT], "left_semi"))


def pickup_hot_spots(clean: DataFrame, metres: float = 150, per_mille: int = 2) -> DataFrame:
    """Hot spot of each trip that starts in one.

    A trip is dense if at least ``per_mille`` of all trips, itself included,
    start at most ``metres`` from its pickup point.  Dense trips at most
    ``metres`` apart, or linked by a chain of such trips, share a hot spot.
    Returns trip_id, hot_spot (its least trip_id) and spot_trips for each dense
    trip.  Repeated records count once; trips without a pickup point in the
    area don't count.
    """
    height, width = _cell_sides(metres)
    points = clean.select("trip_id", F.col("pickup_latitude").alias("latitude"), F.col("pickup_longitude").alias("longitude"))
    points = points.where(F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES))
    trips = stored(one_row_per_trip(points).withColumns({
        "row": F.floor((F.col("latitude") - LATITUDES[0]) / height), "column": F.floor((F.col("longitude") - LONGITUDES[0]) / width)}))
    # Trips of a quarter block are all linked.
    quarter = F.struct(F.floor(F.col("row") * 2 / SPLIT).alias("row"), F.floor(F.col("column") * 2 / SPLIT).alias("column"))
    dense = stored(_dense_trips(trips, metres, per_mille).withColumn("quarter", quarter))

    cells = stored(dense.select(*CELL, "quarter").distinct())
    pairs = _near_cells(cells, cells.withColumnRenamed("quarter", "near_quarter"), metres).join(cells, CELL)
    pairs = stored(pairs.where(F.col("quarter") < F.col("near_quarter")))
    sure = pairs.where("sure").select(F.col("quarter").alias("a"), F.col("near_quarter").alias("b")).distinct()
    unsure = pairs.join(sure, (F.col("quarter") == F.col("a")) & (F.col("near_quarter") == F.col("b")), "left_anti")
    dense_points = dense.select(*CELL, *POINT).distinct()
    found = _near_points(unsure, dense_points, dense_points, metres).select("quarter", "near_quarter").distinct()
    labels = connected_regions(cells.select(F.col("quarter").alias("node")).distinct(), sure.union(found)).withColumnRenamed("node", "quarter")

    parts = dense.groupBy("quarter").agg(F.min("trip_id").alias("first"), F.count("*").alias("trips")).join(labels, "quarter")
    spots = parts.groupBy("label").agg(F.min("first").alias("hot_spot"), F.sum("trips").alias("spot_trips"))
    return dense.join(labels.join(spots, "label"), "quarter").select("trip_id", "hot_spot", "spot_trips")
