"""Labelling trips with their daypart and hexagonal cells.

Row-by-row work with no shuffle: a daypart expression and two cell
expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import with_cell
from ..functions.trips import daypart
from ..schema import CLEAN_COLUMNS, ENRICHED_EXTRA
from .cleaning import one_row_per_trip


def add_daypart(df: DataFrame, ts_col: str = "pickup_datetime", out: str = "daypart") -> DataFrame:
    """Night 00:00:00-05:59:59, Morning 06-11:59:59, Noon 12-17:59:59,
    Evening 18-23:59:59 (ends included); any other time of day is NULL."""
    return df.withColumn(out, daypart(ts_col))


def add_pickup_hexagon(df: DataFrame, resolution: int = 9, out: str = "pickup_hexagon") -> DataFrame:
    return with_cell(df, "pickup_latitude", "pickup_longitude", out, resolution)


def add_dropoff_hexagon(df: DataFrame, resolution: int = 9, out: str = "dropoff_hexagon") -> DataFrame:
    return with_cell(df, "dropoff_latitude", "dropoff_longitude", out, resolution)


def enrich_trips(df: DataFrame, resolution: int = 9, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips plus daypart, pickup_hexagon and dropoff_hexagon.

    One output row per input row; ``keep`` names extra leading columns.
    """
    out = add_dropoff_hexagon(add_pickup_hexagon(add_daypart(df), resolution), resolution)
    return out.select(*keep, *CLEAN_COLUMNS, *ENRICHED_EXTRA)


def index_trip_cells(df: DataFrame, resolution: int = 9) -> DataFrame:
    """Pickup and drop-off cell of every trip, one row per trip_id."""
    trips = one_row_per_trip(df.select("trip_id", *[c for c in df.columns if c.endswith(("_latitude", "_longitude"))]))
    out = add_dropoff_hexagon(add_pickup_hexagon(trips, resolution), resolution)
    return out.select("trip_id", "pickup_hexagon", "dropoff_hexagon")


def label_dayparts(df: DataFrame) -> DataFrame:
    """Daypart of every trip's pickup time, one row per trip_id."""
    trips = one_row_per_trip(df.select("trip_id", "pickup_datetime"))
    return add_daypart(trips).select("trip_id", "pickup_datetime", F.col("daypart"))


# SQL statement of the same labels over a ``green_trips`` view.
LABEL_DAYPARTS_SQL = """
SELECT DISTINCT trip_id, pickup_datetime,
  CASE WHEN tod BETWEEN 0 AND 21599 THEN 'Night'
       WHEN tod BETWEEN 21600 AND 43199 THEN 'Morning'
       WHEN tod BETWEEN 43200 AND 64799 THEN 'Noon'
       WHEN tod BETWEEN 64800 AND 86399 THEN 'Evening' END AS daypart
FROM (SELECT trip_id, pickup_datetime,
             (epoch_us(pickup_datetime) - epoch_us(date_trunc('day', pickup_datetime))) / 1000000.0 AS tod
      FROM green_trips)
"""
