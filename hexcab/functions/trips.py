"""Column expressions for trip validity, dayparts and routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import COORDINATE_COLUMNS


def _usable(c: Column) -> Column:
    """True when a numeric value is present and not NaN (never NULL)."""
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def positive(name: str) -> Column:
    """``name > 0``, NaN excluded.  NULL for a missing value, so that a filter
    on it reaches the scan."""
    c = F.col(name)
    return (c > 0) & ~F.isnan(c.cast("double"))


def coordinates_ok(cols=COORDINATE_COLUMNS) -> Column:
    """At least one coordinate is present, not NaN and not zero (never NULL)."""
    return reduce(lambda a, b: a | b, [_usable(F.col(c)) & F.coalesce(F.col(c) != 0, F.lit(False)) for c in cols])


def passengers_ok() -> Column:
    return positive("passenger_count")


def distance_ok() -> Column:
    return positive("trip_distance")


def is_clean() -> Column:
    """The three validity rules of the clean table, all at once, for filters:
    NULL counts as false."""
    return coordinates_ok() & passengers_ok() & distance_ok()


# Labels of the four dayparts and their inclusive bounds in seconds after
# midnight: 00:00:00-05:59:59, 06:00:00-11:59:59, 12:00:00-17:59:59,
# 18:00:00-23:59:59.  Times between a bound and the next second get no label.
DAYPARTS = (
    ("Night", 0, 21599),
    ("Morning", 21600, 43199),
    ("Noon", 43200, 64799),
    ("Evening", 64800, 86399),
)


def second_of_day(ts: str) -> Column:
    """Exact wall-clock time of day in seconds, microseconds kept (decimal)."""
    c = F.col(ts)
    secs = F.date_part(F.lit("SECOND"), c)
    return (F.hour(c) * 3600 + F.minute(c) * 60).cast("decimal(12,6)") + secs


def daypart(ts: str) -> Column:
    """Daypart of a timestamp's time of day; NULL off the labelled ranges."""
    tod = second_of_day(ts)
    expr = None
    for label, lo, hi in DAYPARTS:
        cond = tod.between(F.lit(lo).cast("decimal(12,6)"), F.lit(hi).cast("decimal(12,6)"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def route(pickup: str = "pickup_hexagon", dropoff: str = "dropoff_hexagon") -> Column:
    """``pickup-dropoff``; NULL when either end is NULL."""
    return F.concat(F.col(pickup), F.lit("-"), F.col(dropoff))


def clock_hour(ts: str) -> Column:
    """Start of a time's clock hour, whatever the session time zone."""
    return F.to_date(F.col(ts)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(F.col(ts)))


def pickup_date(ts: str = "pickup_datetime") -> Column:
    return F.to_date(F.col(ts))


# Mean radius of the earth.
EARTH_MILES = 3959.0
EARTH_METRES = 6_371_000.0


def arc_between(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Angle between two points given in degrees, as seen from the earth's centre, in radians."""
    north, east = F.radians(to_latitude - latitude) / 2, F.radians(to_longitude - longitude) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * F.pow(F.sin(east), 2)
    return 2 * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def miles_between(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    return EARTH_MILES * arc_between(latitude, longitude, to_latitude, to_longitude)


# The validity rules as SQL text, for engines that run the same tables.
CLEAN_PREDICATE_SQL = (
    "(coalesce(pickup_longitude <> 0 AND NOT isnan(pickup_longitude), false)"
    " OR coalesce(pickup_latitude <> 0 AND NOT isnan(pickup_latitude), false)"
    " OR coalesce(dropoff_longitude <> 0 AND NOT isnan(dropoff_longitude), false)"
    " OR coalesce(dropoff_latitude <> 0 AND NOT isnan(dropoff_latitude), false))"
    " AND coalesce(passenger_count > 0, false)"
    " AND coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false)"
)
