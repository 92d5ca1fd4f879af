"""Nearest stands and report times against plain searches over made-up trips."""

import collections
import datetime as dt
import math
import random
import re

from hexcab.operators import timelines

DDL = "trip_id long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, pickup_hexagon string"


def miles(a, b):
    (la, lo), (la2, lo2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((la2 - la) / 2) ** 2 + math.cos(la) * math.cos(la2) * math.sin((lo2 - lo) / 2) ** 2
    return 2 * 3959 * math.asin(math.sqrt(h))


def test_report_ready_times(spark):
    rng, day = random.Random(6), dt.datetime(2014, 3, 1)
    trips = [(n, rng.choice([day + dt.timedelta(hours=rng.randrange(72))] * 20 + [None])) for n in range(500)]
    receipts = [(n, day + dt.timedelta(hours=6 * rng.choice([4, 5, 8, 30 if n % 40 == 0 else 6]))) for n in list(range(510)) + list(range(50))]
    got = {r.pickup_date: r for r in timelines.report_ready_times(
        spark.createDataFrame(receipts, "trip_id long, delivered_at timestamp_ntz"),
        spark.createDataFrame(trips + trips[:30], "trip_id long, pickup_datetime timestamp_ntz")).collect()}
    came, dates = collections.defaultdict(list), dict(trips)
    for n, at in receipts:
        if dates.get(n):
            came[dates[n].date()].append(at)
    assert got.keys() == came.keys()
    for date, times in came.items():
        ready = next(at for at in sorted(times) if 100 * sum(t <= at for t in times) >= 99 * len(times))
        end = dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1)
        assert tuple(got[date]) == (date, len(times), ready, max(times), (ready - end) / dt.timedelta(hours=1))
