import datetime as dt
import random

import pytest

from hexcab.operators import popularity, timelines

DAY = dt.datetime(2014, 3, 8)
DDL = ("trip_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_hexagon string, dropoff_hexagon string")


@pytest.fixture(scope="module")
def rows():
    """Made-up trips between a few cells; some repeat, lack a time or a cell, or run backwards."""
    rng = random.Random(3)
    rows = []
    for n in range(300):
        up = DAY + dt.timedelta(minutes=rng.randrange(2 * 24 * 60))
        off = up + dt.timedelta(seconds=rng.choice([-60, 0, 1, 600, 3600, 7200, 86400, 86401]))
        rows.append((n, rng.choice([up] * 9 + [None]), rng.choice([off] * 9 + [None]), rng.choice("aaab") if n % 11 else None, rng.choice("abc")))
    rows += [(900, DAY, DAY + dt.timedelta(hours=1), "x", "y"), (901, DAY + dt.timedelta(minutes=10), None, "x", "y"),
             (902, DAY + dt.timedelta(days=1, minutes=-5), None, "y", "x"), (903, DAY + dt.timedelta(days=1, minutes=5), None, "y", "x"),
             (904, DAY, None, "z", "z"), (905, DAY + dt.timedelta(minutes=10, seconds=1), None, "z", "z")]
    return rows + rows[:20]


def test_trips_under_way_match_a_count_at_every_moment(spark, rows):
    got = {r.clock_hour: r for r in timelines.trips_under_way(spark.createDataFrame(rows, DDL)).collect()}
    trips = [(up, off) for _, up, off, *_ in set(rows) if up and off and dt.timedelta(0) < off - up <= dt.timedelta(days=1)]
    hour, one = min(up for up, _ in trips).replace(minute=0), dt.timedelta(hours=1)
    while hour < max(off for _, off in trips):
        here = [(up, off) for up, off in trips if up < hour + one and off > hour]
        assert (hour in got) == bool(here)
        if here:
            moments = [hour, *[up for up, _ in here if up >= hour]]
            assert got[hour].peak_trips == max(sum(up <= m < off for up, off in here) for m in moments)
            assert got[hour].started == sum(up >= hour for up, _ in here)
            assert got[hour].avg_trips == pytest.approx(sum((min(off, hour + one) - max(up, hour)) / one for up, off in here))
        hour += one


def test_next_pickup_wait_matches_a_search(spark, rows):
    waits = {}
    for _, up, off, _, cell in rows:
        if up and off and off > up:
            later = [p - off for _, p, _, c, _ in rows if p and c == cell and p >= off]
            waits.setdefault(cell, []).append(min(later).total_seconds() / 60 if later else None)
    got = {r.hexagon: r for r in timelines.next_pickup_wait(spark.createDataFrame(rows, DDL)).collect()}
    assert got.keys() == waits.keys()
    for cell, all_waits in waits.items():
        found = [w for w in all_waits if w is not None]
        assert (got[cell].dropoffs, got[cell].followed) == (len(all_waits), len(found))
        assert got[cell].avg_wait_minutes == (pytest.approx(sum(found) / len(found)) if found else None)


def test_shareable_trips_match_all_pairs(spark, rows):
    trips = [r for r in set(rows) if r[1] and r[3]]
    expected = {}
    for n, up, _, a, b in trips:
        near = any(m != n and (c, d) == (a, b) and abs(other - up) <= dt.timedelta(minutes=10) for m, other, _, c, d in trips)
        total, shared = expected.get(up.date(), (0, 0))
        expected[up.date()] = (total + 1, shared + near)
    got = timelines.shareable_trips(spark.createDataFrame(rows, DDL)).collect()
    assert {r.pickup_date: (r.trips, r.shareable_trips) for r in got} == expected


def test_streaks_end_where_a_cell_drops_out_or_a_day_is_empty(spark):
    first = DAY.date()
    days = {0: "aab", 1: "abb", 2: "ccb", 4: "bbaNN", 5: "N"}
    rows = [(first + dt.timedelta(days=day), None if cell == "N" else cell, cells.count(cell)) for day, cells in days.items() for cell in set(cells)]
    got = popularity.popular_streaks(spark.createDataFrame(rows, "pickup_date date, pickup_hexagon string, trips long"), k=2).collect()
    assert {(r.pickup_hexagon, (r.first_date - first).days, (r.last_date - first).days, r.days, r.trips, r.best_rank) for r in got} == {
        ("a", 0, 1, 2, 3, 1), ("b", 0, 2, 3, 4, 1), ("c", 2, 2, 1, 2, 1), ("b", 4, 4, 1, 2, 1), (None, 4, 5, 2, 3, 1)}
    assert len(got) == 5
