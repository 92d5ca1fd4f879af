"""Pickup hot spots against a comparison of all made-up points."""

import random

import numpy as np
import pytest

from hexcab.operators.hot_spots import pickup_hot_spots
from hexcab.plans import jobs

DDL = "trip_id long, pickup_latitude double, pickup_longitude double"


def plain_hot_spots(rows, metres, per_mille):
    trips = sorted({row for row in rows if None not in row and 40 <= row[1] <= 42 and -75 <= row[2] <= -73})
    ids = [row[0] for row in trips]
    la, lo = np.radians(np.array([row[1:] for row in trips])).T
    chord = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
    near = 2 * 6_371_000 * np.arcsin(np.sqrt(chord)) <= metres
    dense = near.sum(axis=1) * 1000 >= per_mille * len(trips)
    spots, left = {}, set(np.flatnonzero(dense))
    while left:
        spot, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            spot.add(at)
            new = left.intersection(np.flatnonzero(near[at]))
            left -= new
            todo += new
        spots |= {ids[n]: (min(ids[m] for m in spot), len(spot)) for n in spot}
    return spots


def found(df):
    rows = df.collect()
    spots = {row.trip_id: (row.hot_spot, row.spot_trips) for row in rows}
    assert len(spots) == len(rows)
    return spots


@pytest.mark.parametrize("seed", [1, 2])
def test_hot_spots_match_a_comparison_of_all_points(spark, seed):
    rng = random.Random(seed)
    points = [(40.7, -73.95)] * 150
    # A curved street, round stands of different size, and scattered points.
    points += [(40.75 + t / 100 + rng.gauss(0, 2e-4), -73.9 + t * t / 100 + rng.gauss(0, 2e-4)) for t in (rng.random() for _ in range(500))]
    for _ in range(12):
        middle, size = (40.6 + rng.random() / 50, -73.8 + rng.random() / 50), rng.choice([3e-4, 1e-3, 2e-3])
        points += [(middle[0] + rng.gauss(0, size), middle[1] + rng.gauss(0, size)) for _ in range(70)]
    points += [(40.6 + rng.random() / 5, -74 + rng.random() / 5) for _ in range(400)]
    points += [(42.0, -73.0), (40.0, -75.0), (None, -73.9), (40.7, None), (0.0, 0.0), (42.1, -73.9)]
    rows = [(1000 + n, *point) for n, point in enumerate(rng.sample(points, len(points)))]
    rows += rows[::7]
    expected = plain_hot_spots(rows, 150, 12)
    assert len({spot for spot, _ in expected.values()}) > 5 and len(expected) < 1700
    assert found(pickup_hot_spots(spark.createDataFrame(rows, DDL), per_mille=12)) == expected


def test_hot_spots_of_source_trips(spark, sf0001):
    rows = [tuple(row) for row in jobs.clean_green(spark, sf0001, keep=("trip_id",)).select("trip_id", "pickup_latitude", "pickup_longitude").collect()]
    assert found(jobs.pickup_hot_spots(spark, sf0001)) == plain_hot_spots(rows, 150, 2)


def test_no_trips_have_no_hot_spots(spark):
    assert pickup_hot_spots(spark.createDataFrame([], DDL)).count() == 0
