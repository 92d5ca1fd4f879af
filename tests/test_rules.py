import datetime as dt

from pyspark.sql import functions as F

from hexcab.operators import cleaning, enrichment, popularity
from hexcab.schema import CLEAN_COLUMNS, REPORT_COLUMNS

TRIP_DDL = ", ".join(
    [f"{c} {'timestamp_ntz' if c.endswith('datetime') else 'string' if c in ('store_and_fwd_flag', 'rate_code', 'payment_type') else 'double'}"
     for c in CLEAN_COLUMNS]
)


def trip(plon, plat, dlon, dlat, passengers, distance, when=dt.datetime(2014, 3, 1, 12)):
    values = {c: None for c in CLEAN_COLUMNS}
    values.update(pickup_datetime=when, pickup_longitude=plon, pickup_latitude=plat, dropoff_longitude=dlon,
                  dropoff_latitude=dlat, passenger_count=passengers, trip_distance=distance)
    return tuple(values[c] for c in CLEAN_COLUMNS)


def test_cleaning_rules(spark):
    nan = float("nan")
    # Made-up trips, one per validity case.
    rows = [
        trip(-73.9, 40.7, -73.8, 40.6, 1.0, 1.0),     # kept
        trip(-73.9, 40.7, -73.8, 40.6, 1.0, 1.0),     # an exact repeat is kept too
        trip(0.0, 0.0, 0.0, 0.0, 1.0, 1.0),           # all zero: dropped
        trip(0.0, 0.0, -73.8, 40.6, 1.0, 1.0),        # one real end: kept
        trip(None, 40.7, -73.8, 40.6, 1.0, 1.0),      # kept, NULL pickup cell
        trip(None, 0.0, 0.0, 0.0, 1.0, 1.0),          # dropped
        trip(-73.9, 40.7, -73.8, 40.6, 0.0, 1.0),     # no passengers
        trip(-73.9, 40.7, -73.8, 40.6, None, 1.0),
        trip(-73.9, 40.7, -73.8, 40.6, 1.0, 0.0),     # no distance
        trip(-73.9, 40.7, -73.8, 40.6, 1.0, -1.0),
        trip(-73.9, 40.7, -73.8, 40.6, 1.0, nan),
        trip(-73.9, 40.7, -73.8, 40.6, nan, 1.0),
    ]
    df = spark.createDataFrame(rows, TRIP_DDL)
    clean = cleaning.clean_trips(df)
    assert clean.count() == 4
    assert cleaning.clean_trips(clean).count() == 4
    assert clean.columns == list(CLEAN_COLUMNS)
    enriched = enrichment.enrich_trips(clean).collect()
    assert sum(r.pickup_hexagon is None for r in enriched) == 1


def test_dayparts(spark):
    cases = [
        ("00:00:00", "Night"), ("05:59:59", "Night"), ("06:00:00", "Morning"), ("11:59:59", "Morning"),
        ("12:00:00", "Noon"), ("17:59:59", "Noon"), ("18:00:00", "Evening"), ("23:59:59", "Evening"),
        ("05:59:59.500000", None), ("23:59:59.000001", None),
    ]
    rows = [(dt.datetime.fromisoformat(f"2014-03-01T{t}"),) for t, _ in cases] + [(None,)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz")
    got = [r.daypart for r in enrichment.add_daypart(df).collect()]
    assert got == [label for _, label in cases] + [None]


def test_daypart_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 3, 1, 5, 59, 59),)], "pickup_datetime timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert enrichment.add_daypart(df).first().daypart == "Night"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _cells(spark, pairs):
    return spark.createDataFrame(pairs, "pickup_hexagon string, dropoff_hexagon string")


def test_report_with_short_lists(spark):
    report = popularity.popularity_report(_cells(spark, [("a", "x"), ("a", "x"), ("b", "x"), ("c", "x")]))
    assert report.columns == list(REPORT_COLUMNS)
    assert [tuple(r) for r in report.collect()] == [
        (1, "a", 2, "x", 4, "a-x", 2), (2, "b", 1, None, None, None, None), (3, "c", 1, None, None, None, None)]
    report = popularity.popularity_report(_cells(spark, [("a", "x"), ("a", "y"), ("a", "z")]))
    assert [tuple(r) for r in report.collect()] == [(1, "a", 3, "x", 1, "a-x", 1)]
    empty = popularity.popularity_report(_cells(spark, []))
    assert empty.count() == 0 and len(empty.columns) == 7


def test_report_ties_and_null_groups(spark):
    pairs = [("b", "y"), ("a", "y"), (None, "y"), (None, "y"), ("c", None)]
    rows = [tuple(r) for r in popularity.popularity_report(_cells(spark, pairs)).collect()]
    assert [r[1] for r in rows] == [None, "a", "b", "c"]
    assert rows[0][3:5] == ("y", 4) and rows[1][3:5] == (None, 1)
    assert rows[0][5:] == (None, 3)


def test_global_rank_matches_brute_force(spark):
    from hexcab.operators.ranking import global_rank, popularity_order

    rows = [(f"k{i % 37}", (i * 7919) % 13) for i in range(500)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k string, trips long").repartition(7)
    got = [(r.rank, r.k, r.trips) for r in global_rank(df, popularity_order("trips", "k")).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert [(g[1], g[2]) for g in got] == expected
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))


def test_rule_counts_laws(spark):
    rows = [trip(-73.9, 40.7, -73.8, 40.6, 1.0, 1.0), trip(0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            trip(None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, TRIP_DDL)
    counts = {r.rule: r.row_count for r in cleaning.cleaning_rule_counts(df).collect()}
    assert counts == {"coordinates": 2, "passengers": 2, "distance": 2, "any": 2, "clean": 1, "all": 3}
    assert counts["any"] + counts["clean"] == counts["all"]


def test_top_k_per_group_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    groups = ["Night", "Noon", None]
    keys = ["a", "b", "c", "d", "e", "f", "g", None]
    rows = [(rng.choice(groups), rng.choice(keys)) for _ in range(400)]
    df = spark.createDataFrame(rows, "daypart string, pickup_hexagon string")
    counts = df.groupBy("daypart", "pickup_hexagon").agg(F.count(F.lit(1)).alias("trips"))
    got = {tuple(r) for r in popularity.top_cells_by_group(counts, "daypart", "pickup_hexagon", 5).collect()}
    expected = []
    for g in groups:
        tally = {}
        for rg, key in rows:
            if rg == g:
                tally[key] = tally.get(key, 0) + 1
        order = sorted(tally.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
        expected += [(g, n + 1, key, c) for n, (key, c) in enumerate(order)]
    assert got == set(expected)


def test_global_rank_keeps_all_rows_and_columns(spark):
    from pyspark.sql import functions as F

    from hexcab.operators.ranking import global_rank

    df = spark.range(0, 20_000, 1, 7).select((F.col("id") * 7919 % 20_000).alias("n"), F.col("id").alias("other"), F.lit("x").alias("more"))
    ranked = global_rank(df, [F.col("n").desc()])
    assert ranked.where(F.col("rank") != 20_000 - F.col("n")).count() == 0
    assert ranked.select("rank", "other").distinct().count() == 20_000
