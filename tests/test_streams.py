import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hexcab.plans import jobs
from hexcab.streaming import jobs as streams
from hexcab.streaming import trips


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    """The source trips, dealt over a folder of several files."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    spark.read.parquet(os.path.join(sf0001, "green_trips.parquet")).repartition(4).write.parquet(f"{folder}/green_trips.parquet")
    return folder


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_counts_go_on_after_a_failure_and_take_in_new_files(spark, arrivals, tmp_path):
    source = spark.read.parquet(f"{arrivals}/green_trips.parquet")
    stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(f"{arrivals}/green_trips.parquet")
    counted = []

    def fails_once(batch):
        counted.append(batch)
        if len(counted) == 3:
            raise ValueError("stopped for the test")
        return trips.pickup_cell_trips(batch)

    with pytest.raises(StreamingQueryException):
        trips.run_totals(stream, fails_once, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    first = trips.read_totals(spark, str(tmp_path / "table")).agg(F.sum("trips")).first()[0]
    trips.run_totals(stream, fails_once, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert len(counted) == 5
    totals = trips.read_totals(spark, str(tmp_path / "table"))
    assert 0 < first < totals.agg(F.sum("trips")).first()[0]
    _same(totals, jobs.pickup_cell_counts(spark, arrivals))


def test_streamed_trips_equal_the_batch_and_are_appended_once(spark, arrivals, tmp_path):
    work = str(tmp_path / "work")
    for _ in range(2):
        enriched = streams.stream_clean_enrich(spark, arrivals, work)
        _same(enriched.drop("ehail_fee"), jobs.enriched_green(spark, arrivals, keep=("trip_id",)))


def test_hourly_streams_equal_the_batch(spark, sf0001):
    _same(streams.stream_hourly_cell_counts(spark, sf0001), jobs.hourly_cell_demand(spark, sf0001))
    top = streams.stream_top_routes_windowed(spark, sf0001)
    assert top.where("rank = 1").count() == top.select("window_start").distinct().count()
    assert top.agg(F.max("rank")).first()[0] <= 5


def test_landed_files_are_loaded_once_each(spark, tmp_path):
    fields = spark.createDataFrame([("a", 1, "FLOAT"), ("b", 2, "STRING")], "field_name string, ordinal long, field_type string")
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "taxi_2014-03-01.csv").write_text("a;b\n1;x\nbad;y\n")
    where = [str(tmp_path / name) for name in ("tables", "quarantine", "checkpoint")]
    trips.ingest_files(spark, str(tmp_path / "in"), fields, *where)
    (tmp_path / "in" / "deep" / "taxi_2014-03-02.csv").write_text("a;b\n2;x\n2;x\n")
    for _ in range(2):
        trips.ingest_files(spark, str(tmp_path / "in"), fields, *where)
    loaded = spark.read.parquet(where[0])
    assert sorted((r.shard, r.a) for r in loaded.collect()) == [("taxi_20140301", 1.0), ("taxi_20140302", 2.0), ("taxi_20140302", 2.0)]
    (bad,) = spark.read.parquet(where[1]).collect()
    assert bad.file_path.endswith("/in/taxi_2014-03-01.csv") and (bad.line_number, bad.reason) == (3, "bad_value")


def test_lateness_is_measured_on_the_clock_of_the_records(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    (tmp_path / "in").mkdir()
    try:
        stream = spark.readStream.schema("pickup_datetime timestamp_ntz").parquet(str(tmp_path / "in"))
        for hour in (9, 8):
            spark.sql(f"SELECT TIMESTAMP_NTZ'2014-03-01 {hour:02}:00:00' AS pickup_datetime").write.mode("append").parquet(str(tmp_path / "in"))
            trips.late_record_monitor(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rows = spark.read.parquet(str(tmp_path / "table")).orderBy("batch_id").collect()
    assert [(r.late_records, r.max_minutes_late) for r in rows] == [(0, None), (1, 60.0)]
