"""Reports of rolling weeks from stored counts, against reports built from all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hexcab.operators import cleaning, enrichment, popularity
from hexcab.plans import pipeline
from hexcab.sources import landing
from hexcab.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return [read_table(spark, sf0001, name) for name in ("trip_file_lines", "source_fields", "trip_shards")]


def report_rows(reports):
    return sorted(map(tuple, reports.collect()))


def test_rolling_reports_match_reports_over_all_rows(spark, inputs, tmp_path):
    lines, fields, shards = inputs
    reports = pipeline.rolling_reports(spark, lines, fields, shards, str(tmp_path / "once"), "once_daily", "once_reports")
    got = report_rows(reports)
    daily = spark.table("once_daily")
    dates = sorted({dt.datetime.strptime(row.shard, "taxi_%Y%m%d").date() for row in daily.select("shard").distinct().collect()})
    assert sorted({row[0] for row in got}) == dates
    enriched = enrichment.enrich_trips(cleaning.clean_trips(daily, ("shard",)), keep=("shard",))
    for date in (dates[0], dates[-1]):
        names = [(date - dt.timedelta(days=n)).strftime("taxi_%Y%m%d") for n in range(7)]
        expected = popularity.popularity_report(enriched.where(F.col("shard").isin(names)))
        assert [row[1:] for row in got if row[0] == date] == sorted(map(tuple, expected.collect()))

    # Files that come in two runs end in the same reports, and so does a repeated run.
    folder, late = str(tmp_path / "steps"), landing.file_date(F.col("file_path")) >= F.lit("2014-03-06")
    for arrived in (lines.where(~late), lines.where(late), lines.where(late)):
        reports = pipeline.rolling_reports(spark, arrived, fields, shards, folder, "steps_daily", "steps_reports")
    assert report_rows(reports) == got


def test_a_name_keeps_its_table(spark, tmp_path):
    for n in (1, 2):
        spark.range(n).write.parquet(str(tmp_path / f"t{n}"))
    assert pipeline.name_table(spark, str(tmp_path / "t1"), "kept_name").count() == 1
    with pytest.raises(ValueError):
        pipeline.name_table(spark, str(tmp_path / "t2"), "kept_name")
