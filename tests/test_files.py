import datetime as dt

from hexcab.sources import exports, landing

FIELDS = [("a", "FLOAT"), ("b", "FLOAT"), ("c", "FLOAT")]


def _lines(spark, texts):
    rows = [("landing/x/taxi_2014-03-01.csv", n + 2, t) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_number long, line string")


def test_csv_line_rules(spark):
    lines = _lines(spark, ["1;2;3", "1;2", "1.0;;", "1;2;3;4", "x;2;3", '"1";"2";3\r', "1,5;2;3"])
    parsed = landing.parse_lines(lines, FIELDS).orderBy("line_number").collect()
    assert [r.reason for r in parsed] == [None, None, None, "surplus_field", "bad_value", None, "bad_value"]
    assert [r.field_name for r in parsed][4] == "a"
    good = landing.typed_rows(landing.parse_lines(lines, FIELDS), FIELDS).orderBy("line_number").collect()
    assert [(r.a, r.b, r.c) for r in good] == [(1.0, 2.0, 3.0), (1.0, 2.0, None), (1.0, None, None), (1.0, 2.0, 3.0)]


def test_quoted_separator_is_one_field(spark):
    schema = [("flag", "STRING"), ("n", "FLOAT")]
    lines = _lines(spark, ['"N;";1', "N;1;"])
    parsed = landing.parse_lines(lines, schema).orderBy("line_number").collect()
    assert parsed[0].reason is None and parsed[0].raw.flag == "N;"
    assert parsed[1].reason == "surplus_field"


def test_manifest_and_shard_names(spark):
    rows = [("a/taxi_2014-03-05.csv", 1, "h"), ("a/taxi_2014-03-05.csv", 2, "x"), ("a/taxi_2014-03-05.csv", 3, "x"),
            ("a/TAXI_2014-03-05.csv", 2, "x"), ("a/taxi_2014-03-05.csv.bak", 2, "x")]
    df = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    assert [tuple(r) for r in landing.landed_file_manifest(df).collect()] == [
        ("a/taxi_2014-03-05.csv", "taxi_20140305", 2)]


def test_export_and_reload_keep_values(spark, tmp_path):
    # Made-up records with values that CSV writers commonly mangle.
    rows = [
        (1, dt.datetime(2014, 3, 1, 5, 59, 59, 123456), 'a;"b', " N", 1.5),
        (2, dt.datetime(2014, 3, 1, 0, 0, 0), "", None, float("nan")),
        (3, dt.datetime(2014, 3, 2, 0, 0, 0), None, "y", -0.25),
        (4, dt.datetime(2014, 3, 2, 1, 0, 0), ';";', "two\nlines\r\n", float("-inf")),
    ]
    ddl = "trip_id bigint, pickup_datetime timestamp_ntz, vendor_id string, store_and_fwd_flag string, fare_amount double"
    df = spark.createDataFrame(rows, ddl)
    path = str(tmp_path / "export")
    assert exports.export_if_absent(spark, df, path)
    assert not exports.export_if_absent(spark, df, path)
    back = exports.read_export(spark, path, df.schema).orderBy("trip_id").collect()
    assert [r.pickup_date for r in back] == [dt.date(2014, 3, 1)] * 2 + [dt.date(2014, 3, 2)] * 2
    assert back[0].pickup_datetime == rows[0][1] and back[0].vendor_id == 'a;"b' and back[0].store_and_fwd_flag == " N"
    assert back[1].vendor_id == "" and back[1].store_and_fwd_flag is None
    assert back[1].fare_amount != back[1].fare_amount
    assert back[2].vendor_id is None
    schema = [("trip_id", "INTEGER"), ("pickup_datetime", "TIMESTAMP"), ("vendor_id", "STRING"),
              ("store_and_fwd_flag", "STRING"), ("fare_amount", "FLOAT")]
    assert tuple(back[3])[1:] == rows[3]
    loaded = exports.load_export(spark, path, schema).orderBy("trip_id").collect()
    assert [r.shard for r in loaded] == ["taxi_20140301"] * 2 + ["taxi_20140302"] * 2
    assert [r.vendor_id for r in loaded] == ['a;"b', "", None, ';";']
    assert loaded[0].pickup_datetime == rows[0][1] and loaded[0].vendor_id == 'a;"b'


def test_validation_matches_python_csv_reader(spark, sf001):
    import csv
    import os
    import re

    from hexcab.plans import jobs

    fields = [(r.field_name, r.field_type) for r in
              spark.read.parquet(os.path.join(sf001, "source_fields.parquet")).orderBy("ordinal").collect()]
    lines = spark.read.parquet(os.path.join(sf001, "trip_file_lines.parquet")).where("line_number > 1").collect()
    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    stamp = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")
    expected = set()
    for r in lines:
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        values = next(csv.reader([text], delimiter=";", quotechar='"'))
        if len(values) > len(fields):
            expected.add((r.file_path, r.line_number, "surplus_field", None))
            continue
        for (name, kind), value in zip(fields, values):
            if value == "":
                continue
            if kind in ("INTEGER", "FLOAT") and not number.match(value):
                expected.add((r.file_path, r.line_number, "bad_value", name))
                break
            if kind == "TIMESTAMP" and not stamp.match(value):
                expected.add((r.file_path, r.line_number, "bad_value", name))
                break
    got = {tuple(r) for r in jobs.validate_daily_files(spark, sf001).collect()}
    assert got == expected


def test_weekly_job_is_restartable_and_matches_direct_report(spark, sf0001):
    from hexcab.operators import cleaning, enrichment, popularity
    from hexcab.plans import jobs

    first = [tuple(r) for r in jobs.run_trip_week(spark, sf0001).collect()]
    again = [tuple(r) for r in jobs.run_trip_week(spark, sf0001).collect()]
    assert first == again and len(first) == 5
    week = jobs.in_dates(jobs.green_trips(spark, sf0001), "2014-03-01", "2014-03-07")
    direct = popularity.popularity_report(enrichment.enrich_trips(cleaning.clean_trips(week)))
    assert first == [tuple(r) for r in direct.collect()]


def test_landed_words_are_no_numbers_and_quoted_nothing_is_null(spark):
    parsed = landing.parse_lines(_lines(spark, ['NaN;2;3', '"";2;3', 'Infinity;2;3']), FIELDS).orderBy("line_number").collect()
    assert [r.reason for r in parsed] == ["bad_value", None, "bad_value"]
    assert parsed[1].raw.a is None


def test_later_loads_keep_earlier_ones(spark, tmp_path):
    from hexcab.plans import pipeline

    fields = spark.createDataFrame([("a", 1, "FLOAT"), ("b", 2, "STRING")], "field_name string, ordinal long, field_type string")
    before = spark.createDataFrame([("taxi_20140301", 1.0, "old"), ("taxi_20140303", 3.0, "old")], "shard string, a double, b string")

    def load(day, *lines):
        rows = [(f"in/taxi_2014-03-{day}.csv", n, text) for n, text in enumerate(("a;b", *lines), 1)]
        landed = spark.createDataFrame(rows, "file_path string, line_number long, line string")
        return pipeline.load_daily_files(spark, landed, fields, before, str(tmp_path / "tables"), str(tmp_path / "bad"))

    load("01", "5;new", "x;bad")
    result = load("02", "6;new")
    assert sorted(tuple(r) for r in result.tables.collect()) == [
        ("taxi_20140301", 5.0, "new"), ("taxi_20140302", 6.0, "new"), ("taxi_20140303", 3.0, "old")]
    assert [tuple(r) for r in result.loaded_per_shard.collect()] == [("taxi_20140302", 1)]


def test_lines_of_large_files_keep_their_numbers(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"taxi_2014-03-0{day}.csv").write_text("".join(f"{day};{n};{'x' * (n % 50)}\n" for n in range(1, 5001)))
    (tmp_path / "notes.csv").write_text("not a daily file\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        raw = landing.open_landed_files(spark.read, str(tmp_path))
        assert raw.select("_start").distinct().count() > 5
        lines = landing.numbered_lines(raw).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 10_000 and all(int(r.line.split(";")[1]) == r.line_number for r in lines)


def test_tables_from_a_folder(spark, tmp_path):
    from hexcab.plans import pipeline
    from hexcab.schema import CLEAN_COLUMNS

    kinds = {"pickup_datetime": "TIMESTAMP", "dropoff_datetime": "TIMESTAMP", "store_and_fwd_flag": "STRING", "rate_code": "STRING", "payment_type": "STRING"}
    fields = spark.createDataFrame([(c, n, kinds.get(c, "FLOAT")) for n, c in enumerate(CLEAN_COLUMNS)], "field_name string, ordinal long, field_type string")
    values = {"pickup_datetime": "2014-03-01 08:00:00", "pickup_longitude": "-73.9", "pickup_latitude": "40.7", "passenger_count": "1", "trip_distance": "2"}
    trip = ";".join(values.get(c, "") for c in CLEAN_COLUMNS)
    folder = tmp_path / "in"
    folder.mkdir()
    tables = pipeline.Tables.under(str(tmp_path / "out"))

    def build():
        return {r.table_name: r.row_count for r in pipeline.build_tables_from_folder(spark, str(folder), fields, tables).collect()}

    assert build() == {"clean": 0, "enriched": 0, "report": 0, "rejected": 0}
    (folder / "taxi_2014-03-01.csv").write_text(f"header\n{trip}\n{trip}\n{trip};more\n{trip.replace(';1;2;', ';0;2;')}\n")
    (folder / "taxi_2014-03-02.csv").write_text("header\n")
    for _ in range(2):
        assert build() == {"taxi_20140301": 3, "taxi_20140302": 0, "clean": 2, "enriched": 2, "report": 1, "rejected": 1}


def test_catching_up_keeps_the_tables_of_earlier_runs(spark, tmp_path):
    from hexcab.plans import pipeline

    fields = spark.createDataFrame([("a", 1, "FLOAT")], "field_name string, ordinal long, field_type string")
    before = spark.createDataFrame([("taxi_20140301", 1.0), ("taxi_20140303", 3.0)], "shard string, a double")
    landed = [("x/taxi_2014-03-02.csv", 1, "a"), ("x/taxi_2014-03-02.csv", 2, "5"), ("y/taxi_2014-03-02.csv", 2, "5"),
              ("x/taxi_2014-03-01.csv", 2, "7"), ("x/taxi_2014-03-01.csv", 3, "7"), ("x/other.csv", 2, "7")]
    lines = spark.createDataFrame(landed, "file_path string, line_number long, line string")
    got = pipeline.catch_up_daily_loads(spark, lines, fields, before, str(tmp_path / "tables"), str(tmp_path / "bad")).collect()
    assert sorted((r.run_date.day, r.shard[-2:], r.row_count, r.replaced) for r in got) == [
        (1, "01", 2, True), (1, "03", 1, False), (2, "01", 2, False), (2, "02", 2, True), (2, "03", 1, False)]
