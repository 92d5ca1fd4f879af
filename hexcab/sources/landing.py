"""Landed daily CSV files: manifest, typed parsing, validation and loading.

Files arrive as text lines (path, line number, text).  A line is split on ';'
outside double quotes by Spark's own CSV parser (``from_csv``), so parsing is
JVM-side and runs per line in parallel.  The field list and types come from
the catalog table of the source schema; integers are widened to double so
that values written as ``3.0`` load.

A line is rejected when it has more fields than the schema (``surplus_field``)
or when a non-empty field does not parse as its type (``bad_value``).  Short
lines are accepted: missing trailing fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ..session import fresh_path

# A landed file's name: taxi_YYYY-MM-DD.csv, compared exactly.
FILE_NAME_PATTERN = r"^taxi_(\d{4})-(\d{2})-(\d{2})\.csv$"
# What a numeric field may hold: a signed decimal number, optional point and
# exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What a timestamp field may hold: YYYY-MM-DD HH:MM:SS with optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Catalog type name -> Spark type of the loaded column (integers widened).
LOADED_TYPE = {
    "INTEGER": T.DoubleType(),
    "INT64": T.DoubleType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampNTZType(),
    "DATETIME": T.TimestampNTZType(),
}


def source_schema(fields: DataFrame) -> list[tuple[str, str]]:
    """(name, catalog type) of each source field in order.

    The catalog table holds one row per field of the source table (a few
    dozen rows at most), so it is read to the driver to build the schema.
    """
    rows = fields.select("field_name", "ordinal", "field_type").orderBy("ordinal").collect()
    return [(r.field_name, r.field_type.upper()) for r in rows]


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def shard_of(path: Column) -> Column:
    """taxi_2014-03-05.csv -> taxi_20140305; NULL for other names."""
    name = file_name(path)
    ok = name.rlike(FILE_NAME_PATTERN)
    return F.when(ok, F.concat(F.lit("taxi_"), F.regexp_replace(F.regexp_extract(name, r"^taxi_([0-9-]+)\.csv$", 1), "-", "")))


def file_date(path: Column) -> Column:
    name = file_name(path)
    return F.when(name.rlike(FILE_NAME_PATTERN), F.to_date(F.regexp_extract(name, r"^taxi_([0-9-]+)\.csv$", 1)))


def open_landed_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The text lines of all daily files in ``folder`` and its subfolders.

    Takes a batch or a stream reader.  :func:`numbered_lines` gives the lines
    their numbers.
    """
    lines = reader.format("text").options(lineSep="\n", pathGlobFilter="taxi_*.csv", recursiveFileLookup=True).load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
                        F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_number, line) of lines from :func:`open_landed_files`.

    Spark reads a large file in several blocks.  A line's number is its place
    in its block plus the lines of the blocks before, so no task needs to see
    a whole file.
    """
    # The lines are read twice, for the sizes and for the numbers: store them,
    # so that both see the same places.
    path = fresh_path(lines.sparkSession, "landed_lines")
    lines.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    lines = lines.sparkSession.read.parquet(path)
    blocks = lines.groupBy("file_path", "_start").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_start", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["file_path", "_start"]).select("file_path", (F.col("_place") + F.col("_shift")).alias("line_number"), "line")


def landed_file_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file with a daily name: its shard and data lines."""
    named = lines.where(file_name(F.col("file_path")).rlike(FILE_NAME_PATTERN))
    return named.groupBy("file_path").agg(
        F.first(shard_of(F.col("file_path"))).alias("shard"),
        F.count(F.when(F.col("line_number") > 1, F.lit(1))).alias("data_lines"),
    )


def _field_ok(column: str, catalog_type: str) -> Column:
    """True when a raw field value can be read as its type (NULL is fine)."""
    raw = F.col(column)
    kind = LOADED_TYPE.get(catalog_type, T.StringType())
    if isinstance(kind, T.DoubleType):
        return raw.isNull() | raw.rlike(NUMBER_PATTERN)
    if isinstance(kind, T.TimestampNTZType):
        valid = F.expr(f"try_cast(`{column}` AS TIMESTAMP_NTZ)").isNotNull()
        return raw.isNull() | (raw.rlike(TIMESTAMP_PATTERN) & valid)
    return F.lit(True)


def data_lines(lines: DataFrame) -> DataFrame:
    """Landed lines without each file's header (line 1)."""
    return lines.where(F.col("line_number") > 1)


def parse_lines(lines: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Split each data line into raw string fields and judge it.

    ``lines`` holds data lines only (see :func:`data_lines`).  Output columns:
    file_path, line_number, ``raw`` (struct of strings, NULL for empty or
    missing fields), ``reason`` and ``field_name`` (NULL for good lines).
    """
    names = [n for n, _ in schema]
    text = F.regexp_replace(F.col("line"), "\r$", "")
    # Fields are separated by ';' outside double quotes.
    separators = F.length(F.regexp_replace(F.regexp_replace(text, '"[^"]*"', ""), "[^;]", ""))
    ddl = ", ".join(f"`c{n}` STRING" for n in range(len(names)))
    options = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = lines.select(
        "file_path", "line_number",
        F.from_csv(text, ddl, options).alias("_csv"),
        (separators + 1).alias("_fields"),
    )
    # One column per field, then one validity flag per field, each a small
    # expression of its own; a single nested expression over all fields would
    # compile into one method too large for the JIT.
    parsed = parsed.select("file_path", "line_number", "_fields", *[
        F.when(F.col(f"_csv.c{n}") != "", F.col(f"_csv.c{n}")).alias(f"_r{n}") for n in range(len(names))
    ])
    parsed = parsed.withColumns({
        f"_ok{n}": _field_ok(f"_r{n}", kind) for n, (_, kind) in enumerate(schema)
    })
    first_bad = F.coalesce(*[F.when(~F.col(f"_ok{n}"), F.lit(name)) for n, name in enumerate(names)])
    surplus = F.col("_fields") > len(names)
    reason = F.when(surplus, F.lit("surplus_field")).when(first_bad.isNotNull(), F.lit("bad_value"))
    raw = F.struct(*[F.col(f"_r{n}").alias(name) for n, name in enumerate(names)])
    judged = F.struct(raw.alias("raw"), reason.alias("reason"), F.when(~surplus, first_bad).alias("field_name"))
    # explode(array(x)) keeps one row per line; as a Generate node it stops
    # later filters on the verdict from being pushed below it, where they
    # would inline the CSV parse once per field reference.
    return parsed.select("file_path", "line_number", F.explode(F.array(judged)).alias("_j")).select(
        "file_path", "line_number", "_j.raw", "_j.reason", "_j.field_name")


def typed_rows(parsed: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Good lines as typed columns in source order, with their file path."""
    cols = []
    for name, kind in schema:
        target = LOADED_TYPE.get(kind, T.StringType())
        cols.append(F.col(f"raw.`{name}`").cast(target).alias(name))
    return parsed.where(F.col("reason").isNull()).select("file_path", "line_number", *cols)


def validate_daily_files(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Every landed data line a typed load must reject, with the reason."""
    parsed = parse_lines(data_lines(lines), source_schema(fields))
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_number", "reason", "field_name")


def late_file_records(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Loaded records whose pickup day is not the day in the file's name."""
    schema = source_schema(fields)
    rows = typed_rows(parse_lines(data_lines(lines), schema), schema)
    rows = rows.select(
        "file_path", "line_number",
        file_date(F.col("file_path")).alias("file_date"),
        F.to_date("pickup_datetime").alias("pickup_date"),
    ).where(F.col("file_date").isNotNull())
    late = rows.where(F.col("pickup_date").isNull() | (F.col("pickup_date") != F.col("file_date")))
    return late.withColumn("days_late", F.datediff("file_date", "pickup_date"))


def loaded_shards(lines: DataFrame, fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with their shard, rejected lines) of the daily files.

    The judged lines are stored, so that each is parsed once for both.
    """
    schema = source_schema(fields)
    named = lines.where(file_name(F.col("file_path")).rlike(FILE_NAME_PATTERN))
    path = fresh_path(lines.sparkSession, "judged_lines")
    parse_lines(data_lines(named), schema).write.parquet(path)
    parsed = lines.sparkSession.read.parquet(path)
    good = typed_rows(parsed, schema).select(shard_of(F.col("file_path")).alias("shard"), *[n for n, _ in schema])
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_number", "reason", "field_name")
    return good, rejected


def shards_with_files(lines: DataFrame) -> DataFrame:
    named = lines.where(file_name(F.col("file_path")).rlike(FILE_NAME_PATTERN))
    return named.select(shard_of(F.col("file_path")).alias("shard")).distinct()


# SQL statement of the manifest over a ``trip_file_lines`` view.
LANDED_FILE_MANIFEST_SQL = r"""
SELECT file_path,
       'taxi_' || replace(regexp_extract(file_path, 'taxi_([0-9-]+)\.csv$', 1), '-', '') AS shard,
       count(*) FILTER (WHERE line_number > 1) AS data_lines
FROM trip_file_lines
WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^taxi_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$')
GROUP BY file_path
"""
