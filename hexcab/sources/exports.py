"""Daily CSV export of trip records and daily Parquet tables.

The export writes one folder of ';'-separated CSV per pickup day in a single
partitioned write: rows are shuffled by day and each task writes its share,
so no day has to fit in one task.  A ``_SUCCESS`` marker at the root records
a finished export; a later run skips it, and a run that finds a partial
export (no marker) writes it again from scratch.

Writer options keep values exact on reload: microsecond timestamps, quotes
escaped by doubling, no trimming of spaces, and NULL (empty field) kept apart
from the empty string (written as "").  Text may hold separators, quotes and
line breaks.  A record with a line break can't be found by a task that starts
in the middle of a file, so files are read whole; their length is limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.trips import pickup_date
from .landing import LOADED_TYPE

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
RECORDS_PER_FILE = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def export_finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def week_records(df: DataFrame, first_day: str, days: int) -> DataFrame:
    """Records whose pickup date is in [first_day, first_day + days - 1]."""
    start = F.to_date(F.lit(first_day))
    return df.where(pickup_date().between(start, F.date_add(start, days - 1)))


def export_daily_csv(df: DataFrame, path: str) -> None:
    """Write one CSV folder per pickup day (``pickup_date=YYYY-MM-DD``)."""
    out = df.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_date", pickup_date())
    # Gathers a day's rows, but splits a day too large for one task.
    (out.hint("rebalance", "pickup_date").write.mode("overwrite")
        .options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).partitionBy("pickup_date").csv(path))


def export_if_absent(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Export unless a finished export is already there; True if written."""
    if export_finished(spark, path):
        return False
    export_daily_csv(df, path)
    return True


def read_export(spark: SparkSession, path: str, source_schema: T.StructType) -> DataFrame:
    """Read an export back with the source schema plus its pickup_date.

    A record that doesn't fit the schema means a damaged export and stops the
    job.
    """
    # An empty field is NULL and a quoted empty one is empty text: NULL gets a
    # stand-in that no text holds, so that the reader keeps the two apart.
    options = CSV_OPTIONS | {"nullValue": "\u0000NULL\u0000", "emptyValue": "", "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}
    rows = spark.read.schema(source_schema).options(**options).csv(path)
    return rows.select(F.col("pickup_date").cast("date").alias("pickup_date"), *[f.name for f in source_schema.fields])


def load_export(spark: SparkSession, path: str, schema: list[tuple[str, str]]) -> DataFrame:
    """An export as rows of the daily tables: their shard and typed fields."""
    rows = read_export(spark, path, T.StructType([T.StructField(name, LOADED_TYPE[kind]) for name, kind in schema]))
    return rows.select(F.date_format("pickup_date", "'taxi_'yyyyMMdd").alias("shard"), *[name for name, _ in schema])


def replace_days(spark: SparkSession, rows: DataFrame, target: str, days: DataFrame | None = None) -> None:
    """Replace the daily partitions (by ``shard``) that ``rows`` covers.

    Dynamic partition overwrite leaves every other day as it was.  ``days``
    lists shards to empty even when ``rows`` has none for them (a day whose
    files held no good line).
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard")
    writer.parquet(target)
    if days is not None:
        _drop_empty_days(spark, rows, target, days)


def _drop_empty_days(spark: SparkSession, rows: DataFrame, target: str, days: DataFrame) -> None:
    present = rows.select("shard").distinct()
    # One row per day: the list of days in a load is small by nature.
    empty = [r.shard for r in days.join(present, "shard", "left_anti").collect()]
    if not empty:
        return
    nothing = spark.createDataFrame([], rows.drop("shard").schema)
    for shard in empty:
        nothing.write.mode("overwrite").parquet(f"{target.rstrip('/')}/shard={shard}")
