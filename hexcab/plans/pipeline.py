"""Multi-step jobs: load landed files, refresh the report, run a whole week.

Each step writes its table with overwrite semantics and the next step reads
what was written, so stopping the job anywhere and starting it again gives
the same files and tables.  The CSV export is skipped when a finished one
exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, enrichment, popularity
from ..sources import exports, landing


@dataclass(frozen=True)
class Tables:
    """Paths of the tables that a report run stores."""

    daily: str
    clean: str
    enriched: str
    report: str
    rejected: str

    @classmethod
    def under(cls, folder: str) -> Tables:
        return cls(*[f"{folder.rstrip('/')}/{name}" for name in ("daily", "clean", "enriched", "report", "rejected")])


@dataclass
class LoadResult:
    tables: DataFrame       # the daily tables after the load
    rejected: DataFrame     # quarantined lines with their reasons
    loaded_per_shard: DataFrame


def _replace(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Store ``df`` at ``path`` in place of what is there; read it back."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    # With the schema given, a table without any row can be read too.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def load_daily_files(spark: SparkSession, lines: DataFrame, fields: DataFrame, before: DataFrame | None,
                     target: str, quarantine: str) -> LoadResult:
    """Load landed daily files into the daily tables at ``target``.

    Days that have files are replaced by the files' good lines; other days
    are not touched.  ``before`` (may be None) fills ``target`` on its first
    load; later loads go on from what is there.  Rejected lines go to
    ``quarantine``, and the rows loaded per shard to a table beside it.
    """
    good, rejected = landing.loaded_shards(lines, fields)
    rejected = _replace(rejected, quarantine)
    days = landing.shards_with_files(lines)
    if before is not None:
        good = good.select(*before.columns)
        if not exports.path_exists(spark, f"{target}/_SUCCESS"):
            before.write.mode("overwrite").partitionBy("shard").parquet(target)
    exports.replace_days(spark, good, target, days)
    loaded = days.join(good.groupBy("shard").agg(F.count(F.lit(1)).alias("rows_loaded")), "shard", "left").na.fill(0)
    tables = spark.read.schema(good.schema).parquet(target).select("shard", *[c for c in good.columns if c != "shard"])
    return LoadResult(tables, rejected, _replace(loaded, f"{quarantine}_loaded"))


def catch_up_daily_loads(spark: SparkSession, lines: DataFrame, fields: DataFrame, before: DataFrame,
                         target: str, quarantine: str) -> DataFrame:
    """Load landed files day by day, as if one run a day had taken them.

    Returns the rows of every daily table after every run; ``replaced`` marks
    the table that the run loaded.
    """
    lines = lines.withColumn("_date", landing.file_date(F.col("file_path"))).where("_date IS NOT NULL")
    history = None
    # One run per date of the files' names.
    for (day,) in lines.select("_date").distinct().orderBy("_date").collect():
        arrived = lines.where(F.col("_date") == F.lit(day)).drop("_date")
        tables = load_daily_files(spark, arrived, fields, before, target, f"{quarantine}/{day}").tables
        rows = tables.groupBy("shard").agg(F.count("*").alias("row_count")).select(
            F.lit(day).alias("run_date"), "shard", "row_count", (F.col("shard") == F.date_format(F.lit(day), "'taxi_'yyyyMMdd")).alias("replaced"))
        # Stored before the next run changes the tables.
        rows = _replace(rows, f"{quarantine}/{day}_tables")
        history = rows if history is None else history.union(rows)
    if history is None:
        return spark.createDataFrame([], "run_date date, shard string, row_count long, replaced boolean")
    return history


def build_report(daily: DataFrame, tables: Tables, k: int = 5) -> DataFrame:
    """daily tables -> clean -> enriched -> report, each stored."""
    clean = _replace(cleaning.clean_trips(daily), tables.clean)
    enriched = _replace(enrichment.enrich_trips(clean), tables.enriched)
    return _replace(popularity.popularity_report(enriched, k), tables.report).orderBy("rank")


def name_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Enter the Parquet table at ``path`` into the catalog as ``name``, and read it from there.

    The files stay where they are.  A name that stands for another table is an
    error.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet")
    elif not spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first().data_type.endswith(path):
        raise ValueError(f"{name} is another table")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def rolling_reports(spark: SparkSession, lines: DataFrame, fields: DataFrame, before: DataFrame | None, workdir: str,
                    daily_name: str, reports_name: str, days: int = 7, k: int = 5) -> DataFrame:
    """Load landed files, then bring the report of every span of ``days`` dates up to date.

    Trips per pair of cells are stored for each daily table.  A run counts only
    the tables that it replaces; reports add up what is stored.  Each date
    whose table holds rows gets the report of the span that ends on it.  The
    daily tables and the reports are catalog tables under the names given;
    all files lie in ``workdir``, from which the next run goes on.
    """
    daily, counts = f"{workdir}/daily", f"{workdir}/pair_counts"
    first_run = not exports.path_exists(spark, f"{counts}/_SUCCESS")
    result = load_daily_files(spark, lines, fields, before, daily, f"{workdir}/rejected")
    replaced = landing.shards_with_files(lines)
    # A load has few days; as a list they restrict the scan to their tables.
    tables = result.tables if first_run else result.tables.where(F.col("shard").isin([row.shard for row in replaced.collect()]))
    pairs = popularity.pair_counts(enrichment.enrich_trips(cleaning.clean_trips(tables, ("shard",)), keep=("shard",)), "shard")
    exports.replace_days(spark, pairs.select("pickup_hexagon", "dropoff_hexagon", "trips", "shard"), counts, replaced)

    date = F.to_date(F.substring("shard", -8, 8), "yyyyMMdd")
    ends = result.tables.select("shard").distinct().select(date.alias("report_date"))
    stored = spark.read.schema("pickup_hexagon string, dropoff_hexagon string, trips long, shard string").parquet(counts)
    spans = stored.withColumn("report_date", F.explode(F.sequence(date, F.date_add(date, days - 1)))).join(F.broadcast(ends), "report_date")
    spans = popularity.pair_counts(spans, "report_date", total="trips")
    _replace(popularity.popularity_reports(spans, "report_date", k), f"{workdir}/reports")
    name_table(spark, daily, daily_name)
    return name_table(spark, f"{workdir}/reports", reports_name)


def build_tables_from_folder(spark: SparkSession, folder: str, fields: DataFrame, tables: Tables) -> DataFrame:
    """Load a folder of daily CSV files and build all tables up to the report.

    Returns the rows of each table stored.  A table goes by the last part of
    its path, a daily one by its day: taxi_YYYYMMDD.
    """
    lines = landing.numbered_lines(landing.open_landed_files(spark.read, folder))
    good, rejected = landing.loaded_shards(lines, fields)
    rejected = _replace(rejected, tables.rejected)
    daily = _replace(good, tables.daily, "shard")
    build_report(daily, tables)
    days = landing.shards_with_files(lines).join(daily.groupBy("shard").agg(F.count("*").alias("row_count")), "shard", "left")
    counts = days.select(F.col("shard").alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"))
    for path in (tables.clean, tables.enriched, tables.report, tables.rejected):
        counts = counts.union(spark.read.parquet(path).select(F.lit(path.rsplit("/", 1)[-1]), F.count("*")))
    return counts


def run_pipeline(spark: SparkSession, source: DataFrame, fields: DataFrame, workdir: str, start: str,
                 days: int = 7) -> DataFrame:
    """Export, load, clean, enrich and report one week as a restartable job."""
    export_dir, tables = f"{workdir}/export", Tables.under(workdir)
    exports.export_if_absent(spark, exports.week_records(source, start, days), export_dir)
    daily = exports.load_export(spark, export_dir, landing.source_schema(fields))
    return build_report(_replace(daily, tables.daily, "shard"), tables)
