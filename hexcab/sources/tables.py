"""Reading the stored trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files, later ones included."""
    path = f"{base_dir.rstrip('/')}/{name}.parque"
    # A stream takes a plain path for a folder.  A pattern finds a single file too.
    return spark.readStream.schema(spark.read.parquet(f"{path}t").schema).parquet(f"{path}[t]")
