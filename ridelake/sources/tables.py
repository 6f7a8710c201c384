"""Batch and streaming readers for the trip tables.

Each table is read with its declared schema, so a file whose footer types
drift from the declaration fails loudly instead of being silently
re-interpreted, and no footer has to be opened just to infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.columns import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    declared = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if declared:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base, name))


def yellow_trips(spark: SparkSession, base: str) -> DataFrame:
    """Modern-era yellow trips (2015 on) with their declared schema."""
    return read_table(spark, base, "yellow_trips")


def green_trips(spark: SparkSession, base: str) -> DataFrame:
    """Green (street-hail) trips with their declared schema."""
    return read_table(spark, base, "green_trips")


def legacy_trips(spark: SparkSession, base: str) -> DataFrame:
    """Older-era yellow trips with text times, with their declared schema."""
    return read_table(spark, base, "legacy_trips")


def lake_files(spark: SparkSession, base: str) -> DataFrame:
    """The lake listing: one row per stored object with its footer schema."""
    return read_table(spark, base, "lake_files")


def taxi_zones(spark: SparkSession, base: str) -> DataFrame:
    """The zone lookup: id, borough, zone name and service zone."""
    return read_table(spark, base, "taxi_zones")


def stream_table(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as an unbounded stream with a declared schema.

    ``path`` may be a folder that receives new files over time, or a single
    file, which is then the whole stream.  New files are picked up once each;
    the query's checkpoint records which files were processed.
    """
    # Spark skips files a week older than the newest one; a late delivery must still arrive.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A file source needs a folder to list.  A glob of exactly one name,
    # relative to the parent folder, matches the file itself or, for a
    # folder, the files inside it.
    return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
