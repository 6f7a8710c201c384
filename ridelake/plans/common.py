"""Helpers shared by the jobs: light/strict inputs and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, features
from ridelake.session import job_dir
from ridelake.sources import tables


def light_yellow(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean yellow trips."""
    return cleaning.clean_light(tables.yellow_trips(spark, base))


def strict_yellow_features(spark: SparkSession, base: str) -> DataFrame:
    """Strictly clean yellow trips with canonical times and time features."""
    yellow = cleaning.clean_strict(tables.yellow_trips(spark, base))
    return features.with_time_features(features.with_canonical_times(yellow))


def write_table(df: DataFrame, path: str, partition_by=(), replace: str = "table",
                max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    ``replace="table"`` replaces the whole table.  ``replace="partitions"``
    replaces only the partitions this write produces: the output is staged
    and moved into place when the job commits, so a failed run leaves no
    partial partition behind.  Rows are not shuffled before the write: each
    task writes the partitions its own rows belong to.
    """
    if replace not in ("table", "partitions"):
        raise ValueError(f"replace must be 'table' or 'partitions', not {replace!r}")
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        mode = "dynamic" if replace == "partitions" else "static"
        writer = writer.option("partitionOverwriteMode", mode)
    writer.parquet(path)
    # Read back with the written schema: nothing is inferred, so an empty
    # result reads back as an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def output_path(spark: SparkSession, job: str, base: str, table: str) -> str:
    """Where ``job`` writes ``table`` for the input folder ``base``."""
    return f"{job_dir(spark, job, base)}/{table}"


# DuckDB SQL fragments for the reference queries below each job.  The
# reference queries run over views named after the tables.

def nan_sql(column: str) -> str:
    """True when ``column`` holds NaN.

    The test goes through the value's text because DuckDB folds ``isnan`` to
    false in filters when Parquet statistics, which omit NaN, say a column
    has none.
    """
    return f"(CAST({column} AS VARCHAR) ILIKE '%nan%')"


# Light cleaning: passengers and distance present and not NaN, distance > 0.
LIGHT_SQL = (f"passenger_count IS NOT NULL AND NOT {nan_sql('passenger_count')} AND trip_distance IS NOT NULL "
             f"AND NOT {nan_sql('trip_distance')} AND trip_distance > 0")


def cut_micros_sql(ts: str) -> str:
    """Microseconds since 1970 of ``ts``, cut down to its whole second."""
    return f"(epoch_us({ts}) - ((epoch_us({ts}) % 1000000) + 1000000) % 1000000)"


def duration_sql(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> str:
    """Minutes between the whole seconds of two times, as a double."""
    return f"(CAST({cut_micros_sql(dropoff)} - {cut_micros_sql(pickup)} AS DOUBLE) / 60000000.0::DOUBLE)"


DURATION_SQL = duration_sql()

# Strict cleaning C1-C6 over the yellow time columns.
STRICT_SQL = (f"tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
              f"AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 "
              f"AND passenger_count >= 0 AND total_amount >= 0 "
              f"AND {DURATION_SQL} > 0 AND {DURATION_SQL} <= 360")


def folder_year_sql(path: str = "source_path") -> str:
    """DuckDB expression for the integer year folder of a lake path."""
    return f"TRY_CAST(regexp_extract({path}, '^lake/[^/]+/([0-9]{{4}})/', 1) AS INTEGER)"


def parse_time_sql(text: str) -> str:
    """Trip time text as a timestamp, null unless it has the accepted shape and is a real time."""
    return (f"CASE WHEN regexp_full_match(trim({text}), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
            f"THEN TRY_CAST(replace(trim({text}), 'T', ' ') AS TIMESTAMP) END")


def hour_sql(ts: str) -> str:
    """DuckDB expression for the hour of day as an integer."""
    return f"CAST(hour({ts}) AS INTEGER)"


HOUR_COLUMNS_SQL = ", ".join(f"h{h:02d}" for h in range(24))
