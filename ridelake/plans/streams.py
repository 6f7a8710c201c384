"""Streaming jobs run over a folder's tables until all current input is consumed.

Each job keeps its checkpoint and output below the shared folder, keyed by
job and input, so running it again resumes from the checkpoint: input
already handled is neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.common import LIGHT_SQL, folder_year_sql, hour_sql
from ridelake.session import job_dir
from ridelake.sources.tables import table_path
from ridelake.streaming import jobs


# Version of the streaming jobs' state and output layout.  A change to a
# stream's aggregation must bump it, so that a checkpoint written by the
# earlier layout is never resumed with the new one.
STATE_VERSION = 1


def _dirs(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    root = job_dir(spark, f"{job}-v{STATE_VERSION}", base)
    return f"{root}/output", f"{root}/checkpoint"


def stream_clean_trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream yellow trips into a light-clean table partitioned by year; resumes from its checkpoint."""
    output, checkpoint = _dirs(spark, "stream_clean_trip_ingest", base)
    jobs.clean_trip_ingest(spark, table_path(base, "yellow_trips"), output, checkpoint)
    return jobs.read_ingested(spark, output)


def stream_hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Keep light-clean pickups per hour current while trips arrive; returns the latest snapshot."""
    output, checkpoint = _dirs(spark, "stream_hourly_demand", base)
    jobs.hourly_demand_stream(spark, table_path(base, "yellow_trips"), output, checkpoint)
    return jobs.read_latest_snapshot(spark, output)


def stream_zone_hour_demand(spark: SparkSession, base: str) -> DataFrame:
    """Keep light-clean pickups per (location, hour) current by upserting changed cells."""
    output, checkpoint = _dirs(spark, "stream_zone_hour_demand", base)
    jobs.zone_hour_demand_stream(spark, table_path(base, "yellow_trips"), output, checkpoint)
    return jobs.read_upserted_cells(spark, output)


def stream_daily_demand_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Daily pickups from a stream, each day written once after a one-day lateness allowance."""
    output, checkpoint = _dirs(spark, "stream_daily_demand_watermarked", base)
    jobs.daily_demand_watermarked(spark, table_path(base, "yellow_trips"), output, checkpoint)
    return jobs.read_daily(spark, output)


def incremental_file_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Newly listed lake data files, each handled exactly once across runs."""
    output, checkpoint = _dirs(spark, "incremental_file_discovery", base)
    jobs.file_discovery(spark, table_path(base, "lake_files"), output, checkpoint)
    return jobs.read_discovered(spark, output)


# Reference SQL (DuckDB): once all input has arrived, each stream's table
# equals the batch result below.

STREAM_CLEAN_TRIP_INGEST_SQL = f"""SELECT {folder_year_sql()} AS year, tpep_pickup_datetime, tpep_dropoff_datetime,
  PULocationID, passenger_count, trip_distance, total_amount, source_path FROM yellow_trips WHERE {LIGHT_SQL}"""

STREAM_HOURLY_DEMAND_SQL = f"""SELECT {hour_sql("tpep_pickup_datetime")} AS pickup_hour, COUNT(*) AS trip_count
FROM yellow_trips WHERE {LIGHT_SQL} GROUP BY 1"""

STREAM_ZONE_HOUR_DEMAND_SQL = f"""SELECT PULocationID AS location, {hour_sql("tpep_pickup_datetime")} AS hour,
  COUNT(*) AS trip_count FROM yellow_trips WHERE {LIGHT_SQL} GROUP BY 1, 2"""

INCREMENTAL_FILE_DISCOVERY_SQL = """SELECT path,
  regexp_extract(path, '^lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)$', 1) AS dataset,
  CAST(regexp_extract(path, '^lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)$', 2) AS INTEGER) AS year,
  CAST(len(columns) AS INTEGER) AS column_count
FROM lake_files WHERE regexp_full_match(path, 'lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)') AND size_bytes > 0"""
