"""Data-quality jobs over the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.columns import YELLOW_SCHEMA
from ridelake.operators import features, quality
from ridelake.plans.common import nan_sql, output_path, parse_time_sql, write_table
from ridelake.sources import tables

YELLOW_COLUMNS = tuple(part.strip().split(" ")[0] for part in YELLOW_SCHEMA.split(","))


def dedupe_exact_trips(spark: SparkSession, base: str) -> DataFrame:
    """Write one copy of each distinct yellow row and return the written table."""
    deduped = quality.dedupe_exact(tables.yellow_trips(spark, base))
    path = output_path(spark, "dedupe_exact_trips", base, "trips")
    return write_table(deduped, path)


def duplicate_row_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: rows, distinct rows and exact repeats."""
    return quality.duplicate_row_report(tables.yellow_trips(spark, base))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null and NaN counts for every yellow column."""
    return quality.column_null_profile(tables.yellow_trips(spark, base))


def late_rows_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: pickups before and after the month the file is named for."""
    return quality.late_rows_by_file(tables.yellow_trips(spark, base))


def unparseable_legacy_times(spark: SparkSession, base: str) -> DataFrame:
    """Write legacy rows with unreadable pickup text to a quarantine table; report per raw text."""
    rejected = quality.unparseable_times(tables.legacy_trips(spark, base), "pickup_datetime")
    path = output_path(spark, "unparseable_legacy_times", base, "quarantine")
    return quality.unparseable_time_report(write_table(rejected, path), "pickup_datetime")


def legacy_payment_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Legacy payment labels normalised for case and spacing, with trip counts and raw spellings."""
    return quality.label_counts(tables.legacy_trips(spark, base), "payment_type")


def sample_trips_by_year(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% Bernoulli sample of yellow trips, tagged with the year folder."""
    from ridelake.operators import sketches

    yellow = features.with_folder_year(tables.yellow_trips(spark, base))
    return sketches.sample_rows(yellow, fraction, seed).select(
        "year", "tpep_pickup_datetime", "PULocationID", "trip_distance", "total_amount")


# Reference SQL (DuckDB) for the jobs above.

_YELLOW_COLUMNS_SQL = ", ".join(YELLOW_COLUMNS)

DEDUPE_EXACT_TRIPS_SQL = f"SELECT DISTINCT {_YELLOW_COLUMNS_SQL} FROM yellow_trips"

DUPLICATE_ROW_REPORT_SQL = f"""SELECT source_path, SUM(copies) AS rows, COUNT(*) AS distinct_rows,
  SUM(copies) - COUNT(*) AS duplicate_rows
FROM (SELECT {_YELLOW_COLUMNS_SQL}, COUNT(*) AS copies FROM yellow_trips GROUP BY ALL) GROUP BY source_path"""

_FLOAT_COLUMNS = {"passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"}


def _null_profile_row(name: str) -> str:
    nan = f"COUNT(*) FILTER (WHERE {nan_sql(name)})" if name in _FLOAT_COLUMNS else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{name}' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {name} IS NULL) "
            f"AS null_count, {nan} AS nan_count, 100.0 * COUNT(*) FILTER (WHERE {name} IS NULL) / COUNT(*) "
            f"AS null_pct FROM yellow_trips")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_profile_row(c) for c in YELLOW_COLUMNS)

LATE_ROWS_BY_FILE_SQL = """WITH t AS (SELECT source_path, tpep_pickup_datetime AS p,
  make_timestamp(CAST(regexp_extract(source_path, '_([0-9]{4})-([0-9]{2})[.]parquet$', 1) AS BIGINT),
                 CAST(regexp_extract(source_path, '_([0-9]{4})-([0-9]{2})[.]parquet$', 2) AS BIGINT), 1, 0, 0, 0) AS s
  FROM yellow_trips)
SELECT source_path, COUNT(*) AS rows, COUNT(*) FILTER (WHERE p < s) AS before_month,
  COUNT(*) FILTER (WHERE p >= s + INTERVAL 1 MONTH) AS after_month FROM t GROUP BY 1"""

UNPARSEABLE_LEGACY_TIMES_SQL = f"""SELECT pickup_datetime AS raw_text, COUNT(*) AS rows FROM legacy_trips
WHERE pickup_datetime IS NOT NULL AND ({parse_time_sql("pickup_datetime")}) IS NULL GROUP BY 1"""

LEGACY_PAYMENT_LABEL_COUNTS_SQL = """SELECT upper(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) AS label,
  COUNT(*) AS trip_count, list_sort(list_distinct(list(payment_type))) AS variants
FROM legacy_trips GROUP BY 1"""
