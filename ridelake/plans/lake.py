"""Lake jobs: reading across schema eras, projections, listings and the schema audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.columns import DEFAULT_ERAS
from ridelake.operators import features, lake, quality, schema_audit
from ridelake.plans.common import DURATION_SQL, folder_year_sql, output_path, parse_time_sql, write_table
from ridelake.sources import tables

YEARS = tuple(range(2011, 2025))


def load_trip_lake(spark: SparkSession, base: str) -> DataFrame:
    """Write yellow, green and legacy trips as one canonical table partitioned by dataset and year.

    A rerun replaces the table.  Input rows stay in their scan partitions
    and each task writes the (dataset, year) partitions of its own rows, so
    a year holding a large share of the trips is written by many tasks.
    """
    parts = [lake.canonical_trips(tables.yellow_trips(spark, base), "yellow"),
             lake.canonical_trips(tables.green_trips(spark, base), "green"),
             lake.canonical_trips(tables.legacy_trips(spark, base), "yellow")]
    path = output_path(spark, "load_trip_lake", base, "trips")
    return write_table(lake.union_canonical(parts), path, partition_by=("dataset", "year"))


def scan_years(spark: SparkSession, base: str, first: int = 2011, last: int = 2024) -> DataFrame:
    """Yellow trips of year folders first..last from both schema eras, as demand columns."""
    cols = ("year", "source_path", "pickup_ts", "PULocationID", "passenger_count", "trip_distance")
    parts = []
    for reader in (tables.legacy_trips, tables.yellow_trips):
        chosen = lake.in_year_folders(reader(spark, base), "yellow", first, last)
        parts.append(lake.canonical_trips(chosen, "yellow", cols))
    return lake.union_canonical(parts)


def scan_year(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Every yellow trip read from one year folder, tagged with that year."""
    rows = lake.in_year_folders(tables.yellow_trips(spark, base), "yellow", year, year)
    cols = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
            "trip_distance", "fare_amount", "total_amount", "source_path")
    return features.with_source_year(rows, year).select("year", *cols)


def scan_month(spark: SparkSession, base: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Every row of one monthly yellow file, late pickups included."""
    rows = lake.in_file(tables.yellow_trips(spark, base), lake.monthly_file_path("yellow", year, month))
    return rows.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "passenger_count",
                       "trip_distance", "total_amount", "source_path")


def select_demand_columns(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips projected to the six demand columns; a missing column is an error naming it."""
    return features.select_demand_columns(tables.yellow_trips(spark, base))


def select_available(spark: SparkSession, base: str) -> DataFrame:
    """Those canonical trip columns the legacy table has (case-insensitive), in canonical order and spelling."""
    return features.select_available(tables.legacy_trips(spark, base))


def describe_schema(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the yellow table as its own files declare them (footer only; no rows are read)."""
    return schema_audit.describe_schema(spark.read.parquet(tables.table_path(base, "yellow_trips")))


PREVIEW_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "trip_distance", "total_amount")


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A handful of yellow trip rows for a quick look; which rows is not defined."""
    return features.preview(tables.yellow_trips(spark, base).select(*PREVIEW_COLUMNS), n)


REBALANCE_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                     "passenger_count", "trip_distance", "total_amount", "source_path")


def rebalance(spark: SparkSession, base: str, n: int = 40) -> DataFrame:
    """Yellow trips redistributed into n partitions; the rows themselves are unchanged."""
    return features.rebalance(tables.yellow_trips(spark, base).select(*REBALANCE_COLUMNS), n)


def build_trip_features(spark: SparkSession, base: str) -> DataFrame:
    """Write the yellow feature table and return the written table."""
    feats = features.trip_features(tables.yellow_trips(spark, base))
    path = output_path(spark, "build_trip_features", base, "features")
    return write_table(feats, path)


def yearly_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trip rows per dataset and year folder across the whole lake."""
    cols = ("dataset", "source_path")
    parts = [lake.canonical_trips(tables.yellow_trips(spark, base), "yellow", cols),
             lake.canonical_trips(tables.green_trips(spark, base), "green", cols),
             lake.canonical_trips(tables.legacy_trips(spark, base), "yellow", cols)]
    return quality.yearly_row_counts(lake.union_canonical(parts))


def file_row_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per yellow or green source file: rows, pickup time range and rows without a pickup."""
    cols = ("dataset", "source_path", "pickup_ts")
    parts = [lake.canonical_trips(tables.yellow_trips(spark, base), "yellow", cols),
             lake.canonical_trips(tables.green_trips(spark, base), "green", cols)]
    return quality.file_row_summary(lake.union_canonical(parts))


# Listing and audit jobs over the lake listing.

def _listing(spark: SparkSession, base: str) -> DataFrame:
    return tables.lake_files(spark, base)


def _yellow_catalog(spark: SparkSession, base: str) -> DataFrame:
    return schema_audit.schema_catalog(schema_audit.year_samples(_listing(spark, base), "yellow"))


def list_year_files(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty Parquet data files directly inside each yellow year folder."""
    return schema_audit.list_year_files(_listing(spark, base), "yellow")


def first_file_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Each yellow year's first data file by name: the sample the schema audit reads."""
    return schema_audit.first_file_per_year(schema_audit.list_year_files(_listing(spark, base), "yellow"))


def lake_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Data files per dataset and year folder, with the first file name as example."""
    return schema_audit.file_inventory(_listing(spark, base))


def resolve_pickup_column(spark: SparkSession, base: str) -> DataFrame:
    """For each data file, the pickup-time column a reader should use and its footer type."""
    return schema_audit.resolve_pickup_column(_listing(spark, base))


def schema_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One row per footer column of each yellow year's sampled file."""
    return _yellow_catalog(spark, base).select("year", "file_name", "ordinal", "column_name", "data_type")


def column_presence(spark: SparkSession, base: str) -> DataFrame:
    """Column x year presence table of the yellow lake, 2011 to 2024."""
    samples = schema_audit.year_samples(_listing(spark, base), "yellow")
    return schema_audit.column_presence(schema_audit.schema_catalog(samples), samples, YEARS)


def era_summary(spark: SparkSession, base: str) -> DataFrame:
    """Years with a sample and distinct column names per schema era."""
    return schema_audit.era_summary(_yellow_catalog(spark, base), DEFAULT_ERAS)


def type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Columns whose type differs between the sampled files of one era."""
    return schema_audit.find_type_conflicts(_yellow_catalog(spark, base), DEFAULT_ERAS)


def type_history(spark: SparkSession, base: str) -> DataFrame:
    """The year-by-year type of every column in each era."""
    return schema_audit.type_history(_yellow_catalog(spark, base), DEFAULT_ERAS)


def schema_drift_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per era and column: years present, sorted types and whether they conflict."""
    return schema_audit.type_summary(_yellow_catalog(spark, base), DEFAULT_ERAS)


def schema_type_diff(spark: SparkSession, base: str, a: int = 2010, b: int = 2024) -> DataFrame:
    """Columns two years' samples share by name but type differently."""
    return schema_audit.schema_type_diff(_yellow_catalog(spark, base), a, b)


def all_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct column name across the yellow samples of 2011 to 2024."""
    return schema_audit.all_columns(_yellow_catalog(spark, base), YEARS)


def columns_only_in(spark: SparkSession, base: str) -> DataFrame:
    """Column names seen in one era's samples and never in the other's, both ways."""
    return schema_audit.columns_only_in(_yellow_catalog(spark, base), DEFAULT_ERAS)


def common_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column names seen in the samples of both eras."""
    return schema_audit.common_columns(_yellow_catalog(spark, base), DEFAULT_ERAS)


def within_year_type_drift(spark: SparkSession, base: str) -> DataFrame:
    """Type conflicts inside single years, reading every data file's footer."""
    return schema_audit.within_year_type_drift(_listing(spark, base))


def case_variant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column names spelled in more than one letter case across the lake."""
    return schema_audit.case_variant_columns(_listing(spark, base))


# Expected monthly spans of the lake's datasets, as (dataset, first month, last month).
LAKE_SPANS = (("yellow", "2009-01", "2024-06"), ("green", "2014-01", "2024-06"))


def missing_months(spark: SparkSession, base: str) -> DataFrame:
    """Months of each dataset's expected span with no non-empty monthly file."""
    return schema_audit.missing_months(_listing(spark, base), LAKE_SPANS)


# Reference SQL (DuckDB) for the jobs above.

_FY = folder_year_sql()

LOAD_TRIP_LAKE_SQL = f"""SELECT 'yellow' AS dataset, {_FY} AS year, source_path, tpep_pickup_datetime AS pickup_ts,
  tpep_dropoff_datetime AS dropoff_ts, PULocationID, DOLocationID, CAST(passenger_count AS DOUBLE) AS passenger_count,
  trip_distance, fare_amount, total_amount FROM yellow_trips
UNION ALL
SELECT 'green', {_FY}, source_path, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
  CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, total_amount FROM green_trips
UNION ALL
SELECT 'yellow', {_FY}, source_path, {parse_time_sql("pickup_datetime")}, {parse_time_sql("dropoff_datetime")},
  PULocationID, DOLocationID, CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, total_amount
FROM legacy_trips"""

SCAN_YEARS_SQL = f"""SELECT * FROM (
  SELECT {_FY} AS year, source_path, {parse_time_sql("pickup_datetime")} AS pickup_ts, PULocationID,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance FROM legacy_trips
  UNION ALL
  SELECT {_FY}, source_path, tpep_pickup_datetime, PULocationID, passenger_count, trip_distance FROM yellow_trips)
WHERE year BETWEEN 2011 AND 2024"""

SCAN_YEAR_SQL = """SELECT 2024 AS year, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  passenger_count, trip_distance, fare_amount, total_amount, source_path
FROM yellow_trips WHERE source_path LIKE 'lake/yellow/2024/%'"""

SCAN_MONTH_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, passenger_count, trip_distance,
  total_amount, source_path FROM yellow_trips
WHERE source_path = 'lake/yellow/2024/yellow_tripdata_2024-01.parquet'"""

SELECT_DEMAND_COLUMNS_SQL = """SELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, passenger_count,
  fare_amount FROM yellow_trips"""

SELECT_AVAILABLE_SQL = """SELECT PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, mta_tax,
  tip_amount, tolls_amount, total_amount, payment_type, store_and_fwd_flag FROM legacy_trips"""

REBALANCE_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
  trip_distance, total_amount, source_path FROM yellow_trips"""

BUILD_TRIP_FEATURES_SQL = f"""SELECT {_FY} AS year, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
  CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dow, {DURATION_SQL} AS trip_duration_min,
  PULocationID, DOLocationID, passenger_count, trip_distance, total_amount FROM yellow_trips"""

YEARLY_ROW_COUNTS_SQL = f"""SELECT dataset, year, COUNT(*) AS trip_count FROM (
  SELECT 'yellow' AS dataset, {_FY} AS year FROM yellow_trips
  UNION ALL SELECT 'green', {_FY} FROM green_trips
  UNION ALL SELECT 'yellow', {_FY} FROM legacy_trips) GROUP BY 1, 2"""

FILE_ROW_SUMMARY_SQL = """SELECT dataset, source_path, COUNT(*) AS rows, MIN(ts) AS min_pickup, MAX(ts) AS max_pickup,
  COUNT(*) FILTER (WHERE ts IS NULL) AS null_pickups FROM (
  SELECT 'yellow' AS dataset, source_path, tpep_pickup_datetime AS ts FROM yellow_trips
  UNION ALL SELECT 'green', source_path, lpep_pickup_datetime FROM green_trips) GROUP BY 1, 2"""

# Listing and audit queries.

_DATA_FILES = """(SELECT path, size_bytes, columns,
    regexp_extract(path, '^lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)$', 1) AS dataset,
    CAST(regexp_extract(path, '^lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)$', 2) AS INTEGER) AS year,
    regexp_extract(path, '^lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)$', 3) AS file_name
  FROM lake_files WHERE regexp_full_match(path, 'lake/([^/]+)/([0-9]{4})/([^/]+[.]parquet)') AND size_bytes > 0)"""

_YELLOW_SAMPLES = f"""(SELECT year, arg_min(file_name, file_name) AS file_name, arg_min(columns, file_name) AS columns
  FROM {_DATA_FILES} WHERE dataset = 'yellow' AND columns IS NOT NULL GROUP BY year)"""

_CATALOG = f"""(SELECT year, file_name, CAST(generate_subscripts(columns, 1) AS INTEGER) AS ordinal,
    unnest(columns).name AS column_name, unnest(columns).type AS data_type FROM {_YELLOW_SAMPLES})"""

_ERA_CATALOG = f"""(SELECT CASE WHEN year BETWEEN 2011 AND 2014 THEN '2011-2014' ELSE '2015-2024' END AS era, *
  FROM {_CATALOG} WHERE year BETWEEN 2011 AND 2024)"""

LIST_YEAR_FILES_SQL = f"SELECT year, file_name, path FROM {_DATA_FILES} WHERE dataset = 'yellow'"

FIRST_FILE_PER_YEAR_SQL = f"""SELECT year, MIN(file_name) AS file_name, arg_min(path, file_name) AS path
FROM {_DATA_FILES} WHERE dataset = 'yellow' GROUP BY year"""

LAKE_FILE_INVENTORY_SQL = f"""SELECT dataset, year, COUNT(*) AS file_count, MIN(file_name) AS example_file
FROM {_DATA_FILES} GROUP BY 1, 2"""

RESOLVE_PICKUP_COLUMN_SQL = f"""SELECT path,
  CASE WHEN len(list_filter(columns, lambda c: lower(c.name) = 'tpep_pickup_datetime')) > 0 THEN 'tpep_pickup_datetime'
       WHEN len(list_filter(columns, lambda c: lower(c.name) = 'lpep_pickup_datetime')) > 0 THEN 'lpep_pickup_datetime'
       WHEN len(list_filter(columns, lambda c: lower(c.name) = 'pickup_datetime')) > 0 THEN 'pickup_datetime' END
    AS pickup_column,
  COALESCE(list_filter(columns, lambda c: lower(c.name) = 'tpep_pickup_datetime')[1].type,
           list_filter(columns, lambda c: lower(c.name) = 'lpep_pickup_datetime')[1].type,
           list_filter(columns, lambda c: lower(c.name) = 'pickup_datetime')[1].type) AS pickup_type
FROM {_DATA_FILES} WHERE columns IS NOT NULL"""

SCHEMA_CATALOG_SQL = f"SELECT year, file_name, ordinal, column_name, data_type FROM {_CATALOG}"

_PRESENCE_CELLS = ",\n  ".join(
    f"CASE WHEN (SELECT COUNT(*) FROM {_YELLOW_SAMPLES} WHERE year = {y}) > 0 "
    f"THEN COALESCE(bool_or(year = {y}), FALSE) END AS y{y}" for y in YEARS)

COLUMN_PRESENCE_SQL = f"""SELECT column_name,
  {_PRESENCE_CELLS}
FROM {_CATALOG} WHERE year BETWEEN 2011 AND 2024 GROUP BY column_name"""

ERA_SUMMARY_SQL = f"""SELECT era, COUNT(DISTINCT year) AS years_loaded, COUNT(DISTINCT column_name) AS column_count
FROM {_ERA_CATALOG} GROUP BY era"""

SCHEMA_DRIFT_AUDIT_SQL = f"""SELECT era, column_name, list_sort(list_distinct(list(year))) AS years_present,
  list_sort(list_distinct(list(data_type))) AS data_types, COUNT(DISTINCT data_type) > 1 AS has_conflict
FROM {_ERA_CATALOG} GROUP BY era, column_name"""

TYPE_CONFLICTS_SQL = f"""SELECT era, column_name, list_sort(list_distinct(list(data_type))) AS data_types
FROM {_ERA_CATALOG} GROUP BY era, column_name HAVING COUNT(DISTINCT data_type) > 1"""

TYPE_HISTORY_SQL = f"""SELECT era, column_name,
  list({{'year': year, 'data_type': data_type}} ORDER BY year, data_type) AS history
FROM {_ERA_CATALOG} GROUP BY era, column_name"""

SCHEMA_TYPE_DIFF_SQL = f"""SELECT a.column_name, a.data_type AS type_a, b.data_type AS type_b
FROM {_CATALOG} a JOIN {_CATALOG} b ON a.column_name = b.column_name
WHERE a.year = 2010 AND b.year = 2024 AND a.data_type <> b.data_type"""

ALL_COLUMNS_SQL = f"SELECT DISTINCT column_name FROM {_CATALOG} WHERE year BETWEEN 2011 AND 2024"

COLUMNS_ONLY_IN_SQL = f"""WITH e AS (SELECT DISTINCT era, column_name FROM {_ERA_CATALOG})
SELECT era, column_name FROM e
WHERE column_name NOT IN (SELECT column_name FROM e AS o WHERE o.era <> e.era)"""

COMMON_COLUMNS_SQL = f"""SELECT column_name FROM {_ERA_CATALOG} GROUP BY column_name
HAVING COUNT(DISTINCT era) = 2"""

_ALL_FOOTERS = f"""(SELECT dataset, year, path, unnest(columns).name AS column_name, unnest(columns).type AS data_type
  FROM {_DATA_FILES} WHERE columns IS NOT NULL)"""

WITHIN_YEAR_TYPE_DRIFT_SQL = f"""SELECT dataset, year, column_name, list_sort(list_distinct(list(data_type))) AS data_types,
  COUNT(DISTINCT path) AS file_count FROM {_ALL_FOOTERS} GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT data_type) > 1"""

CASE_VARIANT_COLUMNS_SQL = f"""SELECT lower(column_name) AS lower_name,
  list_sort(list_distinct(list(column_name))) AS spellings, COUNT(DISTINCT path) AS file_count
FROM {_ALL_FOOTERS} GROUP BY 1 HAVING COUNT(DISTINCT column_name) > 1"""

MISSING_MONTHS_SQL = """WITH spans AS (SELECT * FROM (VALUES ('yellow', DATE '2009-01-01', DATE '2024-06-01'),
                                          ('green', DATE '2014-01-01', DATE '2024-06-01')) s(dataset, lo, hi)),
expected AS (SELECT dataset, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM spans, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m))
SELECT e.dataset, e.year, e.month FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM lake_files f WHERE f.size_bytes > 0 AND f.path =
  'lake/' || e.dataset || '/' || lpad(CAST(e.year AS VARCHAR), 4, '0') || '/' || e.dataset || '_tripdata_'
  || lpad(CAST(e.year AS VARCHAR), 4, '0') || '-' || lpad(CAST(e.month AS VARCHAR), 2, '0') || '.parquet')"""

DESCRIBE_SCHEMA_SQL = """SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
  is_nullable AS nullable
FROM duckdb_columns() WHERE table_name = 'yellow_trips'"""
