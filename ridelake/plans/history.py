"""Jobs over the whole history of yellow trips, both schema eras together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import paths
from ridelake.operators import history, hotspots, refresh
from ridelake.plans.common import folder_year_sql, nan_sql, parse_time_sql
from ridelake.session import job_dir
from ridelake.sources import tables
from ridelake.sources.lake import read_by_schema


def canonical_trip_history(spark: SparkSession, base: str, years: Sequence[int] | None = None,
                           month: int | None = None) -> DataFrame:
    """All yellow trips since 2009 in the 19 canonical columns, or those of some year folders or of one month's files."""
    trips = read_by_schema(spark, [tables.table_path(base, name) for name in ("legacy_trips", "yellow_trips")],
                           history.canonical_history)
    if years is not None:
        trips = trips.where(F.col("year").isin(*years))
    return trips if month is None else trips.where(paths.named_month("source_path") == month)


def yearly_revenue_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """What riders paid per year, split into fare, tips, tolls, taxes and surcharges, refunds taken off."""
    return history.yearly_revenue(canonical_trip_history(spark, base))


def legacy_zone_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Older trips with the zone they were recorded with or, where they only have a position, the nearest one."""
    filled = history.backfill_zones(tables.legacy_trips(spark, base))
    return filled.select("pickup_datetime", "PULocationID", "zone_origin", "source_path")


def pickup_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The spots where taxis were hailed most, finer than zones, from the positions of older trips."""
    return hotspots.pickup_hotspots(tables.legacy_trips(spark, base))


def yearly_value_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each trip measure's values moved from one year to the next, from summaries kept for every monthly file."""
    state = refresh.storage_state(spark, *[tables.table_path(base, name) for name in ("legacy_trips", "yellow_trips", "lake_files")])
    years = refresh.refresh_counts(canonical_trip_history(spark, base), tables.lake_files(spark, base), job_dir(spark, "yearly_value_drift", base),
                                   history.file_value_summaries, state, combine=history.yearly_value_summaries)
    return history.value_drift(years)


# Reference SQL (DuckDB) for the jobs above.

CANONICAL_TRIP_HISTORY_SQL = f"""SELECT {folder_year_sql()} AS year, {parse_time_sql("pickup_datetime")} AS tpep_pickup_datetime,
  {parse_time_sql("dropoff_datetime")} AS tpep_dropoff_datetime, PULocationID, DOLocationID,
  CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, surcharge AS extra, mta_tax, tip_amount,
  tolls_amount, CAST(NULL AS DOUBLE) AS improvement_surcharge, CAST(NULL AS DOUBLE) AS congestion_surcharge,
  CAST(NULL AS DOUBLE) AS Airport_fee, total_amount, vendor_id AS VendorID, rate_code AS RatecodeID, payment_type,
  store_and_fwd_flag, source_path FROM legacy_trips
UNION ALL
SELECT {folder_year_sql()}, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
  Airport_fee, total_amount, CAST(VendorID AS VARCHAR), RatecodeID, CAST(payment_type AS VARCHAR), store_and_fwd_flag,
  source_path FROM yellow_trips"""

_SUMS = ", ".join(f"SUM({a}) FILTER (WHERE NOT {nan_sql(a)}) AS {a}" for a in history.AMOUNTS)

YEARLY_REVENUE_BREAKDOWN_SQL = f"SELECT year, COUNT(*) AS trip_count, {_SUMS} FROM ({CANONICAL_TRIP_HISTORY_SQL}) GROUP BY 1"

_USABLE = " AND ".join(f"{c} IS NOT NULL AND NOT {nan_sql(c)} AND {c} <> 0 AND {c} BETWEEN -{limit} AND {limit}"
                       for c, limit in (("pickup_longitude", 180), ("pickup_latitude", 90)))

# Distances are compared by the square of half the chord between two points of the unit sphere.
LEGACY_ZONE_BACKFILL_SQL = f"""WITH trips AS (SELECT *, row_number() OVER () AS id, {_USABLE} AS usable FROM legacy_trips),
centres AS (SELECT PULocationID AS zone, median(pickup_longitude) AS x, median(pickup_latitude) AS y FROM trips
  WHERE usable AND PULocationID NOT IN (264, 265) GROUP BY 1),
nearest AS (SELECT id, arg_min(zone, struct_pack(far := pow(sin(radians(y - pickup_latitude) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(y)) * pow(sin(radians(x - pickup_longitude) / 2), 2), zone := zone)) AS zone
  FROM trips, centres WHERE usable AND PULocationID IS NULL GROUP BY 1)
SELECT pickup_datetime, coalesce(PULocationID, zone) AS PULocationID,
  CASE WHEN PULocationID IS NOT NULL THEN 'given' WHEN zone IS NOT NULL THEN 'nearest' ELSE 'none' END AS zone_origin, source_path
FROM trips LEFT JOIN nearest USING (id)"""


# Busy cells that touch reach each other through the recursive query.
PICKUP_HOTSPOTS_SQL = f"""WITH RECURSIVE cells AS (SELECT CAST(floor(round(pickup_latitude * 1000000) / 1000) AS BIGINT) AS a,
    CAST(floor(round(pickup_longitude * 1000000) / 1000) AS BIGINT) AS b, COUNT(*) AS n, SUM(pickup_latitude) AS north, SUM(pickup_longitude) AS east
  FROM legacy_trips WHERE {_USABLE} GROUP BY 1, 2),
busy AS (SELECT * FROM cells QUALIFY (rank() OVER (ORDER BY n DESC) - 1) * 100 < COUNT(*) OVER ()),
reach AS (SELECT a, b, a AS ra, b AS rb FROM busy
  UNION SELECT busy.a, busy.b, ra, rb FROM reach JOIN busy ON abs(busy.a - reach.a) <= 1 AND abs(busy.b - reach.b) <= 1),
roots AS (SELECT a, b, MIN(struct_pack(a := ra, b := rb)) AS root FROM reach GROUP BY ALL)
SELECT root.a AS lat_cell, root.b AS lon_cell, COUNT(*) AS cell_count, CAST(SUM(n) AS BIGINT) AS trip_count,
  SUM(north) / SUM(n) AS latitude, SUM(east) / SUM(n) AS longitude FROM busy JOIN roots USING (a, b) GROUP BY 1, 2"""


# Exact, where the job works from sketches.
YEARLY_VALUE_DRIFT_SQL = f"""WITH long AS (UNPIVOT (SELECT year, {", ".join(f"coalesce({m}, 'NaN'::DOUBLE) AS {m}" for m in history.MEASURES)}
    FROM ({CANONICAL_TRIP_HISTORY_SQL})) ON {", ".join(history.MEASURES)} INTO NAME measure VALUE value),
years AS (SELECT measure, year, COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT {nan_sql("value")}) AS value_count,
  lag(year) OVER (PARTITION BY measure ORDER BY year) AS previous_year FROM long GROUP BY 1, 2),
present AS (SELECT measure, year, value, COUNT(*) AS n FROM long WHERE NOT {nan_sql("value")} GROUP BY ALL),
pairs AS (SELECT y.measure, y.year, p.value, SUM(CASE WHEN p.year = y.year THEN p.n ELSE 0 END) AS a,
    SUM(CASE WHEN p.year = y.previous_year THEN p.n ELSE 0 END) AS b
  FROM years y JOIN present p ON p.measure = y.measure AND p.year IN (y.year, y.previous_year) GROUP BY ALL),
shares AS (SELECT measure, year, SUM(a) OVER upto / SUM(a) OVER whole AS a, SUM(b) OVER upto / SUM(b) OVER whole AS b
  FROM pairs WINDOW upto AS (PARTITION BY measure, year ORDER BY value), whole AS (PARTITION BY measure, year)),
drifts AS (SELECT measure, year, MAX(abs(a - b)) FILTER (WHERE NOT isnan(a) AND NOT isnan(b)) AS drift FROM shares GROUP BY ALL)
SELECT measure, year, previous_year, value_count, 1 - value_count / n AS missing_share, drift FROM years LEFT JOIN drifts USING (measure, year)"""
