"""Cleaning jobs: profiles, single-rule filters, quarantine and rule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import rules, times
from ridelake.operators import cleaning, demand, features
from ridelake.plans.common import (
    DURATION_SQL,
    LIGHT_SQL,
    STRICT_SQL,
    nan_sql,
    output_path,
    parse_time_sql,
    write_table,
)
from ridelake.sources import tables

STRICT_COLUMNS = ("pickup_ts", "dropoff_ts", "trip_duration_min", "trip_distance", "passenger_count",
                  "total_amount", "PULocationID")


def clean_trips_strict(spark: SparkSession, base: str) -> DataFrame:
    """Write the strictly clean yellow trips and return the written table."""
    yellow = tables.yellow_trips(spark, base)
    cleaned = features.with_canonical_times(cleaning.clean_strict(yellow))
    cleaned = cleaned.withColumn("trip_duration_min", times.duration_minutes("pickup_ts", "dropoff_ts"))
    path = output_path(spark, "clean_trips_strict", base, "trips")
    return write_table(cleaned.select(*STRICT_COLUMNS), path)


def clean_trips_light(spark: SparkSession, base: str) -> DataFrame:
    """Light-clean yellow trips, every column unchanged."""
    return cleaning.clean_light(tables.yellow_trips(spark, base))


def trip_count_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows before cleaning, after light and after strict cleaning, in one scan."""
    yellow = tables.yellow_trips(spark, base)
    strict = rules.conjunction(rules.strict_rules("tpep_pickup_datetime", "tpep_dropoff_datetime").values())
    return yellow.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(rules.passes(rules.light_rule())).alias("light_rows"),
                      F.count_if(rules.passes(strict)).alias("strict_rows"))


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of yellow trip rows, repeats and invalid rows included."""
    return demand.row_count(tables.yellow_trips(spark, base))


def valid_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of yellow trip rows left by light cleaning."""
    return demand.row_count(cleaning.clean_light(tables.yellow_trips(spark, base)))


def filter_has_times(spark: SparkSession, base: str) -> DataFrame:
    """C1 on legacy trips, whose times are text."""
    legacy = features.with_canonical_times(tables.legacy_trips(spark, base), "pickup_datetime", "dropoff_datetime")
    return legacy.filter(rules.has_times("pickup_ts", "dropoff_ts")).select("pickup_ts", "dropoff_ts", "source_path")


_P, _D = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def filter_times_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Rule C2 alone: yellow trips whose drop-off is strictly after pickup."""
    yellow = tables.yellow_trips(spark, base)
    return yellow.filter(rules.times_ordered(_P, _D)).select(_P, _D, "source_path")


def filter_positive_distance(spark: SparkSession, base: str) -> DataFrame:
    """Rule C3 alone: yellow trips with a positive distance (NaN passes)."""
    yellow = tables.yellow_trips(spark, base)
    return yellow.filter(rules.positive_distance()).select("trip_distance", _P, "source_path")


def filter_nonnegative_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Rule C4 alone: yellow trips with zero or more passengers."""
    yellow = tables.yellow_trips(spark, base)
    return yellow.filter(rules.nonnegative_passengers()).select("passenger_count", _P, "source_path")


def filter_nonnegative_total(spark: SparkSession, base: str) -> DataFrame:
    """Rule C5 alone: yellow trips whose total amount is zero or more."""
    yellow = tables.yellow_trips(spark, base)
    return yellow.filter(rules.nonnegative_total()).select("total_amount", _P, "source_path")


def filter_duration_within(spark: SparkSession, base: str) -> DataFrame:
    """Rule C6 alone: yellow trips lasting more than 0 and at most 360 minutes, with the duration."""
    yellow = tables.yellow_trips(spark, base)
    return (yellow.filter(rules.duration_within(_P, _D))
            .select(_P, _D, times.duration_minutes(_P, _D).alias("trip_duration_min")))


def filter_drop_missing(spark: SparkSession, base: str) -> DataFrame:
    """Rule C7 alone: yellow trips with passenger count and distance present and not NaN."""
    yellow = tables.yellow_trips(spark, base)
    return cleaning.drop_missing(yellow).select("passenger_count", "trip_distance", "source_path")


def rule_rejection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality report: trips failing each rule alone, and failing it after passing the earlier strict rules."""
    return cleaning.rule_rejection_counts(tables.yellow_trips(spark, base))


QUARANTINE_COLUMNS = ("reason", _P, _D, "passenger_count", "trip_distance", "total_amount", "source_path")


def quarantine_invalid_trips(spark: SparkSession, base: str) -> DataFrame:
    """Write strict-cleaning rejects with their first failing rule; return the written table."""
    rejected = cleaning.quarantine_strict(tables.yellow_trips(spark, base)).select(*QUARANTINE_COLUMNS)
    path = output_path(spark, "quarantine_invalid_trips", base, "quarantine")
    # Few rows are rejected: gather each reason's into well-filled files, in several tasks where they are many.
    return write_table(rejected.hint("rebalance", "reason"), path, partition_by=("reason",))


# Reference SQL (DuckDB) for the jobs above.

YELLOW_ALL_COLUMNS_SQL = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                          "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
                          "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                          "congestion_surcharge, Airport_fee, source_path")

CLEAN_TRIPS_STRICT_SQL = f"""SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
  {DURATION_SQL} AS trip_duration_min, trip_distance, passenger_count, total_amount, PULocationID
FROM yellow_trips WHERE {STRICT_SQL}"""

CLEAN_TRIPS_LIGHT_SQL = f"SELECT {YELLOW_ALL_COLUMNS_SQL} FROM yellow_trips WHERE {LIGHT_SQL}"

TRIP_COUNT_SUMMARY_SQL = f"""SELECT COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE {LIGHT_SQL}) AS light_rows,
  COUNT(*) FILTER (WHERE {STRICT_SQL}) AS strict_rows FROM yellow_trips"""

ROW_COUNT_SQL = "SELECT COUNT(*) AS trip_count FROM yellow_trips"

VALID_ROW_COUNT_SQL = f"SELECT COUNT(*) AS trip_count FROM yellow_trips WHERE {LIGHT_SQL}"

FILTER_HAS_TIMES_SQL = f"""SELECT * FROM (SELECT {parse_time_sql("pickup_datetime")} AS pickup_ts,
  {parse_time_sql("dropoff_datetime")} AS dropoff_ts, source_path FROM legacy_trips)
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"""

FILTER_TIMES_ORDERED_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime, source_path FROM yellow_trips
WHERE tpep_dropoff_datetime > tpep_pickup_datetime"""

FILTER_POSITIVE_DISTANCE_SQL = """SELECT trip_distance, tpep_pickup_datetime, source_path FROM yellow_trips
WHERE trip_distance > 0"""

FILTER_NONNEGATIVE_PASSENGERS_SQL = """SELECT passenger_count, tpep_pickup_datetime, source_path FROM yellow_trips
WHERE passenger_count >= 0"""

FILTER_NONNEGATIVE_TOTAL_SQL = """SELECT total_amount, tpep_pickup_datetime, source_path FROM yellow_trips
WHERE total_amount >= 0"""

FILTER_DURATION_WITHIN_SQL = f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_SQL} AS trip_duration_min
FROM yellow_trips WHERE {DURATION_SQL} > 0 AND {DURATION_SQL} <= 360"""

FILTER_DROP_MISSING_SQL = f"""SELECT passenger_count, trip_distance, source_path FROM yellow_trips
WHERE passenger_count IS NOT NULL AND NOT {nan_sql('passenger_count')}
  AND trip_distance IS NOT NULL AND NOT {nan_sql('trip_distance')}"""

_RULES_SQL = {
    "C1": "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL",
    "C2": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "C3": "trip_distance > 0",
    "C4": "passenger_count >= 0",
    "C5": "total_amount >= 0",
    "C6": f"{DURATION_SQL} > 0 AND {DURATION_SQL} <= 360",
}


def _ok(rule: str) -> str:
    return f"COALESCE(({_RULES_SQL[rule]}), FALSE)"


def _rejection_row(index: int) -> str:
    rule = f"C{index}"
    earlier = " AND ".join(_ok(f"C{j}") for j in range(1, index)) or "TRUE"
    return (f"SELECT '{rule}' AS rule, COUNT(*) FILTER (WHERE NOT {_ok(rule)}) AS failed_alone, "
            f"COUNT(*) FILTER (WHERE {earlier} AND NOT {_ok(rule)}) AS failed_in_order FROM yellow_trips")


RULE_REJECTION_COUNTS_SQL = "\nUNION ALL\n".join(
    [_rejection_row(i) for i in range(1, 7)]
    + [f"SELECT 'C7', COUNT(*) FILTER (WHERE NOT COALESCE(passenger_count IS NOT NULL "
       f"AND NOT {nan_sql('passenger_count')} AND trip_distance IS NOT NULL AND NOT {nan_sql('trip_distance')}, FALSE)), "
       f"CAST(NULL AS BIGINT) FROM yellow_trips"])

_FIRST_FAILURE_SQL = ("CASE " + " ".join(f"WHEN NOT {_ok(r)} THEN '{r}'" for r in _RULES_SQL) + " END")

QUARANTINE_INVALID_TRIPS_SQL = f"""SELECT * FROM (SELECT {_FIRST_FAILURE_SQL} AS reason, tpep_pickup_datetime,
  tpep_dropoff_datetime, passenger_count, trip_distance, total_amount, source_path FROM yellow_trips)
WHERE reason IS NOT NULL"""
