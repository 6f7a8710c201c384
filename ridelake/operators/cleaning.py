"""Cleaning profiles, per-rule filters and rule reports.

All rules run inside one ``Filter`` or one aggregation over the scan, so a
report over several rules still reads the table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import rules
from ridelake.functions.rules import DEFAULT_MAX_MINUTES


def clean_light(df: DataFrame, distance: str = "trip_distance",
                passengers: str = "passenger_count") -> DataFrame:
    """Drop rows with null or NaN passengers or distance, then non-positive distance.

    Nothing else is checked: null or reversed times, negative passenger
    counts and negative totals stay.
    """
    return df.filter(rules.light_rule(distance, passengers))


def clean_strict(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                 dropoff: str = "tpep_dropoff_datetime", max_minutes: float = DEFAULT_MAX_MINUTES) -> DataFrame:
    """Keep rows passing C1-C6; a rule whose measure column is absent is skipped."""
    checks = rules.strict_rules(pickup, dropoff, max_minutes=max_minutes, present=set(df.columns))
    return df.filter(rules.conjunction(checks.values()))


def drop_missing(df: DataFrame, subset=("passenger_count", "trip_distance")) -> DataFrame:
    """C7: drop rows with a null or NaN in any ``subset`` column."""
    return df.filter(rules.not_missing(*subset))


def with_first_failure(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime", max_minutes: float = DEFAULT_MAX_MINUTES,
                       name: str = "reason") -> DataFrame:
    """Add the first strict rule each row fails ('C1'..'C6'), null when it passes all."""
    checks = rules.strict_rules(pickup, dropoff, max_minutes=max_minutes, present=set(df.columns))
    reason = F.lit(None).cast("string")
    for rule in reversed(list(checks)):
        reason = F.when(~rules.passes(checks[rule]), F.lit(rule)).otherwise(reason)
    return df.withColumn(name, reason)


def quarantine_strict(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                      dropoff: str = "tpep_dropoff_datetime",
                      max_minutes: float = DEFAULT_MAX_MINUTES) -> DataFrame:
    """Rows rejected by strict cleaning, each tagged with the first rule it fails."""
    tagged = with_first_failure(df, pickup, dropoff, max_minutes)
    return tagged.filter(F.col("reason").isNotNull())


def rule_rejection_counts(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                          dropoff: str = "tpep_dropoff_datetime",
                          max_minutes: float = DEFAULT_MAX_MINUTES) -> DataFrame:
    """Rows failing each rule alone, and failing it after passing the earlier strict rules.

    One aggregation computes all fourteen counts in a single scan; the
    one-row result is then unpivoted to a row per rule.
    """
    checks = rules.strict_rules(pickup, dropoff, max_minutes=max_minutes)
    checks_ok = {rule: rules.passes(pred) for rule, pred in checks.items()}
    light_ok = rules.passes(rules.not_missing("passenger_count", "trip_distance"))
    aggs = []
    earlier = F.lit(True)
    for rule, ok in checks_ok.items():
        aggs.append(F.count_if(~ok).alias(f"{rule}_alone"))
        aggs.append(F.count_if(earlier & ~ok).alias(f"{rule}_in_order"))
        earlier = earlier & ok
    aggs.append(F.count_if(~light_ok).alias("C7_alone"))
    aggs.append(F.lit(None).cast("bigint").alias("C7_in_order"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{r}', {r}_alone, {r}_in_order" for r in rules.ALL_RULES)
    return wide.selectExpr(f"stack({len(rules.ALL_RULES)}, {stack}) AS (rule, failed_alone, failed_in_order)")
