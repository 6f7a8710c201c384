"""Cleaning rules on boundary rows built here, one row per edge case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import rules, times
from ridelake.operators import cleaning

T0 = dt.datetime(2024, 1, 7, 10, 0, 0)  # a Sunday, 10:00
NAN = float("nan")
SCHEMA = ("row int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_distance double, passenger_count double, total_amount double")


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


# (row, pickup s, drop-off s, distance, passengers, total, kept by strict, kept by light)
BOUNDARY = [
    (1, 0, 630, 2.0, 1.0, 10.0, True, True),        # ordinary 10.5-minute trip
    (2, None, 600, 2.0, 1.0, 10.0, False, True),    # no pickup time
    (3, 0, None, 2.0, 1.0, 10.0, False, True),      # no drop-off time
    (4, 0, 0, 2.0, 1.0, 10.0, False, True),         # equal times
    (5, 0, -60, 2.0, 1.0, 10.0, False, True),       # reversed times
    (6, 0, 21600, 2.0, 1.0, 10.0, True, True),      # exactly 360 minutes
    (7, 0, 21601, 2.0, 1.0, 10.0, False, True),     # one second over
    (8, 0.1, 0.9, 2.0, 1.0, 10.0, False, True),     # ordered, but zero whole seconds
    (9, 0.9, 1.1, 2.0, 1.0, 10.0, True, True),      # one whole second
    (10, 0, 600, 0.0, 1.0, 10.0, False, False),     # zero distance
    (11, 0, 600, None, 1.0, 10.0, False, False),    # no distance
    (12, 0, 600, NAN, 1.0, 10.0, True, False),      # NaN distance passes C3 but not C7
    (13, 0, 600, 2.0, 0.0, 10.0, True, True),       # zero passengers
    (14, 0, 600, 2.0, -1.0, 10.0, False, True),     # negative passengers
    (15, 0, 600, 2.0, None, 10.0, False, False),    # no passenger count
    (16, 0, 600, 2.0, 1.0, 0.0, True, True),        # zero total
    (17, 0, 600, 2.0, 1.0, -0.01, False, True),     # refund
    (18, 0, 600, 2.0, 1.0, None, False, True),      # no total
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [(r, at(p), at(d), dist, pax, tot) for r, p, d, dist, pax, tot, _, _ in BOUNDARY]
    return spark.createDataFrame(rows, SCHEMA)


def kept(df):
    return sorted(r.row for r in df.select("row").collect())


def test_strict_verdicts(boundary):
    assert kept(cleaning.clean_strict(boundary)) == [b[0] for b in BOUNDARY if b[6]]


def test_light_verdicts(boundary):
    assert kept(cleaning.clean_light(boundary)) == [b[0] for b in BOUNDARY if b[7]]


def test_cleaning_is_idempotent(boundary):
    once = cleaning.clean_strict(boundary)
    assert kept(cleaning.clean_strict(once)) == kept(once)
    light = cleaning.clean_light(boundary)
    assert kept(cleaning.clean_light(light)) == kept(light)


def test_durations_cut_each_end_to_whole_seconds(boundary):
    got = {r.row: r.d for r in boundary.select(
        "row", times.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("d")).collect()}
    assert got[1] == 10.5
    assert got[8] == 0.0
    assert got[9] == 1 / 60
    assert got[5] == -1.0
    assert got[2] is None


def test_first_failure_and_quarantine_cover_the_input(boundary):
    tagged = {r.row: r.reason for r in cleaning.with_first_failure(boundary).select("row", "reason").collect()}
    assert tagged[2] == "C1" and tagged[4] == "C2" and tagged[10] == "C3"
    assert tagged[14] == "C4" and tagged[17] == "C5" and tagged[7] == "C6" and tagged[8] == "C6"
    assert tagged[1] is None
    rejected = kept(cleaning.quarantine_strict(boundary))
    assert sorted(rejected + kept(cleaning.clean_strict(boundary))) == [b[0] for b in BOUNDARY]


def test_rule_rejection_counts_match_brute_force(boundary):
    report = {r.rule: (r.failed_alone, r.failed_in_order) for r in cleaning.rule_rejection_counts(boundary).collect()}
    checks = rules.strict_rules("tpep_pickup_datetime", "tpep_dropoff_datetime")
    flags = boundary.select("row", *[rules.passes(c).alias(n) for n, c in checks.items()],
                            rules.passes(rules.not_missing("passenger_count", "trip_distance")).alias("C7")).collect()
    earlier = [True] * len(flags)
    for rule in rules.STRICT_RULES:
        alone = sum(not f[rule] for f in flags)
        in_order = sum(e and not f[rule] for e, f in zip(earlier, flags))
        assert report[rule] == (alone, in_order), rule
        earlier = [e and f[rule] for e, f in zip(earlier, flags)]
    assert report["C7"] == (sum(not f["C7"] for f in flags), None)


def test_guarded_rules_skip_absent_columns(boundary):
    without_total = boundary.drop("total_amount")
    assert 17 in kept(cleaning.clean_strict(without_total))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cleaning.clean_strict(empty).count() == 0
    assert cleaning.rule_rejection_counts(empty).filter(F.col("failed_alone") != 0).count() == 0
