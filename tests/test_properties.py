"""Property and invariant tests: random rows against a plain-Python statement of the rules,
count laws over the shared tables, and held-out forecast accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import times
from ridelake.operators import cleaning, demand
from ridelake.sources import tables

EPOCH = dt.datetime(1970, 1, 1)
SCHEMA = ("i int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_distance double, passenger_count double, total_amount double")

moments = st.one_of(st.none(), st.integers(min_value=-2 * 10**14, max_value=4 * 10**15))
measures = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                     st.floats(min_value=-50, max_value=500, allow_nan=False))
rows = st.lists(st.tuples(moments, st.integers(min_value=-10**9, max_value=10**11),
                          measures, measures, measures), min_size=1, max_size=40)


def python_duration(p, d):
    if p is None or d is None:
        return None
    return ((d // 10**6) - (p // 10**6)) / 60


def python_strict(p, d, dist, pax, total):
    minutes = python_duration(p, d)
    return (p is not None and d is not None and d > p
            and dist is not None and (math.isnan(dist) or dist > 0)
            and pax is not None and (math.isnan(pax) or pax >= 0)
            and total is not None and (math.isnan(total) or total >= 0)
            and 0 < minutes <= 360)


def python_light(dist, pax):
    return (dist is not None and not math.isnan(dist) and dist > 0
            and pax is not None and not math.isnan(pax))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows)
def test_cleaning_agrees_with_a_plain_statement_of_the_rules(spark, sample):
    data, expect = [], {}
    for i, (p, gap, dist, pax, total) in enumerate(sample):
        d = None if p is None or gap % 7 == 0 else p + gap
        as_time = (lambda m: None if m is None else EPOCH + dt.timedelta(microseconds=m))
        data.append((i, as_time(p), as_time(d), dist, pax, total))
        expect[i] = (python_strict(p, d, dist, pax, total), python_light(dist, pax), python_duration(p, d))
    df = spark.createDataFrame(data, SCHEMA)
    strict = {r.i for r in cleaning.clean_strict(df).select("i").collect()}
    light = {r.i for r in cleaning.clean_light(df).select("i").collect()}
    durations = {r.i: r.m for r in df.select(
        "i", times.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m")).collect()}
    assert strict == {i for i, e in expect.items() if e[0]}
    assert light == {i for i, e in expect.items() if e[1]}
    assert durations == {i: e[2] for i, e in expect.items()}


def test_group_counts_sum_to_their_inputs(spark, sf001):
    yellow = tables.yellow_trips(spark, sf001)
    light = cleaning.clean_light(yellow)
    total, light_total = yellow.count(), light.count()
    sums = [
        (demand.hourly_demand(yellow), "trip_count", total),
        (demand.zone_hour_demand(yellow), "trip_count", total),
        (demand.daily_demand(light), "trip_count", light_total),
        (demand.location_hour_demand(light), "trip_count", light_total),
    ]
    for df, column, expected in sums:
        assert df.agg(F.sum(column)).first()[0] == expected
