"""Taxis on the road, the last pickup before another and near repeats against brute force.  All trips are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ridelake.operators import fleet

START = dt.datetime(2023, 3, 11, 22, 0)


def test_taxis_over_midnight_and_for_days(spark):
    rng = random.Random(1)
    spans = [(a := START + dt.timedelta(seconds=rng.uniform(0, 9_000)), a + dt.timedelta(seconds=rng.uniform(0, 4_000))) for _ in range(200)]
    spans += [(START, START + dt.timedelta(days=3)), (START, START), (START, START + dt.timedelta(minutes=1)),
              (dt.datetime(1969, 12, 31, 23, 59, 30), dt.datetime(1970, 1, 1, 0, 1))]
    found = fleet.taxis_on_road(spark.createDataFrame(spans, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"))
    expected = Counter()
    for a, b in spans:
        minute = a.replace(second=0, microsecond=0)
        while minute < b:
            expected[minute] += minute >= a
            minute += dt.timedelta(minutes=1)
    assert {r["minute"]: r["taxis"] for r in found.collect()} == {m: n for m, n in expected.items() if n}


def test_last_pickup_before_may_be_days_ago(spark):
    rng = random.Random(2)
    yellow = [(rng.choice([1, 1, 1, 2, None]), START + dt.timedelta(hours=rng.randrange(200))) for _ in range(80)]
    green = [(rng.choice([1, 2, 3, None]), START + dt.timedelta(hours=rng.randrange(-5, 260)), "extra") for _ in range(150)]
    found = fleet.last_pickup_before(spark.createDataFrame(green * 2, "PULocationID long, lpep_pickup_datetime timestamp_ntz, name string"),
                                     spark.createDataFrame(yellow, "PULocationID long, tpep_pickup_datetime timestamp_ntz"))

    def last(zone, at):
        return max((t for z, t in yellow if z == zone and z is not None and t <= at), default=None)

    assert Counter(map(tuple, found.collect())) == Counter((z, t, n, last(z, t)) for z, t, n in green * 2)


def test_near_repeats_equal_all_pairs(spark):
    rng = random.Random(3)
    columns = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, total_amount double"
    rows = []
    for _ in range(250):
        a = START + dt.timedelta(seconds=rng.randrange(0, 1_500, 30))
        rows.append((a, a + dt.timedelta(seconds=600 + rng.randrange(0, 120, 30)), rng.randrange(2), 5, rng.choice([5.0, 5.5, 6.0, 7.01, -1.0, None, float("nan")])))
    rows += rows[:20] + [rows[0]] * 3

    def cents(total):
        return None if total is None or total != total else round(total * 100)

    def match(r, s):
        p, q = cents(r[4]), cents(s[4])
        return (r[2:4] == s[2:4] and all(abs((r[i] - s[i]).total_seconds()) <= 60 for i in (0, 1))
                and (p is q or (None not in (p, q) and abs(p - q) <= 100)))

    # repr tells null from NaN and takes every NaN as the same value.
    expected = Counter()
    for r in rows:
        near = [repr(s) == repr(r) for s in rows if match(r, s)]
        if len(near) > 1:
            expected[repr((*r, sum(near) - 1, len(near) - sum(near)))] += 1
    found = fleet.near_repeats(spark.createDataFrame(rows, columns))
    assert Counter(repr(tuple(r)) for r in found.collect()) == expected


def test_near_repeats_of_odd_trips_and_between_cells(spark):
    columns = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, total_amount double"
    minute, end = dt.timedelta(minutes=1), START + dt.timedelta(minutes=20)
    empty = spark.createDataFrame([], columns)
    assert fleet.near_repeats(empty).count() == 0
    # A chain of trips a minute and a dollar apart: each one matches the trips next to it, wherever cells end.
    chain = [(START + n * minute, end + n * minute, 1, 2, n - 10.0) for n in range(20)]
    odd = [(None, end, 1, 2, 3.0), (START, None, 1, 2, 3.0), (START, end, None, 2, 3.0), (START, end, 1, None, 3.0)] * 2
    found = fleet.near_repeats(spark.createDataFrame(chain + odd, columns))
    assert Counter(map(tuple, found.collect())) == Counter((*r, 0, 1 if r in (chain[0], chain[-1]) else 2) for r in chain)
    # Both sides of the comparison read one shuffled table.
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
