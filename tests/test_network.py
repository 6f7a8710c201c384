"""Flow between zones, nearest zones and learned durations against direct calculations.  All trips are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators import durations, flow, positions
from ridelake.plans import fleet
from ridelake.plans.common import light_yellow


def dense_rank(pairs):
    """The rank of each location by solving its equations directly."""
    places = sorted({p for pair in pairs for p in pair})
    number, size = {p: n for n, p in enumerate(places)}, len(places)
    trips = np.zeros((size, size))
    for a, b in pairs:
        trips[number[a], number[b]] += 1
    starts = trips.sum(axis=1, keepdims=True)
    moves = np.where(starts > 0, trips / np.maximum(starts, 1), 1 / size)
    return dict(zip(places, np.linalg.solve(np.eye(size) - 0.85 * moves.T, np.full(size, 0.15 / size))))


def made_flows():
    rng = random.Random(4)
    yield "mixed", [(rng.randrange(30), rng.randrange(40)) for _ in range(500)]  # 30 to 39 are dead ends
    yield "ring", [(n, (n + 1) % 7) for n in range(7)] + [(0, 0)]
    yield "two parts", [(1, 2), (2, 1), (5, 6), (6, 6)]
    yield "one trip", [(1, 2)]


@pytest.mark.parametrize("name,pairs", made_flows())
def test_flow_rank_equals_a_direct_solution(spark, name, pairs):
    trips = spark.createDataFrame(pairs, "PULocationID long, DOLocationID long")
    found = {r["location"]: r["flow_rank"] for r in flow.flow_rank(trips).collect()}
    assert found == pytest.approx(dense_rank(pairs), rel=1e-6) and sum(found.values()) == pytest.approx(1)


def test_flow_rank_of_the_tables(spark, sf0001):
    pairs = [tuple(r) for r in light_yellow(spark, sf0001).select("PULocationID", "DOLocationID").collect()]
    found = {r["location"]: r["flow_rank"] for r in fleet.zone_flow_rank(spark, sf0001).collect()}
    assert found == pytest.approx(dense_rank(pairs), rel=1e-6)


@pytest.mark.parametrize("cell", [0.001, 1.0, 1e6])
def test_medians_are_exact(spark, cell):
    rng = random.Random(6)
    rows = [(n % 9, rng.choice([rng.uniform(-3, 3), 0.5, -0.25]), float(n)) for n in range(400)] + [(99, 1.5, 2.0)]
    found = positions.exact_medians(spark.createDataFrame(rows, "k long, a double, b double"), "k", ["a", "b"], cell)
    expected = {k: tuple(statistics.median(r[c] for r in rows if r[0] == k) for c in (1, 2)) for k in {r[0] for r in rows}}
    assert {r["k"]: (r["a"], r["b"]) for r in found.collect()} == expected


def test_medians_shuffle_no_single_values(spark):
    # A busy group, one value in one group, and rows without a group.
    rows = [(1, n / 7, 5.0) for n in range(50)] + [(2, 0.5, -1.0), (None, 1.0, 1.0), (None, 1.0, 1.0)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = positions.exact_medians(spark.createDataFrame(rows, "k long, a double, b double"), "k", ["a", "b"])
        assert {tuple(r) for r in found.collect()} == {(1, statistics.median(n / 7 for n in range(50)), 5.0), (2, 0.5, -1.0)}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_nearest_zone_on_the_whole_globe(spark):
    rng = random.Random(8)
    centres = [(n, rng.uniform(-180, 180), rng.uniform(-90, 90)) for n in range(60)] + [(77, 10.0, 20.0), (70, 10.0, 20.0)]
    # Two centres lie in one place, and some positions near the poles and the date line.
    spots = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)] + [(10.1, 20.1), (179.99, 1.0), (-179.99, 1.0), (3.0, 89.99), (3.0, -90.0)]

    def nearest(x, y):
        def far(c):
            a, b = (math.sin(math.radians(d) / 2) ** 2 for d in (c[2] - y, c[1] - x))
            return a + math.cos(math.radians(y)) * math.cos(math.radians(c[2])) * b

        return min(centres, key=lambda c: (far(c), c[0]))[0]

    found = positions.nearest_zone(spark.createDataFrame(spots, "x double, y double"), spark.createDataFrame(centres, "zone long, x double, y double"),
                                   "x", "y", "zone", cell=5.0).collect()
    assert len(found) == len(spots) and all(r["zone"] == nearest(r["x"], r["y"]) for r in found)


def test_few_zones_can_be_nearest_in_a_cell_away_from_them(spark):
    rng = random.Random(9)
    centres = [(n, rng.uniform(-74.0, -73.99), rng.uniform(40.70, 40.71)) for n in range(200)]
    table = spark.createDataFrame(centres, "zone long, x double, y double")
    cells = spark.createDataFrame([(-7395, 4075), (-7400, 4070)], "cell_x long, cell_y long")
    away, among = (r["near"] for r in positions.zones_near_cells(cells, table, "x", "y", "zone", 0.01).orderBy(F.desc("cell_x")).collect())
    assert len(away) <= 10 and len(among) == 200
    # Without centres, and for rows that come twice.
    spots = spark.createDataFrame([(-73.945, 40.755, None)] * 2, "x double, y double, zone long")
    assert [r["zone"] for r in positions.nearest_zone(spots, table.limit(0), "x", "y", "zone").collect()] == [None] * 2
    assert len({r["zone"] for r in positions.nearest_zone(spots, table, "x", "y", "zone").collect()} & {c["id"] for c in away}) == 1


def test_unseen_zones_nulls_and_nan_get_an_estimate(spark):
    columns = "tpep_pickup_datetime timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, minutes double"
    at = dt.datetime(2023, 5, 1, 8)
    past = spark.createDataFrame([(at, 1, 2, 2.0, 10.0)] * 50 + [(at, 1, 3, 9.0, 40.0)] * 50, columns)
    asked = spark.createDataFrame([(at, 1, 2, 2.0, None), (at, 1, 3, 9.0, None), (None, None, None, None, None), (at, 9, 9, float("nan"), None),
                                   (at, 1, 2, 1e300, None), (at, 1, 2, -5.0, None)], columns)
    features = durations.duration_features()
    typical, effects = durations.learn_durations(past, "minutes", features)
    found = [r["predicted_min"] for r in durations.estimate_durations(asked, typical, effects, features).collect()]
    assert len(found) == 6 and all(0 < f < 100 for f in found)
    nothing = durations.learn_durations(past.where("false"), "minutes", features)
    assert {r["predicted_min"] for r in durations.estimate_durations(asked, *nothing, features).collect()} == {1.0}
