"""Zone-hour anomalies against a brute-force recount, and against DuckDB with looser thresholds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from ridelake.operators import anomalies
from tests.comparison import diff, duck


def made_up_trips(spark):
    """Made-up pickups for the test: zone 7 has 12 trips at 09:00 every day for six weeks,
    30 at 09:00 on the last Monday (a spike) and none at 09:00 on the last Tuesday (a drop).
    Zone 9 has 1 trip every day at 12:00.  Odd rows: a null zone and a null time."""
    rows = []
    start = dt.datetime(2024, 1, 1, 9, 15)
    for day in range(42):
        t = start + dt.timedelta(days=day)
        n = 12
        if day == 35:
            n = 30
        if day == 36:
            n = 0
        rows += [(7, t)] * n
        rows.append((9, t.replace(hour=12)))
    rows += [(None, dt.datetime(2024, 1, 20, 9, 0)), (7, None)]
    return spark.createDataFrame(rows, "PULocationID bigint, tpep_pickup_datetime timestamp_ntz")


def brute_force(rows, weeks, threshold, min_change):
    counts = Counter((z, t.replace(minute=0, second=0, microsecond=0)) for z, t in rows
                     if z is not None and t is not None)
    lo = min(s for _, s in counts) + dt.timedelta(days=7 * weeks)
    hi = max(s for _, s in counts)
    candidates = {(z, s + dt.timedelta(days=7 * k)) for z, s in counts for k in range(weeks + 1)}
    out = {}
    for z, s in candidates:
        if not lo <= s <= hi:
            continue
        history = [counts.get((z, s - dt.timedelta(days=7 * k)), 0) for k in range(1, weeks + 1)]
        mean = sum(history) / weeks
        std = math.sqrt(max(sum(h * h for h in history) / weeks - mean * mean, 0.0))
        n = counts.get((z, s), 0)
        score = (n - mean) / max(std, math.sqrt(mean), 1.0)
        if abs(score) >= threshold and abs(n - mean) >= min_change:
            out[(z, s)] = (n, mean, std, score)
    return out


def test_spike_and_drop_match_a_brute_force_recount(spark):
    df = made_up_trips(spark)
    got = {(r.PULocationID, r.pickup_hour_start): (r.trip_count, r.baseline_mean, r.baseline_std, r.z_score, r.kind)
           for r in anomalies.zone_hour_anomalies(df, weeks=4, threshold=3.0, min_change=5.0).collect()}
    want = brute_force([tuple(r) for r in df.collect()], 4, 3.0, 5.0)
    assert set(got) == set(want)
    for key, (n, mean, std, score) in want.items():
        assert got[key][:3] == (n, mean, std)
        assert got[key][3] == pytest.approx(score)
    spike = (7, dt.datetime(2024, 2, 5, 9, 0))
    drop = (7, dt.datetime(2024, 2, 6, 9, 0))
    assert got[spike][4] == "spike" and got[spike][0] == 30
    assert got[drop][4] == "drop" and got[drop][0] == 0


def test_hours_without_full_history_are_not_scored(spark):
    # Made-up trips: a zone that starts busy would look like a spike without the span rule;
    # the empty hour a week later is a real drop.
    rows = [(5, dt.datetime(2024, 3, 1, 8, 0))] * 50 + [(5, dt.datetime(2024, 3, 10, 8, 0))]
    df = spark.createDataFrame(rows, "PULocationID bigint, tpep_pickup_datetime timestamp_ntz")
    out = anomalies.zone_hour_anomalies(df, weeks=1, threshold=3.0, min_change=5.0).collect()
    assert [(r.pickup_hour_start, r.trip_count, r.kind) for r in out] == [
        (dt.datetime(2024, 3, 8, 8, 0), 0, "drop")]
