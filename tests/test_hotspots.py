"""Hotspots and demand lags on made-up trips with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.operators import hotspots, training

START = dt.datetime(2023, 3, 1)


def test_busy_cells_that_touch_are_one_hotspot(spark):
    def at(lat, lon, trips):
        return [(lon / 1000 + 0.0005, lat / 1000 + 0.0005)] * trips

    # A diagonal and a bend, a cell of its own, and a quiet cell between the two.
    rows = at(40_700, -74_000, 5) + at(40_701, -74_001, 6) + at(40_701, -74_002, 5) + at(40_700, -73_990, 9) + at(40_700, -73_995, 1)
    rows += [(0.0, 40.7), (-74.0, None), (float("nan"), 40.7), (-74.0, 91.0)]
    trips = spark.createDataFrame(rows, "pickup_longitude double, pickup_latitude double")
    found = {tuple(r)[:4]: (r["latitude"], r["longitude"]) for r in hotspots.pickup_hotspots(trips, one_in=1).where("trip_count > 1").collect()}
    assert set(found) == {(40_700, -74_000, 3, 16), (40_700, -73_990, 1, 9)}
    assert found[40_700, -73_990, 1, 9] == pytest.approx((40.7005, -73.9895))
    # Of five cells fewer than one in five hold more: only the largest.
    assert [r["trip_count"] for r in hotspots.pickup_hotspots(trips, one_in=5).collect()] == [9]
    assert hotspots.pickup_hotspots(trips.limit(0)).count() == 0


def test_a_position_on_a_border_falls_into_its_own_cell(spark):
    trips = spark.createDataFrame([(-73.982, 40.751)], "pickup_longitude double, pickup_latitude double")
    row = hotspots.pickup_hotspots(trips).first()
    assert (row["lat_cell"], row["lon_cell"]) == (40_751, -73_982)


def test_lags_are_null_where_no_file_covers_them(spark):
    pickups = [(1, START), (1, START + dt.timedelta(minutes=59)), (1, START + dt.timedelta(hours=1)), (None, START + dt.timedelta(days=9)),
               (1, dt.datetime(2088, 1, 1)), (1, START - dt.timedelta(hours=1))]
    trips = spark.createDataFrame([(*p, "lake/yellow/2023/yellow_tripdata_2023-03.parquet") for p in pickups] + [(2, None, "other.parquet")],
                                  "PULocationID long, tpep_pickup_datetime timestamp_ntz, source_path string")
    found = {(r[0], (r[1] - START) / dt.timedelta(hours=1)): tuple(r)[4:]
             for r in training.demand_with_lags(trips, training.covered_months(trips)).collect()}
    assert found == {(1, 0): (2, None, None, None), (1, 1): (1, 2, None, None), (1, 2): (0, 1, None, None), (1, 24): (0, 0, 2, None),
                     (1, 25): (0, 0, 1, None), (1, 168): (0, 0, 0, 2), (1, 169): (0, 0, 0, 1),
                     (None, 216): (1, 0, 0, 0), (None, 217): (0, 1, 0, 0), (None, 240): (0, 0, 1, 0), (None, 384): (0, 0, 0, 1)}
