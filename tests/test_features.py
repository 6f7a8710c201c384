"""Projections, column resolution and feature derivation."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.columns import CANONICAL_TRIP_COLUMNS
from ridelake.operators import demand, features, lake


def test_select_available_ignores_case_and_keeps_canonical_order(spark):
    df = spark.createDataFrame([(1.0, 2, "x", 3.0)], "airport_fee double, pulocationid bigint, other string, Fare_Amount double")
    out = features.select_available(df)
    assert out.columns == ["PULocationID", "fare_amount", "Airport_fee"]
    assert [c for c in CANONICAL_TRIP_COLUMNS if c in out.columns] == out.columns


def test_missing_demand_column_names_it(spark):
    df = spark.createDataFrame([(1,)], "PULocationID bigint")
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        features.select_demand_columns(df)


def test_pickup_resolution_prefers_the_first_candidate(spark):
    both = spark.createDataFrame([("2024-01-01 00:00:00", dt.datetime(2024, 1, 2))],
                                 "pickup_datetime string, TPEP_pickup_datetime timestamp_ntz")
    assert features.resolve_pickup(both) == "TPEP_pickup_datetime"
    with pytest.raises(ValueError):
        features.resolve_pickup(spark.createDataFrame([(1,)], "x int"))


def test_zone_hour_demand_without_a_zone_column_names_it(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "tpep_pickup_datetime timestamp_ntz")
    with pytest.raises(ValueError, match="PULocationID"):
        demand.zone_hour_demand(df)


def test_canonical_trips_parse_text_times_and_cast(spark):
    df = spark.createDataFrame(
        [(" 2013-01-02T03:04:05 ", "junk", 2, "lake/yellow/2013/yellow_tripdata_2013-01.parquet")],
        "pickup_datetime string, dropoff_datetime string, passenger_count int, source_path string")
    row = lake.canonical_trips(df, "yellow").first()
    assert row.pickup_ts == dt.datetime(2013, 1, 2, 3, 4, 5)
    assert row.dropoff_ts is None
    assert row.passenger_count == 2.0 and isinstance(row.passenger_count, float)
    assert row.year == 2013 and row.PULocationID is None


def test_feature_table_uses_folder_year(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2088, 1, 1, 5), dt.datetime(2088, 1, 1, 6), 1, 2, 1.0, 1.0, 1.0,
          "lake/yellow/2020/yellow_tripdata_2020-01.parquet")],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, passenger_count double, trip_distance double, total_amount double, source_path string")
    row = features.trip_features(df).first()
    assert (row.year, row.pickup_hour, row.trip_duration_min) == (2020, 5, 60.0)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    a = {tuple(r) for r in demand.hourly_demand(yellow).collect()}
    b = {tuple(r) for r in demand.hourly_demand(features.rebalance(yellow, 13)).collect()}
    assert a == b
