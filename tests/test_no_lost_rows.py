"""Rows that must survive cleaning, late deliveries and odd clocks.  All trips here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from ridelake.columns import YELLOW_SCHEMA
from ridelake.functions import times
from ridelake.operators import cleaning, sketches
from ridelake.streaming import jobs

NAN = float("nan")


def trips(spark, rows, names=("tpep_pickup_datetime",)):
    """Yellow trips with the given columns and usual values in the others."""
    usual = {"tpep_pickup_datetime": dt.datetime(2024, 3, 5, 8), "tpep_dropoff_datetime": None, "passenger_count": 1.0,
             "trip_distance": 2.0, "total_amount": 9.0, "PULocationID": 7,
             "source_path": "lake/yellow/2024/yellow_tripdata_2024-03.parquet"}
    columns = [c.split()[0] for c in YELLOW_SCHEMA.split(", ")]
    made = []
    for row in rows:
        row = usual | dict(zip(names, row))
        row["tpep_dropoff_datetime"] = row["tpep_dropoff_datetime"] or row["tpep_pickup_datetime"] + dt.timedelta(minutes=9)
        made.append(tuple(row.get(c) for c in columns))
    return spark.createDataFrame(made, YELLOW_SCHEMA)


@pytest.mark.parametrize("column", ["trip_distance", "passenger_count", "total_amount"])
def test_nan_passes_strict_cleaning_from_parquet(spark, scratch_dir, column):
    path = f"{scratch_dir}/{column}"
    trips(spark, [(NAN,), (-1.0,), (-2.0,)], (column,)).coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    assert cleaning.clean_strict(rows).count() == 1
    assert cleaning.clean_strict(rows).count() + cleaning.quarantine_strict(rows).count() == rows.count()


def test_duration_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 2, 30))],
                                 "a timestamp_ntz, b timestamp_ntz")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert rows.select(times.duration_minutes("a", "b")).first()[0] == 40.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_time_text_with_a_line_break_is_null(spark):
    rows = spark.createDataFrame([("2012-01-01 00:00:00\n",), ("2012-01-01 00:00:00 ",)], "t string")
    assert [r[0] is None for r in rows.select(times.parse_time_text("t")).collect()] == [True, False]


def test_files_dated_long_ago_still_reach_the_stream(spark, scratch_dir):
    source, args = f"{scratch_dir}/in", (f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    for day in (1, 2):
        trips(spark, [(dt.datetime(2024, 3, day, 8),)]).coalesce(1).write.mode("append").parquet(source)
        files = {f for f in os.listdir(source) if f.endswith(".parquet")}
        if day == 2:
            old = time.time() - 30 * 86_400
            os.utime(f"{source}/{(files - before).pop()}", (old, old))
        before = files
        jobs.clean_trip_ingest(spark, source, *args)
    assert jobs.read_ingested(spark, args[0]).count() == 2


def test_an_impossible_pickup_does_not_close_later_days(spark, scratch_dir):
    source, args = f"{scratch_dir}/in", (f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    batches = [[dt.datetime(2024, 3, 1, 8), dt.datetime(2088, 1, 1, 8)], [dt.datetime(2024, 3, 2, 8)], [dt.datetime(2024, 3, 9, 8)]]
    for batch in batches:
        trips(spark, [(t,) for t in batch]).coalesce(1).write.mode("append").parquet(source)
        jobs.daily_demand_watermarked(spark, source, *args)
    days = {r.pickup_date: r.trip_count for r in jobs.read_daily(spark, args[0]).collect()}
    assert days == {dt.date(2024, 3, 1): 1, dt.date(2024, 3, 2): 1}
    assert jobs.read_strays(spark, args[0]).count() == 1


def test_sample_does_not_depend_on_splits(spark, scratch_dir):
    spark.range(50_000).coalesce(1).write.parquet(f"{scratch_dir}/ids")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for split in (size, "20000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            picked = sketches.sample_rows(spark.read.parquet(f"{scratch_dir}/ids"), 0.02, seed=5)
            found.append({r.id for r in picked.collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found[0] == found[1] and 800 < len(found[0]) < 1_200
