"""Counts per file stay equal to counts made from scratch while files come, change and go.  All trips are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import refresh

TRIPS = "source_path string, zone long"
LISTING = "path string, modified_at timestamp_ntz"


def count(trips):
    return trips.groupBy("source_path", "zone").agg(F.count(F.lit(1)).alias("trip_count"))


class Lake:
    """Trips by file, the version of each listed file, and a tally of the trips that a run reads."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files, self.versions = spark, folder, {}, {}

    def put(self, name, zones, version=None):
        self.files[name] = zones
        self.versions[name] = version

    def run(self, state=None, count=count, **more):
        self.read = self.spark.sparkContext.accumulator(0)
        rows = [(name, zone) for name, zones in self.files.items() for zone in zones]
        listing = [(name, dt.datetime(2024, 1, day)) for name, day in self.versions.items() if day]

        def tally(trips):
            read = self.read

            def seen(batches):
                for batch in batches:
                    read.add(len(batch))
                    yield batch

            return count(trips.mapInPandas(seen, trips.schema))

        table = refresh.refresh_counts(self.spark.createDataFrame(rows, TRIPS), self.spark.createDataFrame(listing, LISTING),
                                       self.folder, tally, state, **more)
        return {r["zone"]: r["trip_count"] for r in table.collect()}

    def scratch(self):
        zones = [zone for zones in self.files.values() for zone in zones]
        return {zone: zones.count(zone) for zone in zones}


def test_table_follows_new_replaced_and_vanished_files(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/counts")
    lake.put("a", [1, 1, 2], version=1)
    lake.put("b", [2, None], version=1)
    assert lake.run() == lake.scratch() and lake.read.value == 5
    assert lake.run() == lake.scratch() and lake.read.value == 0
    lake.put("c", [3] * 4, version=1)
    assert lake.run() == lake.scratch() and lake.read.value == 4
    lake.put("a", [5], version=2)
    assert lake.run() == lake.scratch() and lake.read.value == 1
    del lake.files["b"]
    assert lake.run() == lake.scratch() == {5: 1, 3: 4} and lake.read.value == 0
    lake.put("unlisted", [7, 7])
    for _ in range(2):  # a file without a known version is counted each time
        assert lake.run() == lake.scratch() and lake.read.value == 2


def test_same_state_reads_no_trips_at_all(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/counts")
    lake.put("unlisted", [1, 2])
    first = lake.run(state="one")
    lake.files.clear()
    assert lake.run(state="one") == first
    assert lake.run(state="two") == {}


def test_failed_run_leaves_the_table_whole(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/counts")
    lake.put("a", [1, 2], version=1)
    before = lake.run(state="one")
    lake.put("b", [3], version=1)

    def broken(trips):
        return count(trips).withColumn("trip_count", F.expr("cast(raise_error('made-up fault') as bigint)"))

    with pytest.raises(Exception, match="made-up fault"):
        lake.run(state="two", count=broken)
    last = refresh.last_commit(lake.folder)
    assert last["state"] == "one" and lake.run(state="one") == before
    assert lake.run(state="two") == lake.scratch()


def test_counts_of_many_runs_are_merged(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/counts")
    for day in range(1, 7):
        lake.put(f"f{day}", [day, 0], version=day)
        assert lake.run(most_runs=2, most_paths=0) == lake.scratch()
        assert lake.read.value == 2
