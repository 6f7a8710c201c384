"""Written tables are replaced on rerun, never appended to."""

from __future__ import annotations

from ridelake.plans import cleaning, lake, quality
from tests.comparison import spark_rows


def test_rerun_of_the_lake_load_replaces_the_table(spark, sf0001):
    first = spark_rows(lake.load_trip_lake(spark, sf0001))
    second = spark_rows(lake.load_trip_lake(spark, sf0001))
    assert first == second
    assert sum(first.values()) == sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count()
                                      for t in ("yellow_trips", "green_trips", "legacy_trips"))


def test_rerun_of_other_writes(spark, sf0001):
    for job in (quality.dedupe_exact_trips, cleaning.quarantine_invalid_trips, lake.build_trip_features):
        assert spark_rows(job(spark, sf0001)) == spark_rows(job(spark, sf0001)), job.__name__


def test_dedupe_is_idempotent_and_keeps_every_distinct_row(spark, sf0001):
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    deduped = quality.dedupe_exact_trips(spark, sf0001)
    assert deduped.count() == deduped.distinct().count() == yellow.distinct().count()
