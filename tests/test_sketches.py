"""Approximate aggregates checked against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridelake.operators import sketches
from ridelake.plans import quality
from ridelake.sources import tables


def test_heavy_hitters_on_a_skewed_column_with_many_partitions(spark):
    # One key holds a third of the rows; the rest spread over many keys.
    df = spark.range(0, 60_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000 + 100).alias("k"))
    got = {r.k: r.est_count for r in sketches.heavy_hitters(df, "k", support=0.02, error=0.005).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 20_000) <= 0.005 * 60_000


def test_sample_is_repeatable_and_near_its_fraction(spark, sf001, scratch_dir):
    first = quality.sample_trips_by_year(spark, sf001).collect()
    again = quality.sample_trips_by_year(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    spark.range(0, 400_000, numPartitions=8).withColumn("year", (F.col("id") % 2).cast("int")).write.parquet(f"{scratch_dir}/ids")
    big = spark.read.parquet(f"{scratch_dir}/ids")
    counts = {r.year: r["count"] for r in sketches.sample_rows(big, 0.01, 42).groupBy("year").count().collect()}
    for year in (0, 1):
        assert abs(counts[year] - 2000) <= 200


def test_bitmap_distinct_counts_are_exact_across_buckets(spark):
    # Made-up (group, value) pairs: values across several 32768-wide buckets, repeats, nulls and negatives.
    values = [0, 1, 2, 2, 32767, 32768, 32769, 65536, 1_000_000_007, -1, -32768, -32769, None, None]
    rows = [(g, v) for g in (1, 2) for v in values[: 8 + 3 * g]] + [(3, None), (None, 5)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    got = {r.g: (r.trips, r.d) for r in sketches.distinct_integers_by(df, "g", "v", name="d").collect()}
    want = {}
    for g, v in rows:
        if g is None:
            continue
        trips, seen = want.get(g, (0, set()))
        want[g] = (trips + 1, seen | ({v} if v is not None else set()))
    assert got == {g: (t, len(seen)) for g, (t, seen) in want.items()}


def test_hyperloglog_distinct_counts_within_five_percent(spark, sf001):
    trips = tables.yellow_trips(spark, sf001)
    exact = {r.PULocationID: r.d for r in trips.filter(F.col("PULocationID").isNotNull())
             .groupBy("PULocationID").agg(F.count_distinct("DOLocationID").alias("d")).collect()}
    got = sketches.approx_distinct_by(trips, "PULocationID", "DOLocationID", rsd=0.01, name="d").collect()
    assert {r.PULocationID for r in got} == set(exact)
    for r in got:
        assert abs(r.d - exact[r.PULocationID]) <= 0.05 * exact[r.PULocationID]
