"""Approximate aggregates with bounded memory, and random sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import times


def approx_quantiles_by(df: DataFrame, by, value: str, quantiles=(0.5, 0.9), names=None,
                        accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    memory per group is bounded by ``accuracy`` whatever the group's size;
    the rank error is at most 1/accuracy of the group's rows.
    """
    names = names or [f"p{int(round(q * 100))}" for q in quantiles]
    summary = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(by).agg(F.count(F.lit(1)).alias("trips"), summary.alias("__q"))
    return out.select(by, "trips", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_duration_quantiles(strict: DataFrame, pickup: str = "pickup_ts",
                              duration: str = "trip_duration_min") -> DataFrame:
    """Approximate median and 90th percentile of trip duration per pickup hour."""
    hourly = strict.withColumn("pickup_hour", times.pickup_hour(pickup))
    return approx_quantiles_by(hourly, "pickup_hour", duration, (0.5, 0.9),
                               ["p50_duration_min", "p90_duration_min"])


def approx_distinct_by(df: DataFrame, by: str, value: str, rsd: float = 0.01,
                       name: str = "distinct_count") -> DataFrame:
    """Exact rows and HyperLogLog++ distinct count of non-null ``value`` per non-null group."""
    return (df.filter(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(value, rsd).alias(name)))


def distinct_integers_by(df: DataFrame, by: str, value: str, name: str = "distinct_count") -> DataFrame:
    """Exact rows and exact distinct count of non-null integer ``value`` per non-null group.

    Values are split into buckets of 32768 and each (group, bucket) keeps a
    fixed 4 KB bitmap (Spark's ``bitmap_construct_agg``), merged map-side
    before the shuffle.  The state per group is bounded by the value range,
    not by the rows: for zone ids every group has one bucket, a third of the
    partial state of a HyperLogLog sketch at 1% error, and the count is
    exact.  For values that are not small integers use ``approx_distinct_by``.
    """
    v = F.col(value)
    buckets = (df.filter(F.col(by).isNotNull())
               .groupBy(by, F.bitmap_bucket_number(v).alias("__bucket"))
               .agg(F.count(F.lit(1)).alias("__rows"),
                    F.bitmap_construct_agg(F.bitmap_bit_position(v)).alias("__bitmap")))
    return (buckets.groupBy(by)
            .agg(F.sum("__rows").alias("trips"),
                 F.coalesce(F.sum(F.bitmap_count("__bitmap")), F.lit(0)).cast("bigint").alias(name)))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.02, error: float = 0.005,
                  name: str = "est_count") -> DataFrame:
    """Keys holding at least ``support`` of all rows, found with bounded memory.

    Every key with a true share >= support is reported; no key with a share
    below support - error is; ``est_count`` is within error x rows of the
    true count.
    """
    most = math.ceil(1.0 / (support - error))
    found = df.agg(F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(math.ceil(8.0 / error))).alias("tops")).select(F.explode("tops").alias("top"))
    merged = found.select(F.col("top.item").alias("key"), F.col("top.count").alias("est")).filter("key is not null")
    # The row count is a scalar subquery with no columns to read (Parquet
    # answers it from footers), compared with every candidate's estimate.
    total = df.agg(F.count(F.lit(1))).scalar()
    threshold = F.lit(support - error) * total
    return (merged.filter(F.col("est") >= threshold)
            .select(F.col("key").alias(key), F.col("est").alias(name)))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row of a table read from files independently with probability ``fraction``.

    A row's draw comes from its file, its place there and the seed, so the same
    files give the same sample however Spark splits them.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 40))
    return df.filter(draw < F.lit(int(fraction * (1 << 40))))
