"""Demand anomalies: zone-hour counts far from the same weekday-hour of recent weeks.

Each observed (zone, hour) count is sent forward to the same weekday and
hour of each of the next ``weeks`` weeks, where it becomes part of that
hour's baseline.  One aggregation over the observed counts and their
forward copies then gives every hour its own count and the sum and sum of
squares of its history, an hour without trips counting as zero.  Hours that
have history but no trips of their own come out of the same aggregation,
which is how a sudden drop to zero is found.

There is no window and no group per zone: the grouping key is (zone, hour
of the calendar), so a zone holding a large share of all trips is spread
over as many groups as it has hours.  The plan has two shuffles (the hourly
counts, then counts with their copies), each carrying at most zones x hours
x (weeks + 1) rows however many trips there are.  The hourly counts are
checkpointed to the shared folder, so the trips are read once and the span
of the data is taken from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import times
from ridelake.session import shared_dir


def zone_hour_anomalies(trips: DataFrame, weeks: int = 4, threshold: float = 3.0, min_change: float = 5.0,
                        pickup: str = "tpep_pickup_datetime", zone: str = "PULocationID") -> DataFrame:
    """Zone-hours whose pickups depart strongly from the same weekday-hour of the last ``weeks`` weeks.

    The baseline of an hour is the mean and standard deviation of the counts
    at the same zone, weekday and hour in each of the ``weeks`` weeks before
    it.  The spread used for scoring is the larger of that standard deviation,
    the square root of the mean (the spread of a Poisson count) and 1, so a
    flat history does not make every small change look extreme.  An hour is
    reported when ``|count - mean| / spread >= threshold`` and the count
    differs from the mean by at least ``min_change`` trips.

    Only hours with a full history inside the data are scored: from ``weeks``
    weeks after the first observed hour up to the last observed hour.
    """
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    shared_dir(trips.sparkSession)
    counts = (trips.filter(F.col(zone).isNotNull() & F.col(pickup).isNotNull())
              .groupBy(F.col(zone).alias("zone"), times.hour_slot(pickup).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True))
    # Copy k = 0 is the hour's own count; copies k = 1..weeks carry the count
    # forward as history of the same weekday-hour k weeks later.
    k = F.col("k")
    copies = (counts.select("zone", "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("k"))
              .select("zone", (F.col("slot") + F.make_dt_interval(k * 7)).alias("slot"),
                      F.when(k == 0, F.col("n")).otherwise(F.lit(0)).alias("n"),
                      F.when(k > 0, F.col("n")).otherwise(F.lit(0)).alias("h"),
                      F.when(k > 0, F.col("n") * F.col("n")).otherwise(F.lit(0)).alias("h2")))
    # The data span is one scalar subquery over the checkpointed counts.
    span = counts.agg(F.struct(F.min("slot").alias("lo"), F.max("slot").alias("hi"))).scalar()
    first_scored = span.getField("lo") + F.make_dt_interval(F.lit(7 * weeks))
    last_scored = span.getField("hi")
    cells = (copies.filter((F.col("slot") >= first_scored) & (F.col("slot") <= last_scored))
             .groupBy("zone", "slot")
             .agg(F.sum("n").alias("trip_count"), F.sum("h").alias("h"), F.sum("h2").alias("h2")))
    mean = F.col("h").cast("double") / F.lit(float(weeks))
    variance = F.greatest(F.col("h2").cast("double") / F.lit(float(weeks)) - mean * mean, F.lit(0.0))
    scored = cells.select(
        "zone", "slot", "trip_count", mean.alias("baseline_mean"), F.sqrt(variance).alias("baseline_std"))
    spread = F.greatest(F.col("baseline_std"), F.sqrt("baseline_mean"), F.lit(1.0))
    change = F.col("trip_count") - F.col("baseline_mean")
    z = change / spread
    return (scored.withColumn("z_score", z)
            .filter((F.abs("z_score") >= F.lit(threshold)) & (F.abs(change) >= F.lit(min_change)))
            .select(F.col("zone").alias(zone), F.col("slot").alias("pickup_hour_start"),
                    times.pickup_dow("slot").alias("pickup_dow"), times.pickup_hour("slot").alias("pickup_hour"),
                    "trip_count", "baseline_mean", "baseline_std", "z_score",
                    F.when(change > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind")))
