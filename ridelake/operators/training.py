"""Rows that a demand forecast learns from: each hour's pickups beside those of earlier hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import times


def covered_months(trips: DataFrame, path: str = "source_path") -> DataFrame:
    """``month, follows``: the first day of each month that a file is named for, and whether the month before has a file too."""
    named = F.try_to_date(F.regexp_extract(path, r"_(\d{4}-\d{2})\.parquet$", 1), "yyyy-MM")
    months = trips.select(path).distinct().select(named.alias("month")).where("month is not null").distinct()
    after = months.select(F.add_months("month", 1).alias("month"), F.lit(True).alias("follows"))
    return months.join(after, "month", "left").select("month", F.coalesce("follows", F.lit(False)).alias("follows"))


def demand_with_lags(trips: DataFrame, months: DataFrame, lags: Sequence[int] = (1, 24, 168), zone: str = "PULocationID",
                     pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Pickups per zone and calendar hour, with those of the same zone ``lags`` hours earlier.

    There is a row for each hour of a covered month (see ``covered_months``) that has a
    pickup itself or at one of the lags.  A lag is 0 where the earlier hour had no pickup
    and null where its month is not covered, since nothing is known about it.  Each hour's
    count is sent on to the later hours that look back at it, so no hour is joined with
    others and no zone has to fit into one task.
    """
    if not all(0 < lag <= 28 * 24 for lag in lags):
        raise ValueError("lags must lie between 1 hour and 28 days")
    # Times outside the covered months go first; some lie decades away.
    hours = (trips.groupBy(zone, times.hour_slot(pickup).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("month", times.month_start("hour_start")).join(months.select("month"), "month", "left_semi"))

    def before(lag):
        return F.make_dt_interval(F.lit(0), F.lit(lag) if isinstance(lag, int) else lag)

    sent = (hours.select(zone, "hour_start", "n", F.explode(F.array(*[F.lit(lag) for lag in (0, *lags)])).alias("lag"))
            .withColumn("hour_start", F.col("hour_start") + before(F.col("lag"))))

    def received(lag):
        return F.coalesce(F.sum(F.when(F.col("lag") == lag, F.col("n"))), F.lit(0))

    found = (sent.groupBy(zone, "hour_start").agg(received(0).alias("trip_count"), *[received(lag).alias(f"lag_{lag}h") for lag in lags])
             .withColumn("month", times.month_start("hour_start")).join(months, "month"))
    known = [F.when(F.col("follows") | (times.month_start(F.col("hour_start") - before(lag)) == F.col("month")), F.col(f"lag_{lag}h"))
             .alias(f"lag_{lag}h") for lag in lags]
    rows = found.select(zone, "hour_start", times.pickup_hour("hour_start").alias("pickup_hour"),
                        times.pickup_dow("hour_start").alias("pickup_dow"), "trip_count", *known)
    return rows.where(F.greatest("trip_count", *[f"lag_{lag}h" for lag in lags]) > 0)
