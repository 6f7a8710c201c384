"""Demand aggregates: trips per hour, date, zone and zone pair, and top-k reports.

Each aggregate groups on small keys, so Spark's partial aggregation
collapses every task's rows to one row per key before the shuffle; a zone
holding a large share of all trips costs no more than any other zone.
Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a merge of at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import times


def _ordered_rank(df: DataFrame, order, k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with their 1-based position.

    The limit runs first, so the window that numbers the rows sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def row_count(df: DataFrame, name: str = "trip_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def hourly_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per hour of day of the pickup, all dates pooled; null hours form a group."""
    return (df.groupBy(times.pickup_hour(pickup).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def order_by_hour(hourly: DataFrame) -> DataFrame:
    """Hourly rows sorted by hour, null first."""
    return hourly.orderBy(F.asc_nulls_first("pickup_hour"))


def daily_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per calendar pickup date, with no gap filling."""
    return (df.groupBy(times.pickup_date(pickup).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def zone_hour_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                     zone: str = "PULocationID", zone_name: str = "PULocationID",
                     hour_name: str = "pickup_hour") -> DataFrame:
    """Trips per (pickup zone, hour of day); nulls in either key form their own groups."""
    if zone not in df.columns:
        raise ValueError(f"zone column {zone!r} is absent; columns are {df.columns}")
    return (df.groupBy(F.col(zone).alias(zone_name), times.pickup_hour(pickup).alias(hour_name))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def location_hour_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                         zone: str = "PULocationID") -> DataFrame:
    """``zone_hour_demand`` keyed ``location`` and ``hour``."""
    return zone_hour_demand(df, pickup, zone, "location", "hour")


def top_zone_hours(cells: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest cells; ties go to the smaller zone, then the smaller hour, nulls first."""
    order = [F.desc("trip_count"), F.asc_nulls_first("PULocationID"), F.asc_nulls_first("pickup_hour")]
    return _ordered_rank(cells, order, k).select("rank", "PULocationID", "pickup_hour", "trip_count")


def hourly_share(hourly: DataFrame) -> DataFrame:
    """Each hour's percentage of all trips, the null hour included, unrounded.

    ``hourly`` has at most 25 rows, so the global window is a single small task.
    """
    total = F.sum("trip_count").over(Window.partitionBy())
    return hourly.withColumn("share_pct", F.lit(100.0) * F.col("trip_count") / total)


def location_totals(df: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Trips per non-null pickup zone, keyed ``location``; null-time rows count."""
    return (df.filter(F.col(zone).isNotNull())
            .groupBy(F.col(zone).alias("location"))
            .agg(F.count(F.lit(1)).alias("total_trips")))


def top_locations(totals: DataFrame, k: int = 40) -> DataFrame:
    """The k largest zone totals, ties to the smaller zone; ties at the cut do not extend it."""
    order = [F.desc("total_trips"), F.asc("location")]
    return _ordered_rank(totals, order, k).select("rank", "location", "total_trips")



def weekday_hour_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per (weekday 1 = Sunday .. 7 = Saturday, hour of day)."""
    return (df.groupBy(times.pickup_dow(pickup).alias("pickup_dow"), times.pickup_hour(pickup).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def top_od_pairs(df: DataFrame, k: int = 50) -> DataFrame:
    """The k busiest (pickup, drop-off) zone pairs with their mean distance."""
    pairs = (df.filter(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy("PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("avg_distance")))
    order = [F.desc("trip_count"), F.asc("PULocationID"), F.asc("DOLocationID")]
    return _ordered_rank(pairs, order, k).select("rank", "PULocationID", "DOLocationID", "trip_count",
                                                 "avg_distance")


def duration_stats_by_hour(df: DataFrame, pickup: str = "pickup_ts",
                           duration: str = "trip_duration_min", distance: str = "trip_distance") -> DataFrame:
    """Trips and duration/distance statistics per pickup hour; NaN distances are skipped."""
    d = F.col(distance)
    return (df.groupBy(times.pickup_hour(pickup).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(duration).alias("avg_duration_min"),
                 F.min(duration).alias("min_duration_min"),
                 F.max(duration).alias("max_duration_min"),
                 F.avg(F.when(~F.isnan(d), d)).alias("avg_distance")))


def average_hourly_demand(df: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Mean trips per hour of day per observed calendar day, always 24 rows.

    One scan counts the 24 hours of every day side by side; an hour absent on a
    day counts as zero.
    """
    hour = times.pickup_hour(pickup)
    counts = [F.count(F.when(hour == h, 1)).alias(f"h{h}") for h in range(24)]
    days = df.filter(F.col(pickup).isNotNull()).groupBy(times.pickup_date(pickup).alias("d")).agg(*counts)
    totals = days.agg(F.count("*").alias("days"), *[F.coalesce(F.sum(f"h{h}"), F.lit(0)).alias(f"h{h}") for h in range(24)])
    rows = totals.select("days", F.posexplode(F.array(*[f"h{h}" for h in range(24)])).alias("pickup_hour", "trip_count"))
    avg = F.when(F.col("days") > 0, F.col("trip_count") / F.col("days")).otherwise(F.lit(0.0))
    return rows.select("pickup_hour", "trip_count", avg.alias("avg_per_day"))


SUBTOTAL_LEVELS = ("all", "year", "borough", "zone", "hour")


def demand_subtotals(trips: DataFrame, zones: DataFrame, pickup: str = "tpep_pickup_datetime", year: str = "year") -> DataFrame:
    """Trips at every level from all trips down through year, borough and zone to hour of day.

    ``level`` names what a row counts, so a null borough is told from a subtotal.  The
    trips are counted once, at the finest level; all others add up these counts.
    """
    cells = (trips.groupBy(year, F.col("PULocationID").alias("location"), times.pickup_hour(pickup).alias("pickup_hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    lookup = zones.select(F.col("location_id").alias("location"), "borough")
    names = [year, "borough", "location", "pickup_hour"]
    # The grouping id has one bit for each column that a subtotal leaves out: 15, 7, 3, 1 and 0.
    level = F.when(F.col("left_out") == 0, SUBTOTAL_LEVELS[4])
    for depth, bits in enumerate((15, 7, 3, 1)):
        level = level.when(F.col("left_out") == bits, SUBTOTAL_LEVELS[depth])
    return (cells.join(lookup, "location", "left").rollup(*names).agg(F.sum("n").alias("trip_count"), F.grouping_id().alias("left_out"))
            .select(level.alias("level"), *names, "trip_count"))
