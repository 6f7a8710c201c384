"""Demand by zone attributes, joined through the zone lookup.

Trips are aggregated to one row per zone (and hour or year) before any
join, so the join sees at most a few hundred rows per group and its cost
does not grow with the trip table.  Spark's adaptive execution chooses a
broadcast join when the runtime size of a side is under its threshold and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import times


def _strip(c) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def borough_hour_demand(trips: DataFrame, zones: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per (borough of the pickup zone, hour); an unmatched zone gives a null borough."""
    cells = (trips.groupBy("PULocationID", times.pickup_hour(pickup).alias("pickup_hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    lookup = zones.select(F.col("location_id").alias("PULocationID"), "borough")
    return (cells.join(lookup, "PULocationID", "left")
            .groupBy("borough", "pickup_hour").agg(F.sum("n").alias("trip_count")))


def name_locations(ranked: DataFrame, zones: DataFrame) -> DataFrame:
    """Add trimmed zone and borough names to rows keyed ``location``."""
    lookup = zones.select(F.col("location_id").alias("location"), _strip("zone").alias("zone_name"),
                          _strip("borough").alias("borough"))
    return ranked.join(lookup, "location", "left")


def airport_pickup_share(trips: DataFrame, zones: DataFrame, by: str = "year") -> DataFrame:
    """Per ``by`` value: trips, trips from airport zones and their share."""
    airports = (zones.filter(F.lower(_strip("service_zone")) == F.lit("airport"))
                .select(F.col("location_id").alias("PULocationID"), F.lit(True).alias("is_airport")))
    per_zone = trips.groupBy(by, "PULocationID").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_zone.join(airports, "PULocationID", "left")
    return (flagged.groupBy(by)
            .agg(F.sum("n").alias("trips"),
                 F.sum(F.when(F.col("is_airport"), F.col("n")).otherwise(F.lit(0))).alias("airport_trips"))
            .withColumn("airport_share", F.col("airport_trips") / F.col("trips")))


def fleet_zone_share(trips: DataFrame, fleet: str = "dataset", first: str = "yellow",
                     second: str = "green") -> DataFrame:
    """Per non-null pickup zone: trips of each fleet and the second fleet's share.

    One aggregation over the union of both fleets replaces an outer join of
    two per-fleet aggregates.
    """
    per_zone = (trips.filter(F.col("PULocationID").isNotNull())
                .groupBy("PULocationID")
                .agg(F.count_if(F.col(fleet) == F.lit(first)).alias(f"{first}_trips_n"),
                     F.count_if(F.col(fleet) == F.lit(second)).alias(f"{second}_trips_n")))
    total = F.col(f"{first}_trips_n") + F.col(f"{second}_trips_n")
    return per_zone.withColumn(f"{second}_share", F.col(f"{second}_trips_n") / total)


def trip_speed_profile(trips: DataFrame, zones: DataFrame, pickup: str = "pickup_ts",
                       duration: str = "trip_duration_min", distance: str = "trip_distance",
                       max_mph: float = 80.0) -> DataFrame:
    """Average speed and implausibly fast trips per (borough of the pickup zone, hour of pickup).

    Meant for trips whose duration is positive (strict cleaning).  A NaN
    distance has no speed, so such trips are left out.  The average speed is
    total miles over total hours, which weighs every trip by its duration; a
    trip is implausible when its own speed exceeds ``max_mph``, the mark of a
    faulty meter.  Trips are summed per (zone, hour) before the zone lookup,
    so the join sees one row per cell.
    """
    miles = F.col(distance)
    hours = F.col(duration) / F.lit(60.0)
    cells = (trips.filter(~F.isnan(miles))
             .groupBy("PULocationID", times.pickup_hour(pickup).alias("pickup_hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(miles).alias("miles"), F.sum(hours).alias("hours"),
                  F.count_if(miles / hours > F.lit(max_mph)).alias("fast")))
    lookup = zones.select(F.col("location_id").alias("PULocationID"), _strip("borough").alias("borough"))
    per_borough = (cells.join(lookup, "PULocationID", "left")
                   .groupBy("borough", "pickup_hour")
                   .agg(F.sum("n").alias("trips"), F.sum("miles").alias("total_miles"),
                        F.sum("hours").alias("total_hours"), F.sum("fast").alias("implausible_trips")))
    return per_borough.select(
        "borough", "pickup_hour", "trips", "total_miles", "total_hours",
        (F.col("total_miles") / F.col("total_hours")).alias("mean_speed_mph"), "implausible_trips",
        (F.col("implausible_trips") / F.col("trips")).alias("implausible_share"))
