"""Estimates of how long a trip will take, learned from earlier trips.

The estimate is a product of factors: a typical duration, and one factor for each of
the trip's distance, hour of the week and two zones.  Each factor is learned as the
median of what the factors before it leave unexplained, on a logarithmic scale.
Medians keep meter faults from pulling at the estimates, and Spark's quantile
summaries make them mergeable, so each step is one aggregation over the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import times
from ridelake.session import materialise


def duration_features(pickup: str = "tpep_pickup_datetime", distance: str = "trip_distance") -> dict[str, Column]:
    """What a duration is learned from, in order of weight; all of it is known when a trip starts.

    Distances fall into steps of about a tenth, up to 100 miles; NaN is a step of its own.
    """
    miles = F.col(distance)
    step = F.when(~F.isnan(miles), F.floor(F.log(F.greatest(F.least(miles, F.lit(100.0)), F.lit(0.0)) + 0.2) * 10).cast("int"))
    return {"distance": F.coalesce(step, F.lit(-1_000)), "hour": times.pickup_dow(pickup) * 24 + times.pickup_hour(pickup),
            "start": F.col("PULocationID"), "end": F.col("DOLocationID")}


def learn_durations(trips: DataFrame, duration: str, features: dict[str, Column], prior: int = 20,
                    accuracy: int = 1_000) -> tuple[float, dict[str, DataFrame]]:
    """The logarithm of the typical duration, and for each feature a table ``value, effect`` of what to add to it.

    Effects of values with few trips are drawn towards 0, as if ``prior`` more trips
    had shown none.  Durations must be positive.  Without trips the typical duration is 1.
    """
    known = trips.select(F.log(duration).alias("left"), *[c.cast("long").alias(name) for name, c in features.items()])
    typical = known.agg(F.percentile_approx("left", 0.5, accuracy)).first()[0] or 0.0
    effects: dict[str, DataFrame] = {}
    for name in features:
        unexplained = _add_effects(known, F.lit(typical), effects)
        of_value = (unexplained.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value"))
                    .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col("left") - F.col("expected"), 0.5, accuracy).alias("median")))
        effects[name] = materialise(of_value.select("value", (F.col("median") * F.col("n") / (F.col("n") + prior)).alias("effect")))
    return typical, effects


def _add_effects(trips: DataFrame, start: Column, effects: dict[str, DataFrame]) -> DataFrame:
    """``trips`` with ``expected``: the start value and the effects of all features, 0 for unseen values."""
    expected = start
    for name, table in effects.items():
        trips = trips.join(table.select(F.col("value").alias(name), F.col("effect").alias(f"{name}_effect")), name, "left")
        expected = expected + F.coalesce(f"{name}_effect", F.lit(0.0))
    return trips.withColumn("expected", expected)


def estimate_durations(trips: DataFrame, typical: float, effects: dict[str, DataFrame], features: dict[str, Column],
                       name: str = "predicted_min") -> DataFrame:
    """``trips`` with an estimated duration, always finite and positive."""
    keyed = trips.select("*", *[c.cast("long").alias(f"_{feature}") for feature, c in features.items()])
    found = _add_effects(keyed, F.lit(typical), {f"_{feature}": table for feature, table in effects.items()})
    return found.select(*trips.columns, F.exp("expected").alias(name))
