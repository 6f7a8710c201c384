"""How taxis flow between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelake.session import materialise


def flow_rank(trips: DataFrame, start: str = "PULocationID", end: str = "DOLocationID", damping: float = 0.85,
              tolerance: float = 5e-7) -> DataFrame:
    """``location, flow_rank``: where a cab ends up that keeps following typical trips (PageRank).

    With probability ``damping`` the cab takes a trip drawn from those that start at
    its location; otherwise, and wherever no trip starts, it goes on from any location.
    The trips are counted per pair of locations once, and the loop only sees these counts.

    A step shrinks the summed distance to the solution by ``damping`` at least.  So the
    last step's change, times ``damping / (1 - damping)``, bounds what is left, and the
    loop ends when that is below ``tolerance`` of the smallest value a location can have.
    Trips without one of the two locations are left out.
    """
    pairs = (trips.where(F.col(start).isNotNull() & F.col(end).isNotNull())
             .groupBy(F.col(start).alias("a"), F.col(end).alias("b")).agg(F.count(F.lit(1)).alias("n")))
    pairs = materialise(pairs)
    starts = pairs.groupBy("a").agg(F.sum("n").alias("all"))
    moves = materialise(pairs.join(starts, "a").select("a", "b", (F.col("n") / F.col("all")).alias("share")))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("location")).distinct()
    locations = materialise(ends.join(starts.select(F.col("a").alias("location"), F.lit(True).alias("has_start")), "location", "left")
                            .select("location", F.col("has_start").isNull().alias("is_end")))
    total = locations.count()
    if not total:
        return locations.select("location", F.lit(0.0).alias("flow_rank"))
    ranks = locations.withColumn("flow_rank", F.lit(1.0 / total))
    stuck, change = locations.where("is_end").count() / total, float("inf")
    while change * damping / (1 - damping) > tolerance * (1 - damping) / total:
        arriving = (moves.join(ranks.select(F.col("location").alias("a"), "flow_rank"), "a")
                    .groupBy(F.col("b").alias("location")).agg(F.sum(F.col("flow_rank") * F.col("share")).alias("arriving")))
        step = (1 - damping + damping * stuck) / total + damping * F.coalesce("arriving", F.lit(0.0))
        seen = Observation()
        ranks = materialise(ranks.withColumnRenamed("flow_rank", "before").join(arriving, "location", "left")
                            .select("location", "is_end", "before", step.alias("flow_rank"))
                            .observe(seen, F.sum(F.abs(F.col("flow_rank") - F.col("before"))).alias("change"),
                                     F.sum(F.when(F.col("is_end"), F.col("flow_rank")).otherwise(0.0)).alias("stuck")).drop("before"))
        change, stuck = seen.get["change"], seen.get["stuck"]
    return ranks.select("location", "flow_rank")
