"""Where and when taxis are busy, trip by trip: running counts, the latest pickup before another, repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import times
from ridelake.session import materialise

_DAY = 24 * 60


def taxis_on_road(trips: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """``minute, taxis``: trips under way at each full minute, from pickup on and until before drop-off.

    A trip adds one taxi at its first full minute and takes it away at the first one
    after its end.  A trip over midnight is split there, so every day starts at zero
    and its running sum needs no other day.  The changes are summed per minute first:
    a day has at most 1,440 of them, however many trips it has.
    """
    spans = trips.select(times.next_minute(pickup).alias("start"), times.next_minute(dropoff).alias("end")).where("start < end")
    days = spans.select("start", "end", F.explode(F.expr(f"sequence(start div {_DAY}, (end - 1) div {_DAY})")).alias("day"))
    parts = days.selectExpr("day", f"greatest(start, day * {_DAY}) as start", f"least(end, (day + 1) * {_DAY}) as end")
    changes = (parts.select("day", F.explode(F.expr("array(struct(start as at, 1 as change), struct(end as at, -1 as change))")).alias("x"))
               .groupBy("day", "x.at").agg(F.sum("x.change").alias("change")))
    in_day = Window.partitionBy("day").orderBy("at")
    steps = changes.select("at", F.lead("at").over(in_day).alias("next"), F.sum("change").over(in_day).alias("taxis"))
    minutes = steps.where("taxis > 0").select(F.explode(F.expr("sequence(at, next - 1)")).alias("at"), "taxis")
    return minutes.select(times.minute_time("at").alias("minute"), F.col("taxis").cast("bigint").alias("taxis"))


def last_pickup_before(trips: DataFrame, others: DataFrame, pickup: str = "lpep_pickup_datetime",
                       other_pickup: str = "tpep_pickup_datetime", zone: str = "PULocationID", name: str = "last_yellow_pickup") -> DataFrame:
    """``trips`` with the latest pickup among ``others`` in the same zone that is not after their own.

    Pickups are searched within one day of a zone, so a busy zone spreads over many
    tasks.  What a day leaves open comes from the latest pickup of the zone's days before
    it, found in a table with one row for each zone and day.
    """
    own = trips.select("*", F.col(pickup).alias("_at"), F.to_date(pickup).alias("_day"), F.lit(1).alias("_own"))
    seen = (others.where(F.col(zone).isNotNull()).select(zone, F.col(other_pickup).alias("_at")).where("_at is not null").distinct()
            .select(zone, "_at", F.to_date("_at").alias("_day"), F.lit(0).alias("_own"), F.col("_at").alias(name)))
    until = Window.partitionBy(zone, "_day").orderBy("_at", "_own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day = own.unionByName(seen, allowMissingColumns=True).withColumn(name, F.max(name).over(until)).where("_own = 1")
    days = seen.groupBy(zone, "_day").agg(F.max("_at").alias("latest")).unionByName(
        own.select(zone, "_day").where(F.col(zone).isNotNull()).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy(zone).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = (days.groupBy(zone, "_day").agg(F.max("latest").alias("latest"))
              .select(zone, "_day", F.max("latest").over(earlier).alias("_before")))
    return (in_day.join(before, [zone, "_day"], "left").withColumn(name, F.coalesce(name, "_before"))
            .select(*trips.columns, name))


def near_repeats(trips: DataFrame, pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime",
                 total: str = "total_amount", seconds: int = 60, cents: int = 100) -> DataFrame:
    """Trips that match another one: same zones, times within ``seconds``, totals within ``cents`` or both missing.

    Adds ``exact_copies``, rows equal in every column, and ``near_copies``, matching rows
    that differ.  Equal rows are counted as one before the search.  Trips are then
    compared within cells of pickup time and total three times as wide as the
    tolerances.  Only a trip within a tolerance of its cell's upper end lies in the
    next one too.
    """
    keys = ["PULocationID", "DOLocationID"]
    given = trips.where(" and ".join(f"{c} is not null" for c in (*keys, pickup, dropoff)))
    missing = F.col(total).isNull() | F.isnan(total)
    rows = materialise(given.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_rows"))
                       .withColumn("_id", F.monotonically_increasing_id()))
    # A missing total has a cell that no amount comes near.
    amount = F.when(~missing, F.round(F.col(total) * 100).cast("bigint")).otherwise(F.lit(-(1 << 60)))
    points = rows.select(*keys, "_id", "_rows", times.micros(pickup).alias("up"), times.micros(dropoff).alias("off"), amount.alias("paid"))
    width = seconds * 1_000_000

    def cell(value, reach):
        return F.floor(value / (3 * reach))

    def cells(name, reach):
        return F.explode(F.sequence(cell(F.col(name), reach), cell(F.col(name) + reach, reach)))

    placed = points.select("*", cells("up", width).alias("cell_up")).select("*", cells("paid", cents).alias("cell_paid"))
    # Both sides need the same columns, so the table is shuffled once for both.  Two trips may
    # share several cells; they are compared in the one of the later pickup and the higher total.
    near = (placed.alias("a").join(placed.alias("b"), [*keys, "cell_up", "cell_paid"])
            .where((F.col("cell_up") == cell(F.greatest("a.up", "b.up"), width)) & (F.col("cell_paid") == cell(F.greatest("a.paid", "b.paid"), cents)))
            .where(f"a._id < b._id and abs(a.up - b.up) <= {width} and abs(a.off - b.off) <= {width} and abs(a.paid - b.paid) <= {cents}")
            .selectExpr("stack(2, a._id, b._rows, b._id, a._rows) as (_id, other_rows)")
            .groupBy("_id").agg(F.sum("other_rows").alias("near_copies")))
    found = (rows.join(near, "_id", "left").withColumn("near_copies", F.coalesce("near_copies", F.lit(0)).cast("bigint"))
             .withColumn("exact_copies", F.col("_rows") - 1).where("near_copies > 0 or exact_copies > 0"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).select(*trips.columns, "exact_copies", "near_copies")


def distance_outliers(trips: DataFrame, distance: str = "trip_distance", spread: int = 3, least_trips: int = 10) -> DataFrame:
    """Trips whose distance lies far outside the middle half of those between the same two zones.

    Adds ``pair_trips, q1_distance, q3_distance``.  Distances are compared in whole
    hundredths of a mile.  They are counted per pair and distance first, so the quartiles
    are exact and a busy pair has no more rows to sort than it has different distances.
    """
    pair = ["PULocationID", "DOLocationID"]
    hundredths = F.round(F.col(distance) * 100).cast("bigint")
    running, whole = Window.partitionBy(*pair).orderBy("d"), Window.partitionBy(*pair)
    counts = (trips.groupBy(*pair, hundredths.alias("d")).agg(F.count(F.lit(1)).alias("n"))
              .select(*pair, "d", F.sum("n").over(running).alias("upto"), F.sum("n").over(whole).alias("pair_trips")))
    quartiles = (counts.where(F.col("pair_trips") >= least_trips).groupBy(*pair, "pair_trips")
                 .agg(*[F.min(F.when(F.col("upto") * 4 >= F.col("pair_trips") * quarter, F.col("d"))).alias(name)
                        for quarter, name in ((1, "q1"), (3, "q3"))]))
    far = (F.col("q3") - F.col("q1")) * spread
    return (trips.join(quartiles, pair).where((hundredths > F.col("q3") + far) | (hundredths < F.col("q1") - far))
            .select(*trips.columns, "pair_trips", (F.col("q1") / 100).alias("q1_distance"), (F.col("q3") / 100).alias("q3_distance")))
