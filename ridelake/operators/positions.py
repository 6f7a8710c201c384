"""Positions on the globe: exact zone centres and the zone nearest to a position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import materialise


def usable_position(longitude, latitude) -> Column:
    """Both coordinates are present, not NaN, not 0 (no fix) and on the globe; never null."""
    def within(name, limit):
        c = F.col(name)
        return c.isNotNull() & ~F.isnan(c) & (c != 0) & c.between(-limit, limit)

    return within(longitude, 180.0) & within(latitude, 90.0)


def exact_medians(rows: DataFrame, by: str, values: list[str], cell: float = 0.001) -> DataFrame:
    """``by`` and the exact median of each of ``values``: the mean of the two middle ones for an even count.

    Values are first counted in cells of width ``cell``.  The running counts tell
    which cells hold the middle values, and only the values there are sorted.  So no
    group's values ever meet in one task, however many rows it has.  Values must be
    present and not NaN, and there may be some thousand groups.
    """
    long = rows.select(by, F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).alias("value")) for v in values])).alias("x"))
    long = long.select(by, "x.name", "x.value", F.floor(F.col("x.value") / cell).alias("cell"))
    group = [by, "name"]
    running = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (long.groupBy(*group, "cell").agg(F.count(F.lit(1)).alias("n"))
             .select("*", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"),
                     F.sum("n").over(Window.partitionBy(*group)).alias("all")))
    # The two middle places, counted from 1; they are the same for an odd count.
    cells = cells.select("*", F.expr("array_distinct(array(bigint((all + 1) div 2), bigint(all div 2 + 1)))").alias("middle"))
    chosen = cells.where(F.exists("middle", lambda m: (m > F.col("before")) & (m <= F.col("before") + F.col("n"))))
    within = Window.partitionBy(*group, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    # A group has at most two such cells for each of ``values``, so they fit every task and no value is shuffled to them.
    counted = (long.join(F.broadcast(chosen.select(*group, "cell", "before", "middle")), [*group, "cell"])
               .groupBy(*group, "cell", "before", "middle", "value").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))))
    places = counted.select(*group, "value", "before", "n", F.explode("middle").alias("place"))
    found = places.where((F.col("place") > F.col("before")) & (F.col("place") <= F.col("before") + F.col("n")))
    medians = [F.avg(F.when(F.col("name") == v, F.col("value"))).alias(v) for v in values]
    return found.groupBy(by).agg(*medians)


def _half_chord(longitude_a, latitude_a, longitude_b, latitude_b) -> Column:
    """Square of half the straight line between two points of the unit sphere; it grows with their distance."""
    across = F.sin(F.radians(latitude_b - latitude_a) / 2)
    along = F.sin(F.radians(longitude_b - longitude_a) / 2)
    return across * across + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * along * along


def zones_near_cells(cells: DataFrame, centres: DataFrame, longitude: str, latitude: str, zone: str, cell: float) -> DataFrame:
    """``cell_x, cell_y, near``: the zones, as ``id, x, y``, that can be nearest somewhere in each cell of ``cell`` degrees.

    The zone nearest to a cell's middle is kept, and every other one that can be nearer
    than it at some point of the cell.
    """
    # One row that lists all centres.
    every = centres.agg(F.collect_list(F.struct(F.col(zone).alias("id"), F.col(longitude).alias("x"), F.col(latitude).alias("y"))).alias("every"))
    middle = [(F.col(c) + 0.5) * cell for c in ("cell_x", "cell_y")]
    far = cells.join(F.broadcast(every)).select("cell_x", "cell_y", F.transform("every", lambda c: F.struct(
        _half_chord(*middle, c["x"], c["y"]).alias("far"), c.alias("zone"))).alias("every"))
    # No point of a cell is farther from its middle than half the cell's diagonal.
    reach = F.radians(F.lit(cell)) / 2 ** 0.5
    first = F.col("first.zone")

    def can_be_nearest(c):
        # Going that far brings a zone nearer by at most this much, compared with the first one.
        # It is little for zones that lie close together.
        gain = reach * F.sqrt(_half_chord(first["x"], first["y"], c["zone"]["x"], c["zone"]["y"]))
        return c["far"] - F.col("first.far") <= gain + 1e-14

    near = F.filter("every", can_be_nearest)
    return far.withColumn("first", F.array_min("every")).select("cell_x", "cell_y", F.transform(near, lambda c: c["zone"]).alias("near"))


def nearest_zone(rows: DataFrame, centres: DataFrame, longitude: str, latitude: str, zone: str, cell: float = 0.01) -> DataFrame:
    """``rows`` with the ``zone`` whose centre is nearest by great-circle distance, the smaller one on a tie.

    ``centres`` has ``zone`` and the two coordinates, a row for each of at most some
    thousand zones.  All zones are compared with each cell of ``cell`` degrees that holds
    a position, and only those that can be nearest somewhere in it are kept.  Each row
    then looks at the few zones of its cell.  Rows need usable positions; without
    centres the zone is null.
    """
    at = [F.floor(F.col(c) / cell).alias(name) for c, name in ((longitude, "cell_x"), (latitude, "cell_y"))]
    placed = rows.select("*", *at)
    cells = materialise(zones_near_cells(placed.select("cell_x", "cell_y").distinct(), centres, longitude, latitude, zone, cell))
    best = F.array_min(F.transform("near", lambda c: F.struct(
        _half_chord(F.col(longitude), F.col(latitude), c["x"], c["y"]).alias("far"), c["id"].alias("id"))))
    return placed.join(cells, ["cell_x", "cell_y"]).withColumn(zone, best["id"]).select(*rows.columns, *([] if zone in rows.columns else [zone]))
