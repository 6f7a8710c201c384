"""Hotspots: connected areas of the cells where most trips start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.graph import linked_groups
from ridelake.operators.positions import usable_position
from ridelake.session import materialise

# Steps in latitude and longitude to half of a cell's neighbours; the others reach it by theirs.
_FORWARD = ((0, 1), (1, -1), (1, 0), (1, 1))


def _thousandths(degrees: str) -> Column:
    """Whole thousandths of a degree, cut down after rounding to millionths, so 40.75 never falls below its own cell."""
    return F.floor(F.round(F.col(degrees) * 1_000_000) / 1_000)


def pickup_hotspots(trips: DataFrame, longitude: str = "pickup_longitude", latitude: str = "pickup_latitude",
                    one_in: int = 100) -> DataFrame:
    """One row per hotspot: its southernmost, then westernmost cell, its size, its trips and their mean position.

    A cell spans a thousandth of a degree each way.  It is busy if fewer than one in
    ``one_in`` of the cells with trips hold more trips.  Busy cells that touch at a side or
    corner are one hotspot, though not across the 180th meridian.  Trips without a usable
    position are left out.
    """
    cell = F.struct(_thousandths(latitude).alias("lat_cell"), _thousandths(longitude).alias("lon_cell"))
    cells = materialise(trips.where(usable_position(longitude, latitude)).groupBy(cell.alias("cell"))
                        .agg(F.count(F.lit(1)).alias("trips"), F.sum(latitude).alias("north"), F.sum(longitude).alias("east")))
    # n trips give at most sqrt(2n) different counts, so one task can order them.
    larger = Window.orderBy(F.desc("trips")).rowsBetween(Window.unboundedPreceding, -1)
    counts = cells.groupBy("trips").agg(F.count(F.lit(1)).alias("n")).select("trips", F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("larger"))
    least = counts.where(F.col("larger") * one_in < cells.count()).agg(F.min("trips")).first()[0]
    busy = cells.where(F.col("trips") >= F.lit(least))
    steps = F.array(*[F.struct((F.col("cell.lat_cell") + north).alias("lat_cell"), (F.col("cell.lon_cell") + east).alias("lon_cell"))
                      for north, east in _FORWARD])
    links = busy.select(F.col("cell").alias("from"), F.explode(steps).alias("cell")).join(busy.select("cell"), "cell")
    return (busy.join(linked_groups(links).withColumnRenamed("node", "cell"), "cell", "left")
            .groupBy(F.coalesce("root", "cell").alias("first"))
            .agg(F.count(F.lit(1)).alias("cell_count"), F.sum("trips").alias("trip_count"), F.sum("north").alias("north"), F.sum("east").alias("east"))
            .select("first.*", "cell_count", "trip_count", (F.col("north") / F.col("trip_count")).alias("latitude"),
                    (F.col("east") / F.col("trip_count")).alias("longitude")))
