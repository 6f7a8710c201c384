"""Groups of things that are linked directly or through others, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_counted
from ridelake.session import materialise


def _least(edges: DataFrame) -> DataFrame:
    """Smallest target of every source, and how many edges the source has."""
    return materialise(edges.groupBy("src").agg(F.min("dst").alias("low"), F.count(F.lit(1)).alias("times")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour, or on the node if that is smaller."""
    both = edges.selectExpr("inline(arrays_zip(array(src, dst), array(dst, src))) as (src, dst)")
    return join_counted(both.where("dst > src"), _least(both), ["src"]).select(F.col("dst").alias("src"), F.least("low", "src").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    return (join_counted(edges, _least(edges), ["src"]).selectExpr("inline(arrays_zip(array(src, dst), array(low, low))) as (src, dst)")
            .where("src <> dst").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other or has others hanging on it."""
    ends = edges.selectExpr("inline(arrays_zip(array(src, dst), array(1L, 0L), array(0L, 1L))) as (node, up, down)")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest reachable node of every node that has a link to another one, the root included.

    ``links`` has two comparable columns of one type; direction, repeats and self links
    do not matter.  The number of passes grows with the logarithm of the longest chain;
    links that already form stars around their smallest nodes need none.  A node with a
    large share of all links is spread over the tasks that hold its links.
    """
    a, b = links.columns
    edges = materialise(links.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where("src <> dst").distinct())
    while not _only_stars(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(edges.select("dst", "dst").distinct())
