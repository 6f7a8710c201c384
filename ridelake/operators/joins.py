"""Joins that spread rows with one very frequent key over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], most: int = 10_000) -> DataFrame:
    """Join rows with a written table that has one row for each key and says how many ``times`` rows have it.

    A key that holds over ``1 / most`` of all counted rows is broadcast, so its rows stay
    where they are.  There are fewer than ``most`` such keys, however many rows there are.
    """
    least = (keys.agg(F.sum("times")).first()[0] or 0) / most
    frequent = F.broadcast(keys.where(F.col("times") > least))
    return rows.join(frequent, on).unionByName(
        rows.join(frequent.select(*on), on, "left_anti").join(keys.where(F.col("times") <= least), on))
