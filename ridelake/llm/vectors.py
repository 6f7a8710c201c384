"""Which embeddings can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector_col: str) -> Column:
    """True for vectors that are not null or zero and have only finite components."""
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """``id, vector`` and more columns of the rows whose vectors can be compared."""
    return rows.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *more)
