"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Write a frame to the cluster's checkpoint folder and go on from there.

    Later steps neither recompute it nor see other row ids or partitions after
    an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(column: str, folds: int):
    """Fold of a row for held-out tests: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
