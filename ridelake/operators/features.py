"""Projections and feature derivation on trip tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.columns import CANONICAL_TRIP_COLUMNS, DEMAND_COLUMNS, PICKUP_CANDIDATES
from ridelake.functions import paths, times


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise an error naming the first required column that is absent."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"required column {name!r} is absent; columns are {df.columns}")


def select_demand_columns(df: DataFrame, columns: Sequence[str] = DEMAND_COLUMNS) -> DataFrame:
    """Keep exactly the demand columns; every one of them is required."""
    require_columns(df, columns)
    return df.select(*columns)


def find_column(columns: Iterable[str], name: str) -> str | None:
    """The actual spelling of ``name`` among ``columns``, ignoring letter case."""
    wanted = name.lower()
    for actual in columns:
        if actual.lower() == wanted:
            return actual
    return None


def select_available(df: DataFrame, wanted: Sequence[str] = CANONICAL_TRIP_COLUMNS) -> DataFrame:
    """Keep those of ``wanted`` that ``df`` has, in ``wanted``'s order.

    Names match ignoring letter case and come out in the canonical spelling;
    absent names are omitted, not filled with nulls.
    """
    chosen = []
    for name in wanted:
        actual = find_column(df.columns, name)
        if actual is not None:
            chosen.append(F.col(f"`{actual}`").alias(name))
    return df.select(*chosen)


def resolve_column(columns: Iterable[str], candidates: Sequence[str] = PICKUP_CANDIDATES) -> str | None:
    """First candidate present in ``columns`` (ignoring case), as it is spelled there."""
    columns = list(columns)
    for name in candidates:
        actual = find_column(columns, name)
        if actual is not None:
            return actual
    return None


def resolve_pickup(df: DataFrame, candidates: Sequence[str] = PICKUP_CANDIDATES) -> str:
    """Name of the pickup column of ``df``; an error names the candidates if none exists."""
    actual = resolve_column(df.columns, candidates)
    if actual is None:
        raise ValueError(f"no pickup column among {list(candidates)}; columns are {df.columns}")
    return actual


def with_folder_year(df: DataFrame, path: str = "source_path", name: str = "year") -> DataFrame:
    """Add the integer year folder of each row's source file."""
    return df.withColumn(name, paths.folder_year(path))


def with_source_year(df: DataFrame, year: int, name: str = "year") -> DataFrame:
    """Add a constant folder year, for a table read from one year folder."""
    return df.withColumn(name, F.lit(int(year)))


def wall_clock(df: DataFrame, column: str):
    """``column`` of ``df`` as a wall-clock timestamp, whatever its stored type."""
    return times.as_wall_clock(F.col(f"`{column}`"), df.schema[column].dataType.simpleString())


def with_canonical_times(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                         dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` as wall-clock timestamps, keeping the originals."""
    return df.withColumns({"pickup_ts": wall_clock(df, pickup), "dropoff_ts": wall_clock(df, dropoff)})


def with_time_features(df: DataFrame, pickup: str = "pickup_ts", dropoff: str = "dropoff_ts") -> DataFrame:
    """Add calendar date, hour, weekday and duration in minutes."""
    return df.withColumns({
        "pickup_date": times.pickup_date(pickup),
        "pickup_hour": times.pickup_hour(pickup),
        "pickup_dow": times.pickup_dow(pickup),
        "trip_duration_min": times.duration_minutes(pickup, dropoff),
    })


FEATURE_COLUMNS = ("year", "pickup_ts", "dropoff_ts", "pickup_date", "pickup_hour", "pickup_dow",
                   "trip_duration_min", "PULocationID", "DOLocationID", "passenger_count",
                   "trip_distance", "total_amount")


def trip_features(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                  dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """The feature table: folder year, canonical times and derived time features."""
    out = with_time_features(with_canonical_times(with_folder_year(df), pickup, dropoff))
    return out.select(*FEATURE_COLUMNS)


def rebalance(df: DataFrame, partitions: int | None = 40, *keys: str) -> DataFrame:
    """Redistribute rows into ``partitions`` partitions; rows are unchanged.

    With keys the rows are hash-partitioned on them, ready for a join or an
    aggregation on those keys; without keys they are spread round-robin.
    ``None`` leaves the partitioning alone.
    """
    if partitions is None:
        return df
    return df.repartition(partitions, *keys) if keys else df.repartition(partitions)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` rows, in no defined order."""
    return df.limit(n)
