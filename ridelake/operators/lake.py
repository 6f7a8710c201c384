"""Reading trip tables of differing schemas as one canonical trip table.

Each source keeps its own declared schema.  Per schema the pickup and
drop-off columns are resolved by name, text times are parsed, and every
measure is cast to its canonical type; only then are the sources combined
with ``unionByName``.  The plan grows with the number of distinct schemas,
never with the number of files, and no row changes partition on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.columns import DROPOFF_CANDIDATES, PICKUP_CANDIDATES
from ridelake.functions import paths
from ridelake.operators.features import find_column, resolve_column, wall_clock

# Canonical types of the unified trip table's copied columns.
CANONICAL_TYPES = (
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
)

LAKE_COLUMNS = ("dataset", "year", "source_path", "pickup_ts", "dropoff_ts") + tuple(n for n, _ in CANONICAL_TYPES)


def canonical_trips(df: DataFrame, dataset: str, columns: Sequence[str] = LAKE_COLUMNS) -> DataFrame:
    """``df`` in the canonical trip layout, tagged with ``dataset`` and its folder year.

    A canonical column the source lacks is null of the canonical type.
    """
    pickup = resolve_column(df.columns, PICKUP_CANDIDATES)
    dropoff = resolve_column(df.columns, DROPOFF_CANDIDATES)
    exprs = {
        "dataset": F.lit(dataset),
        "year": paths.folder_year("source_path"),
        "source_path": F.col("source_path"),
        "pickup_ts": wall_clock(df, pickup) if pickup else F.lit(None).cast("timestamp_ntz"),
        "dropoff_ts": wall_clock(df, dropoff) if dropoff else F.lit(None).cast("timestamp_ntz"),
    }
    for name, dtype in CANONICAL_TYPES:
        actual = find_column(df.columns, name)
        exprs[name] = (F.col(f"`{actual}`").cast(dtype) if actual else F.lit(None).cast(dtype))
    return df.select(*[exprs[c].alias(c) for c in columns])


def union_canonical(parts: Sequence[DataFrame]) -> DataFrame:
    """Combine canonical parts by column name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def in_year_folders(df: DataFrame, dataset: str, first: int, last: int,
                    path: str = "source_path") -> DataFrame:
    """Rows read from year folders ``first..last`` of ``dataset``.

    The string range on the path reaches the Parquet scan as a pushed filter
    (row groups outside it are skipped); the exact folder-year test keeps the
    result right for any path.
    """
    lo, hi = paths.year_folder_bounds(dataset, first, last)
    exact = paths.in_year_folder_range(path, dataset, first, last)
    return df.filter((F.col(path) >= F.lit(lo)) & (F.col(path) < F.lit(hi)) & exact)


def in_file(df: DataFrame, file_path: str, path: str = "source_path") -> DataFrame:
    """Rows read from exactly one lake file."""
    return df.filter(F.col(path) == F.lit(file_path))


def monthly_file_path(dataset: str, year: int, month: int, lake_root: str = paths.DEFAULT_LAKE_ROOT) -> str:
    """Lake path of a dataset's monthly file."""
    return f"{lake_root}/{dataset}/{year:04d}/{dataset}_tripdata_{year:04d}-{month:02d}.parquet"
