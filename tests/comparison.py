"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("yellow_trips", "green_trips", "legacy_trips", "lake_files", "taxi_zones")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 10) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v, digits) for v in row) for row in rel.fetchall())


def diff(spark_df, con, sql: str, digits: int = 10) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    columns, expected = duck_rows(con, sql, digits)
    if list(columns) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    got = spark_rows(spark_df, digits)
    if got == expected:
        return None
    extra = list((got - expected).items())[:3]
    missing = list((expected - got).items())[:3]
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
            f"only in spark {extra}; only in sql {missing}")
