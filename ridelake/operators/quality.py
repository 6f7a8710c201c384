"""Data-quality reports: repeats, nulls, late rows, unreadable times and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridelake.functions import paths, times


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, all columns compared.

    Nulls equal nulls and NaN equals NaN.  Spark hashes the whole row, so a
    row repeated many times is collapsed by partial aggregation in each task
    before the shuffle.
    """
    return df.dropDuplicates()


def duplicate_row_report(df: DataFrame, by: str = "source_path") -> DataFrame:
    """Per ``by`` value: rows, distinct rows and the repeats between them."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct.groupBy(by)
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, nulls, NaN (floating columns only) and the null percentage.

    All counts come from a single aggregation; the one wide row is then
    unpivoted to a row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
        if isinstance(field.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"__nan{i}"))
            nan = f"__nan{i}"
        else:
            nan = "CAST(NULL AS BIGINT)"
        name = field.name.replace("\\", "\\\\").replace("'", "\\'")
        entries.append(f"'{name}', __null{i}, {nan}")
    wide = df.agg(*aggs)
    stack = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, null_count, nan_count)"
    return (wide.selectExpr("__total AS total_rows", stack)
            .select("column_name", "total_rows", "null_count", "nan_count",
                    F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("total_rows")).alias("null_pct")))


def late_rows_by_file(df: DataFrame, pickup: str = "tpep_pickup_datetime", path: str = "source_path") -> DataFrame:
    """Per source file: rows, and rows picked up before or after the month the file is named for.

    A pickup lies before the named month exactly when its (year, month) is
    smaller, so rows are first counted per (file, pickup year, pickup
    month) with partial aggregation; the file name is parsed once per such
    group, never per row.
    """
    p = F.col(pickup)
    monthly = (df.groupBy(path, F.year(p).alias("py"), F.month(p).alias("pm"))
               .agg(F.count(F.lit(1)).alias("n")))
    pickup_month = F.col("py") * 12 + F.col("pm")
    named = paths.named_year(path) * 12 + paths.named_month(path)
    return (monthly.groupBy(path)
            .agg(F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(pickup_month < named, F.col("n"))), F.lit(0)).alias("before_month"),
                 F.coalesce(F.sum(F.when(pickup_month > named, F.col("n"))), F.lit(0)).alias("after_month")))


def file_row_summary(trips: DataFrame, pickup: str = "pickup_ts", path: str = "source_path") -> DataFrame:
    """Per source file: rows, earliest and latest pickup, and rows without a pickup."""
    p = F.col(pickup)
    return (trips.groupBy("dataset", path)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(p).alias("min_pickup"), F.max(p).alias("max_pickup"),
                 F.count_if(p.isNull()).alias("null_pickups")))


def yearly_row_counts(trips: DataFrame, path: str = "source_path") -> DataFrame:
    """Rows per dataset and year folder.

    Rows are counted per source file first; the year folder is then read
    from each file's path once, not from every row.
    """
    per_file = trips.groupBy("dataset", path).agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("dataset", paths.folder_year(path).alias("year"))
            .agg(F.sum("n").alias("trip_count")))


def unparseable_times(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Rows whose time text is present but does not read as a time."""
    text = F.col(column)
    return df.filter(text.isNotNull() & times.parse_time_text(text).isNull())


def unparseable_time_report(rejected: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Distinct raw texts among rejected rows, with their row counts."""
    return rejected.groupBy(F.col(column).alias("raw_text")).agg(F.count(F.lit(1)).alias("rows"))


def normalise_label(c) -> F.Column:
    """Surrounding white space removed and letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def label_counts(df: DataFrame, column: str = "payment_type") -> DataFrame:
    """Trips per normalised label with the raw spellings that map to it.

    Rows are first counted per raw spelling, so the spelling lists are built
    from one row per distinct spelling, never from trip rows.
    """
    raw = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return (raw.groupBy(normalise_label("raw").alias("label"))
            .agg(F.sum("n").alias("trip_count"), F.sort_array(F.collect_set("raw")).alias("variants")))
