"""Lake listing and schema-drift audit.

The lake listing has one row per stored object with the schema in its file
footer.  Every report here is a DataFrame over that listing, so a lake of
any number of files is audited by executors rather than by a loop on the
driver.  Column names compare exactly (case-sensitive), so that renames
such as ``airport_fee`` -> ``Airport_fee`` show up as drift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.columns import DEFAULT_ERAS, PICKUP_CANDIDATES
from ridelake.functions.paths import DEFAULT_LAKE_ROOT, data_file_pattern


def data_files(listing: DataFrame, dataset: str | None = None, require_columns: bool = False,
               lake_root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Non-empty ``.parquet`` objects directly inside a four-digit year folder.

    Adds ``dataset``, ``year`` and ``file_name``.  Markers, checksums,
    partial downloads, notes, files in subfolders and empty objects drop out.
    """
    pattern = data_file_pattern(lake_root)
    out = (listing.filter(F.col("path").rlike(pattern) & (F.col("size_bytes") > 0))
           .withColumns({
               "dataset": F.regexp_extract("path", pattern, 1),
               "year": F.regexp_extract("path", pattern, 2).cast("int"),
               "file_name": F.regexp_extract("path", pattern, 3),
           }))
    if dataset is not None:
        out = out.filter(F.col("dataset") == F.lit(dataset))
    if require_columns:
        out = out.filter(F.col("columns").isNotNull())
    return out


def list_year_files(listing: DataFrame, dataset: str = "yellow") -> DataFrame:
    """(year, file_name, path) of each data file of ``dataset``."""
    return data_files(listing, dataset).select("year", "file_name", "path")


def first_file_per_year(files: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Per group, the data file with the smallest name in byte order."""
    first = F.min(F.struct("file_name", "path")).alias("first")
    return files.groupBy(*by).agg(first).select(*by, "first.file_name", "first.path")


def file_inventory(listing: DataFrame) -> DataFrame:
    """Data files per dataset and year folder, with the smallest file name as example."""
    return (data_files(listing).groupBy("dataset", "year")
            .agg(F.count(F.lit(1)).alias("file_count"), F.min("file_name").alias("example_file")))


def year_samples(listing: DataFrame, dataset: str = "yellow", sample: str = "first") -> DataFrame:
    """Files whose footers stand for their year: the first by name, or ``"all"``.

    Keeps ``year``, ``file_name``, ``path`` and ``columns``.
    """
    files = data_files(listing, dataset, require_columns=True)
    if sample == "all":
        return files.select("year", "file_name", "path", "columns")
    if sample != "first":
        raise ValueError(f"sample must be 'first' or 'all', not {sample!r}")
    first = F.min(F.struct("file_name", "path", "columns")).alias("s")
    return files.groupBy("year").agg(first).select("year", "s.file_name", "s.path", "s.columns")


def schema_catalog(samples: DataFrame) -> DataFrame:
    """One row per footer column of each sampled file, with its 1-based ordinal."""
    exploded = samples.select("year", "file_name", "path", F.posexplode("columns").alias("pos", "c"))
    return exploded.select("year", "file_name", "path", (F.col("pos") + 1).cast("int").alias("ordinal"),
                           F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Declared columns of ``df``: ordinal, exact name, short type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean")


def with_era(df: DataFrame, eras=DEFAULT_ERAS, year: str = "year") -> DataFrame:
    """Add the era label of each row's year; rows outside every era are dropped."""
    label = F.lit(None).cast("string")
    for name, lo, hi in reversed(list(eras)):
        label = F.when(F.col(year).between(lo, hi), F.lit(name)).otherwise(label)
    return df.withColumn("era", label).filter(F.col("era").isNotNull())


def column_presence(catalog: DataFrame, samples: DataFrame, years: Sequence[int]) -> DataFrame:
    """Column x year presence: true if the year's sample has it, false if not, null without a sample."""
    years = list(years)
    present = (catalog.filter(F.col("year").isin(years))
               .groupBy("column_name").pivot("year", years).agg(F.max(F.lit(True))))
    # One extra row says which years have a sample; a window over the
    # (column count + 1) rows spreads it to every column row.
    has_sample = (samples.filter(F.col("year").isin(years))
                  .agg(*[F.max(F.col("year") == F.lit(y)).alias(str(y)) for y in years])
                  .select(F.lit(None).cast("string").alias("column_name"),
                          *[F.col(str(y)).alias(f"s{y}") for y in years]))
    wide = (present.select("column_name", *[F.col(str(y)).alias(f"p{y}") for y in years],
                           *[F.lit(None).cast("boolean").alias(f"s{y}") for y in years])
            .unionByName(has_sample, allowMissingColumns=True))
    whole = Window.partitionBy()
    cells = []
    for y in years:
        sampled = F.coalesce(F.max(f"s{y}").over(whole), F.lit(False))
        cells.append(F.when(sampled, F.coalesce(F.col(f"p{y}"), F.lit(False))).alias(f"y{y}"))
    return wide.select("column_name", *cells).filter(F.col("column_name").isNotNull())


def era_summary(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Years with a sample and distinct column names per era."""
    return (with_era(catalog, eras).groupBy("era")
            .agg(F.countDistinct("year").alias("years_loaded"),
                 F.countDistinct("column_name").alias("column_count")))


def type_summary(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Per era and column: years present, sorted distinct types and whether they conflict."""
    grouped = (with_era(catalog, eras).groupBy("era", "column_name")
               .agg(F.sort_array(F.collect_set("year")).alias("years_present"),
                    F.sort_array(F.collect_set("data_type")).alias("data_types")))
    return grouped.withColumn("has_conflict", F.size("data_types") > 1)


def find_type_conflicts(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Columns with more than one type among an era's samples, with the sorted types."""
    return (type_summary(catalog, eras).filter(F.col("has_conflict"))
            .select("era", "column_name", "data_types"))


def type_history(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Per era and column, the (year, data_type) list sorted by year."""
    entry = F.struct(F.col("year").cast("int").alias("year"), F.col("data_type").alias("data_type"))
    return (with_era(catalog, eras).groupBy("era", "column_name")
            .agg(F.sort_array(F.collect_list(entry)).alias("history")))


def schema_type_diff(catalog: DataFrame, a: int, b: int) -> DataFrame:
    """Columns both years' samples share by exact name but type differently."""
    left = catalog.filter(F.col("year") == a).select("column_name", F.col("data_type").alias("type_a"))
    right = catalog.filter(F.col("year") == b).select("column_name", F.col("data_type").alias("type_b"))
    return left.join(right, "column_name").filter(F.col("type_a") != F.col("type_b"))


def all_columns(catalog: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Distinct column names over the samples of ``years`` (all years when None)."""
    rows = catalog if years is None else catalog.filter(F.col("year").isin(list(years)))
    return rows.select("column_name").distinct()


def _era_names(catalog: DataFrame, era: str, eras) -> DataFrame:
    return with_era(catalog, eras).filter(F.col("era") == era).select("column_name").distinct()


def columns_only_in(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """(era, column_name) for names seen in one of two eras and never in the other."""
    (first, _, _), (second, _, _) = list(eras)[:2]
    a, b = _era_names(catalog, first, eras), _era_names(catalog, second, eras)
    return (a.join(b, "column_name", "left_anti").select(F.lit(first).alias("era"), "column_name")
            .unionByName(b.join(a, "column_name", "left_anti")
                         .select(F.lit(second).alias("era"), "column_name")))


def common_columns(catalog: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Names seen in at least one sample of each of two eras."""
    (first, _, _), (second, _, _) = list(eras)[:2]
    return _era_names(catalog, first, eras).intersect(_era_names(catalog, second, eras))


def report_head(report: DataFrame, n: int | None = None, key: str = "column_name") -> DataFrame:
    """The first ``n`` entries of a report in ``key`` order; the whole report when ``n`` is None."""
    ordered = report.orderBy(key)
    return ordered if n is None else ordered.limit(n)


def footer_columns(files: DataFrame) -> DataFrame:
    """One row per footer column of every listed data file."""
    return files.select("dataset", "year", "path", F.explode("columns").alias("c")).select(
        "dataset", "year", "path", F.col("c.name").alias("column_name"), F.col("c.type").alias("data_type"))


def within_year_type_drift(listing: DataFrame, lake_root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Columns with more than one type among one year's data files, reading every footer."""
    cols = footer_columns(data_files(listing, require_columns=True, lake_root=lake_root))
    grouped = (cols.groupBy("dataset", "year", "column_name")
               .agg(F.sort_array(F.collect_set("data_type")).alias("data_types"),
                    F.countDistinct("path").alias("file_count")))
    return grouped.filter(F.size("data_types") > 1)


def case_variant_columns(listing: DataFrame, lake_root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Column names spelled in more than one letter case across the lake's data files."""
    cols = footer_columns(data_files(listing, require_columns=True, lake_root=lake_root))
    grouped = (cols.groupBy(F.lower("column_name").alias("lower_name"))
               .agg(F.sort_array(F.collect_set("column_name")).alias("spellings"),
                    F.countDistinct("path").alias("file_count")))
    return grouped.filter(F.size("spellings") > 1)


def resolve_pickup_column(listing: DataFrame, candidates: Sequence[str] = PICKUP_CANDIDATES,
                          lake_root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Per data file, the first candidate pickup column its footer has (ignoring case) and its type."""
    files = data_files(listing, require_columns=True, lake_root=lake_root)
    name = F.lit(None).cast("string")
    dtype = F.lit(None).cast("string")
    def named(wanted: str):
        return lambda c: F.lower(c["name"]) == F.lit(wanted.lower())

    for cand in reversed(list(candidates)):
        match = F.filter("columns", named(cand))
        found = F.size(match) > 0
        name = F.when(found, F.lit(cand)).otherwise(name)
        dtype = F.when(found, F.element_at(match, 1)["type"]).otherwise(dtype)
    return files.select("path", name.alias("pickup_column"), dtype.alias("pickup_type"))


def missing_months(listing: DataFrame, spans: Sequence[tuple[str, str, str]],
                   lake_root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Expected months of each dataset span without a non-empty monthly file.

    ``spans`` lists (dataset, first month 'YYYY-MM', last month 'YYYY-MM').
    The expected months are generated per span with ``sequence``; the months
    present come from exact monthly file names.
    """
    spark = listing.sparkSession
    expected = (spark.createDataFrame(list(spans), "dataset string, first string, last string")
                .select("dataset", F.explode(F.sequence(F.to_date(F.concat("first", F.lit("-01"))),
                                                        F.to_date(F.concat("last", F.lit("-01"))),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("m"))
                .select("dataset", F.year("m").alias("year"), F.month("m").alias("month")))
    name = r"^" + lake_root + r"/([^/]+)/(\d{4})/([^/]+)_tripdata_(\d{4})-(\d{2})\.parquet$"
    present = (listing.filter(F.col("path").rlike(name) & (F.col("size_bytes") > 0))
               .select(F.regexp_extract("path", name, 1).alias("dataset"),
                       F.regexp_extract("path", name, 2).alias("folder"),
                       F.regexp_extract("path", name, 3).alias("prefix"),
                       F.regexp_extract("path", name, 4).alias("y"),
                       F.regexp_extract("path", name, 5).alias("mm"))
               .filter((F.col("prefix") == F.col("dataset")) & (F.col("folder") == F.col("y")))
               .select("dataset", F.col("y").cast("int").alias("year"), F.col("mm").cast("int").alias("month"))
               .distinct())
    return expected.join(present, ["dataset", "year", "month"], "left_anti")
