"""Trips of all schema eras in the 19 canonical columns, and what can be said over their whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.columns import CANONICAL_TRIP_COLUMNS, DROPOFF_CANDIDATES, PICKUP_CANDIDATES
from ridelake.functions import paths
from ridelake.operators.features import resolve_column, wall_clock
from ridelake.operators.positions import exact_medians, nearest_zone, usable_position

# Names that older files use for a canonical column.
OLDER_NAMES = {"VendorID": "vendor_id", "RatecodeID": "rate_code", "extra": "surcharge"}
# Columns that hold text in one of the eras, and numbers without fractions in both; all others are doubles.
TEXT_COLUMNS = ("VendorID", "payment_type", "store_and_fwd_flag")
WHOLE_COLUMNS = ("PULocationID", "DOLocationID", "RatecodeID")

AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "Airport_fee", "total_amount")
MEASURES = ("passenger_count", "trip_distance", *AMOUNTS)


def canonical_history(df: DataFrame) -> DataFrame:
    """``year``, the 19 canonical columns and ``source_path``, whatever era's names and types ``df`` has.

    A column that ``df`` lacks, or that holds no value at all, is null.  Numbers in text
    columns become plain digits.
    """
    def column(name):
        times = {CANONICAL_TRIP_COLUMNS[0]: PICKUP_CANDIDATES, CANONICAL_TRIP_COLUMNS[1]: DROPOFF_CANDIDATES}
        actual = resolve_column(df.columns, times.get(name, (name, OLDER_NAMES.get(name, name))))
        if name in times:
            return wall_clock(df, actual) if actual else F.lit(None).cast("timestamp_ntz")
        value = F.col(f"`{actual}`") if actual else F.lit(None)
        if name not in TEXT_COLUMNS:
            return value.cast("bigint" if name in WHOLE_COLUMNS else "double")
        is_number = actual and df.schema[actual].dataType.simpleString() in ("double", "float")
        return (value.cast("bigint") if is_number else value).cast("string")

    return df.select(paths.folder_year("source_path").alias("year"),
                     *[column(name).alias(name) for name in CANONICAL_TRIP_COLUMNS], "source_path")


def yearly_revenue(history: DataFrame) -> DataFrame:
    """What riders paid per folder year: trips and the sum of each amount, refunds included.

    Nulls and NaN are skipped, and a sum without any value is null.
    """
    def present(name):
        return F.when(~F.isnan(name), F.col(name))

    return history.groupBy("year").agg(F.count(F.lit(1)).alias("trip_count"), *[F.sum(present(a)).alias(a) for a in AMOUNTS])


def backfill_zones(trips: DataFrame, longitude: str = "pickup_longitude", latitude: str = "pickup_latitude",
                   zone: str = "PULocationID", nowhere: tuple[int, ...] = (264, 265)) -> DataFrame:
    """``trips`` with a zone wherever their position tells one, and ``zone_origin``: given, nearest or none.

    A zone's centre is the median of the positions recorded with it.  A trip without a
    zone gets the one whose centre is nearest.  ``nowhere`` lists zones that name no place.
    """
    usable = usable_position(longitude, latitude)
    known = trips.where(usable & F.col(zone).isNotNull() & ~F.col(zone).isin(*nowhere)).select(zone, longitude, latitude)
    centres = exact_medians(known, zone, [longitude, latitude])
    missing = F.col(zone).isNull() & usable
    found = nearest_zone(trips.where(missing), centres, longitude, latitude, zone)
    rest = trips.where(~missing)
    return (found.withColumn("zone_origin", F.when(F.col(zone).isNull(), "none").otherwise("nearest"))
            .unionByName(rest.withColumn("zone_origin", F.when(F.col(zone).isNull(), "none").otherwise("given"))))


def file_value_summaries(history: DataFrame, k: int = 800) -> DataFrame:
    """``source_path, year, measure, rows, value_count, sketch``: each measure's values per file.

    The quantile sketches have a bounded size and can be merged, so no later report has
    to read the file again.  Nulls and NaN are rows without a value.
    """
    def summary(measure):
        value = F.when(~F.isnan(measure), F.col(measure))
        return F.struct(F.lit(measure).alias("measure"), F.count(F.lit(1)).alias("rows"), F.count(value).alias("value_count"),
                        F.kll_sketch_agg_double(value, F.lit(k)).alias("sketch"))

    summaries = history.groupBy("source_path", "year").agg(F.array(*[summary(m) for m in MEASURES]).alias("summaries"))
    return summaries.select("source_path", "year", F.inline("summaries"))


def yearly_value_summaries(files: DataFrame) -> DataFrame:
    """The summaries of all files of a year merged into one for each measure."""
    return (files.groupBy("measure", "year")
            .agg(F.sum("rows").alias("rows"), F.sum("value_count").alias("value_count"),
                 F.kll_merge_agg_double(F.when(F.col("value_count") > 0, F.col("sketch"))).alias("sketch")))


def value_drift(years: DataFrame, steps: int = 200) -> DataFrame:
    """How far each measure's values moved from one year to the next.

    ``drift`` is the greatest difference, over all numbers, between the shares of both
    years' values that are at most that number.  It is read at ``steps`` quantiles of each
    year, which misses a share of ``1 / steps`` at most.
    """
    before = Window.partitionBy("measure").orderBy("year")
    pairs = years.select("*", F.lag("year").over(before).alias("previous_year"), F.lag("value_count").over(before).alias("previous_count"),
                         F.lag("sketch").over(before).alias("previous"))
    ranks = F.array(*[F.lit(n / steps) for n in range(1, steps + 1)])
    both = (F.col("value_count") > 0) & (F.col("previous_count") > 0)
    pairs = pairs.select("*", *[F.when(both, F.kll_sketch_get_quantile_double(sketch, ranks)).alias(name)
                                for sketch, name in (("sketch", "own"), ("previous", "earlier"))])

    def at_most(quantiles, value):
        """How many of a year's quantiles are at most a value: its share, in steps."""
        return F.size(F.filter(quantiles, lambda q: q <= value))

    apart = F.transform(F.array_distinct(F.concat("own", "earlier")), lambda v: F.abs(at_most("own", v) - at_most("earlier", v)) / steps)
    return pairs.select("measure", "year", "previous_year", "value_count", (1 - F.col("value_count") / F.col("rows")).alias("missing_share"),
                        F.array_max(apart).alias("drift"))
