"""Schema-drift audit on a small lake listing built here (the drift is invented)."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.columns import LAKE_FILES_SCHEMA
from ridelake.operators import schema_audit as sa

BASE = [("trip_id", "bigint"), ("trip_distance", "double")]


def cols(*pairs):
    return [(n, t, True) for n, t in BASE + list(pairs)]


# Invented objects: six data files across eras plus objects that must be ignored.
OBJECTS = [
    ("lake/yellow/2010/yellow_tripdata_2010-01.parquet", 10,
     cols(("pickup_datetime", "string"), ("passenger_count", "int"))),
    ("lake/yellow/2011/yellow_tripdata_2011-01.parquet", 10,
     cols(("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "bigint"), ("passenger_count", "bigint"),
          ("legacy_code", "string"))),
    ("lake/yellow/2014/yellow_tripdata_2014-01.parquet", 10,
     cols(("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "bigint"), ("passenger_count", "bigint"),
          ("airport_fee", "int"))),
    ("lake/yellow/2015/yellow_tripdata_2015-01.parquet", 10,
     cols(("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "bigint"), ("passenger_count", "double"),
          ("airport_fee", "double"))),
    ("lake/yellow/2024/yellow_tripdata_2024-01.parquet", 10,
     cols(("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("passenger_count", "bigint"),
          ("Airport_fee", "double"))),
    ("lake/yellow/2024/yellow_tripdata_2024-02.parquet", 10,
     cols(("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "int"), ("passenger_count", "double"),
          ("Airport_fee", "double"))),
    ("lake/yellow/2024/_SUCCESS", 0, None),
    ("lake/yellow/2024/.yellow_tripdata_2024-01.parquet.crc", 12, None),
    ("lake/yellow/2024/yellow_tripdata_2024-03.parquet.part", 0, []),
    ("lake/yellow/2024/yellow_tripdata_2024-13.parquet", 0, []),
    ("lake/yellow/2024/backup/yellow_tripdata_2024-01.parquet", 10, cols(("extra_col", "string"))),
    ("lake/yellow/2016/notes.txt", 5, None),
]


@pytest.fixture(scope="module")
def listing(spark):
    rows = [(p, s, dt.datetime(2024, 7, 1), c) for p, s, c in OBJECTS]
    return spark.createDataFrame(rows, LAKE_FILES_SCHEMA)


@pytest.fixture(scope="module")
def catalog(listing):
    return sa.schema_catalog(sa.year_samples(listing, "yellow"))


def test_inventory_skips_non_data_objects(listing):
    got = {(r.year, r.file_count, r.example_file) for r in sa.file_inventory(listing).collect()}
    assert got == {(2010, 1, "yellow_tripdata_2010-01.parquet"), (2011, 1, "yellow_tripdata_2011-01.parquet"),
                   (2014, 1, "yellow_tripdata_2014-01.parquet"), (2015, 1, "yellow_tripdata_2015-01.parquet"),
                   (2024, 2, "yellow_tripdata_2024-01.parquet")}


def test_type_diff_between_two_years(catalog):
    got = {(r.column_name, r.type_a, r.type_b) for r in sa.schema_type_diff(catalog, 2010, 2024).collect()}
    assert got == {("passenger_count", "int", "bigint")}


def test_era_summary(catalog):
    got = {(r.era, r.years_loaded, r.column_count) for r in sa.era_summary(catalog).collect()}
    assert got == {("2011-2014", 2, 7), ("2015-2024", 2, 7)}


def test_columns_only_in_and_common(catalog):
    only = {(r.era, r.column_name) for r in sa.columns_only_in(catalog).collect()}
    assert only == {("2011-2014", "legacy_code"), ("2015-2024", "Airport_fee")}
    assert len(sa.common_columns(catalog).collect()) == 6


def test_conflicts_per_era(catalog):
    got = {(r.era, r.column_name): tuple(r.data_types) for r in sa.find_type_conflicts(catalog).collect()}
    assert got == {("2015-2024", "PULocationID"): ("bigint", "int"),
                   ("2015-2024", "passenger_count"): ("bigint", "double")}
    one_era = (("2011-2024", 2011, 2024),)
    got = {r.column_name: tuple(r.data_types) for r in sa.find_type_conflicts(catalog, one_era).collect()}
    assert got == {"PULocationID": ("bigint", "int"), "passenger_count": ("bigint", "double"),
                   "airport_fee": ("double", "int")}


def test_all_files_sample_finds_drift_within_a_year(listing):
    everything = sa.schema_catalog(sa.year_samples(listing, "yellow", sample="all"))
    got = {(r.era, r.column_name): tuple(r.data_types)
           for r in sa.find_type_conflicts(everything, (("2024", 2024, 2024),)).collect()}
    assert got == {("2024", "passenger_count"): ("bigint", "double")}
    drift = {(r.year, r.column_name, r.file_count) for r in sa.within_year_type_drift(listing).collect()}
    assert drift == {(2024, "passenger_count", 2)}


def test_presence_marks_missing_years_null(listing, catalog):
    samples = sa.year_samples(listing, "yellow")
    got = {r.column_name: (r.y2011, r.y2012, r.y2024)
           for r in sa.column_presence(catalog, samples, [2011, 2012, 2024]).collect()}
    assert got["legacy_code"] == (True, None, False)
    assert got["Airport_fee"] == (False, None, True)
    assert "pickup_datetime" not in got


def test_type_history_is_sorted_by_year(catalog):
    got = {(r.era, r.column_name): [(h.year, h.data_type) for h in r.history]
           for r in sa.type_history(catalog).collect()}
    assert got[("2015-2024", "passenger_count")] == [(2015, "double"), (2024, "bigint")]


def test_case_variants_and_pickup_resolution(listing):
    variants = {r.lower_name: (tuple(r.spellings), r.file_count) for r in sa.case_variant_columns(listing).collect()}
    assert variants == {"airport_fee": (("Airport_fee", "airport_fee"), 4)}
    picks = {r.path.rsplit("/", 1)[1]: (r.pickup_column, r.pickup_type)
             for r in sa.resolve_pickup_column(listing).collect()}
    assert picks["yellow_tripdata_2010-01.parquet"] == ("pickup_datetime", "string")
    assert picks["yellow_tripdata_2024-02.parquet"] == ("tpep_pickup_datetime", "timestamp_ntz")


def test_missing_months(listing):
    got = {(r.dataset, r.year, r.month) for r in
           sa.missing_months(listing, [("yellow", "2024-01", "2024-04")]).collect()}
    assert got == {("yellow", 2024, 3), ("yellow", 2024, 4)}


def test_report_head_cuts_in_name_order(catalog):
    names = [r.column_name for r in sa.report_head(sa.all_columns(catalog), 3).collect()]
    assert names == sorted(r.column_name for r in sa.all_columns(catalog).collect())[:3]
    assert sa.report_head(sa.all_columns(catalog)).count() == sa.all_columns(catalog).count()
