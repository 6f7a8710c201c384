"""Reading a lake of Parquet files with drifting schemas, written here with invented drift."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.columns import CANONICAL_TRIP_COLUMNS
from ridelake.operators import schema_audit as sa
from ridelake.operators.history import canonical_history
from ridelake.plans import history
from ridelake.sources import lake as lake_source

# Six invented monthly files: (folder year, month, pickup column and type, zone type, passenger type, extra).
SLICES = [
    (2010, 1, ("pickup_datetime", pa.string()), None, pa.int32(), None),
    (2011, 1, ("tpep_pickup_datetime", pa.timestamp("us")), pa.int64(), pa.int64(), ("legacy_code", pa.string())),
    (2014, 1, ("tpep_pickup_datetime", pa.timestamp("us")), pa.int64(), pa.int64(), ("airport_fee", pa.int32())),
    (2015, 1, ("tpep_pickup_datetime", pa.timestamp("us")), pa.int64(), pa.float64(), ("airport_fee", pa.float64())),
    (2024, 1, ("tpep_pickup_datetime", pa.timestamp("us")), pa.int32(), pa.int64(), ("Airport_fee", pa.float64())),
    (2024, 2, ("tpep_pickup_datetime", pa.timestamp("us")), pa.int32(), pa.float64(), ("Airport_fee", pa.float64())),
]
ROWS_PER_FILE = 5


def write_slice(folder, index, year, month, pickup, zone_type, pax_type, extra, name=None):
    n = ROWS_PER_FILE
    base = dt.datetime(2024, 1, 3, 8, 0)
    times = [base + dt.timedelta(minutes=index * 10 + i) for i in range(n)]
    data = {"trip_id": pa.array([index * 100 + i for i in range(n)], pa.int64()),
            "trip_distance": pa.array([1.5 + i for i in range(n)], pa.float64())}
    name_, ptype = pickup
    data[name_] = (pa.array([t.strftime("%Y-%m-%d %H:%M:%S") for t in times], ptype) if ptype == pa.string()
                   else pa.array(times, ptype))
    if zone_type is not None:
        data["PULocationID"] = pa.array([100 + i for i in range(n)], zone_type)
    data["passenger_count"] = pa.array([i % 3 for i in range(n)], pax_type)
    if extra is not None:
        data[extra[0]] = pa.nulls(n, extra[1])
    path = os.path.join(folder, "lake", "yellow", f"{year:04d}",
                        name or f"yellow_tripdata_{year:04d}-{month:02d}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(data), path)
    return times


@pytest.fixture(scope="module")
def lake_root(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lake-src"))
    for i, (year, month, pickup, zone, pax, extra) in enumerate(SLICES):
        write_slice(folder, i, year, month, pickup, zone, pax, extra)
    # A repeated download whose name has a space, a nested copy, a note and a commit marker.
    write_slice(folder, 9, 2015, 1, SLICES[3][2], SLICES[3][3], SLICES[3][4], SLICES[3][5],
                name="yellow_tripdata_2015-01 (1).parquet")
    write_slice(folder, 8, 2024, 1, SLICES[4][2], SLICES[4][3], SLICES[4][4], SLICES[4][5],
                name=os.path.join("backup", "yellow_tripdata_2024-01.parquet"))
    with open(os.path.join(folder, "lake", "yellow", "2015", "notes.txt"), "w") as note:
        note.write("invented note for the test\n")
    open(os.path.join(folder, "lake", "yellow", "2024", "_SUCCESS"), "w").close()
    return os.path.join(folder, "lake")


@pytest.fixture(scope="module")
def listing(spark, lake_root):
    return lake_source.lake_listing(spark, lake_root).cache()


def test_listing_reads_footers_and_skips_hidden_objects(listing):
    rows = {r.path: r for r in listing.collect()}
    assert "lake/yellow/2024/_SUCCESS" not in rows
    assert rows["lake/yellow/2015/notes.txt"].columns is None
    footer = {c.name: c.type for c in rows["lake/yellow/2010/yellow_tripdata_2010-01.parquet"].columns}
    assert footer == {"trip_id": "bigint", "trip_distance": "double", "pickup_datetime": "string",
                      "passenger_count": "int"}
    modern = {c.name: c.type for c in rows["lake/yellow/2024/yellow_tripdata_2024-01.parquet"].columns}
    assert modern["tpep_pickup_datetime"] == "timestamp_ntz" and modern["PULocationID"] == "int"


def test_audit_runs_on_the_live_listing(listing):
    catalog = sa.schema_catalog(sa.year_samples(listing, "yellow"))
    conflicts = {(r.era, r.column_name): tuple(r.data_types) for r in sa.find_type_conflicts(catalog).collect()}
    assert conflicts == {("2015-2024", "PULocationID"): ("bigint", "int"),
                         ("2015-2024", "passenger_count"): ("bigint", "double")}
    inventory = {(r.year, r.file_count) for r in sa.file_inventory(listing).collect()}
    assert inventory == {(2010, 1), (2011, 1), (2014, 1), (2015, 2), (2024, 2)}


def test_read_lake_unifies_drifting_schemas(spark, listing):
    trips = lake_source.read_lake(spark, listing, "yellow", 2010, 2024)
    rows = trips.collect()
    assert len(rows) == ROWS_PER_FILE * 7
    assert {r.year for r in rows} == {2010, 2011, 2014, 2015, 2024}
    assert all(isinstance(r.passenger_count, float) for r in rows)
    assert all(r.pickup_ts is not None for r in rows)
    old = [r for r in rows if r.year == 2010]
    assert all(r.PULocationID is None for r in old)
    assert {r.source_path for r in rows if r.year == 2015} == {
        "lake/yellow/2015/yellow_tripdata_2015-01.parquet", "lake/yellow/2015/yellow_tripdata_2015-01 (1).parquet"}


def test_read_lake_chooses_year_folders_first(spark, listing):
    trips = lake_source.read_lake(spark, listing, "yellow", 2011, 2014)
    assert {r.year for r in trips.collect()} == {2011, 2014}
    with pytest.raises(ValueError):
        lake_source.read_lake(spark, listing, "yellow", 1990, 1991)


def test_history_reads_months_empty_columns_and_names_bad_files(spark, lake_root, tmp_path):
    listing = lake_source.lake_listing(spark, lake_root)
    month = lake_source.read_lake(spark, listing, "yellow", 2024, 2024, month=2, shape=canonical_history)
    assert month.columns == ["year", *CANONICAL_TRIP_COLUMNS, "source_path"]
    assert {(r.source_path, r.Airport_fee) for r in month.collect()} == {("lake/yellow/2024/yellow_tripdata_2024-02.parquet", None)}

    folder = tmp_path / "lake" / "yellow" / "2020"
    folder.mkdir(parents=True)
    empty = pa.table({"tpep_pickup_datetime": pa.nulls(3), "fare_amount": pa.nulls(3), "VendorID": pa.array([1.0, 2.0, None])})
    pq.write_table(empty, folder / "yellow_tripdata_2020-01.parquet")
    listing = lake_source.lake_listing(spark, str(tmp_path / "lake"))
    rows = lake_source.read_lake(spark, listing, "yellow", 2020, 2020, shape=canonical_history).collect()
    assert [(r.fare_amount, r.tpep_pickup_datetime) for r in rows] == [(None, None)] * 3 and {r.VendorID for r in rows} == {"1", "2", None}

    bad = folder / "yellow_tripdata_2020-02.parquet"
    bad.write_bytes(b"made-up bytes of an unfinished download")
    listing = lake_source.lake_listing(spark, str(tmp_path / "lake"))
    with pytest.raises(ValueError, match="yellow_tripdata_2020-02.parquet"):
        lake_source.read_lake(spark, listing, "yellow", 2020, 2020, shape=canonical_history)
    with pytest.raises(ValueError, match="yellow_tripdata_2020-02.parquet"):
        lake_source.read_by_schema(spark, [str(bad)], canonical_history)


def test_history_of_the_tables_by_year_and_month(spark, sf0001):
    every = history.canonical_trip_history(spark, sf0001).select("source_path").collect()
    some = history.canonical_trip_history(spark, sf0001, years=[2012, 2023], month=3).select("source_path").collect()
    wanted = [f"lake/yellow/{y}/yellow_tripdata_{y}-03.parquet" for y in (2012, 2023)]
    assert len(some) == sum(r.source_path in wanted for r in every) > 0
