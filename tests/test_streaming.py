"""Streams resumed from their checkpoints give the batch result: nothing lost, nothing doubled."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.columns import YELLOW_SCHEMA
from ridelake.functions.paths import folder_year
from ridelake.operators import cleaning, demand
from ridelake.operators.schema_audit import data_files
from ridelake.plans import demand as demand_plans
from ridelake.sources.tables import table_path
from ridelake.streaming import jobs
from tests.comparison import spark_rows

CHUNKS = 6


def split_into_files(source: str, folder: str, chunks: int) -> list[str]:
    """Write the rows of one Parquet file as ``chunks`` files (not yet in the stream folder)."""
    table = pq.read_table(source)
    size = -(-table.num_rows // chunks)
    out = []
    for i in range(chunks):
        path = os.path.join(folder, f"chunk-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        out.append(path)
    return out


def deliver(files, stream_dir):
    """Make files visible to the stream, as an upstream writer would."""
    for path in files:
        target = os.path.join(stream_dir, os.path.basename(path))
        with open(path, "rb") as src, open(target + ".tmp", "wb") as dst:
            dst.write(src.read())
        os.replace(target + ".tmp", target)


@pytest.fixture()
def stream_setup(sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    files = split_into_files(table_path(sf0001, "yellow_trips"), staged, CHUNKS)
    return files, incoming, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")


def run_in_rounds(job, files, incoming, out, ckpt):
    """First half of the files, a restart with the rest, and a restart with nothing new."""
    deliver(files[: CHUNKS // 2], incoming)
    job(incoming, out, ckpt)
    deliver(files[CHUNKS // 2:], incoming)
    job(incoming, out, ckpt)
    job(incoming, out, ckpt)


def test_clean_ingest_survives_restarts(spark, sf0001, stream_setup):
    files, incoming, out, ckpt = stream_setup
    run_in_rounds(lambda i, o, c: jobs.clean_trip_ingest(spark, i, o, c, max_files_per_trigger=1),
                  files, incoming, out, ckpt)
    expected = cleaning.clean_light(spark.read.schema(YELLOW_SCHEMA).parquet(table_path(sf0001, "yellow_trips")))
    expected = expected.withColumn("year", folder_year("source_path")).select(*jobs.INGEST_COLUMNS)
    assert spark_rows(jobs.read_ingested(spark, out)) == spark_rows(expected)


def test_hourly_counts_survive_restarts(spark, sf0001, stream_setup):
    files, incoming, out, ckpt = stream_setup
    run_in_rounds(lambda i, o, c: jobs.hourly_demand_stream(spark, i, o, c, max_files_per_trigger=2),
                  files, incoming, out, ckpt)
    expected = demand_plans.hourly_demand_light(spark, sf0001)
    assert spark_rows(jobs.read_latest_snapshot(spark, out)) == spark_rows(expected)


def test_zone_hour_upserts_survive_restarts(spark, sf0001, stream_setup):
    files, incoming, out, ckpt = stream_setup
    run_in_rounds(lambda i, o, c: jobs.zone_hour_demand_stream(spark, i, o, c, max_files_per_trigger=1),
                  files, incoming, out, ckpt)
    expected = demand.location_hour_demand(cleaning.clean_light(
        spark.read.schema(YELLOW_SCHEMA).parquet(table_path(sf0001, "yellow_trips"))))
    assert spark_rows(jobs.read_upserted_cells(spark, out)) == spark_rows(expected)


@pytest.mark.parametrize("every", [2, 4])
def test_zone_hour_snapshots_bound_the_merge(spark, sf0001, stream_setup, every):
    files, incoming, out, ckpt = stream_setup
    run_in_rounds(lambda i, o, c: jobs.zone_hour_demand_stream(spark, i, o, c, max_files_per_trigger=1,
                                                               snapshot_every=every),
                  files, incoming, out, ckpt)
    expected = demand.location_hour_demand(cleaning.clean_light(
        spark.read.schema(YELLOW_SCHEMA).parquet(table_path(sf0001, "yellow_trips"))))
    assert spark_rows(jobs.read_upserted_cells(spark, out)) == spark_rows(expected)
    snapshots = {int(name.split("=")[1]) for name in os.listdir(jobs.snapshot_path(out))
                 if name.startswith("batch_id=")}
    assert snapshots and all(b % every == every - 1 for b in snapshots)


def test_file_discovery_handles_each_file_once(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    files = split_into_files(table_path(sf0001, "lake_files"), staged, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    deliver(files[:2], incoming)
    jobs.file_discovery(spark, incoming, out, ckpt, max_files_per_trigger=1)
    deliver(files[2:], incoming)
    # The same listing delivered again under a new name must not be handled twice.
    again = os.path.join(staged, "relisted.parquet")
    with open(files[0], "rb") as src, open(again, "wb") as dst:
        dst.write(src.read())
    deliver([again], incoming)
    jobs.file_discovery(spark, incoming, out, ckpt, max_files_per_trigger=1)
    got = jobs.read_discovered(spark, out)
    paths = [r.path for r in got.collect()]
    assert len(paths) == len(set(paths))
    listing = spark.read.parquet(table_path(sf0001, "lake_files"))
    assert set(paths) == {r.path for r in data_files(listing).collect()}


def test_watermark_closes_days_and_drops_late_rows(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    schema = spark.createDataFrame([], YELLOW_SCHEMA).schema

    def batch(name, days_and_counts):
        # Made-up pickups for the test: n trips at noon on each given January day.
        rows = [(dt.datetime(2024, 1, d, 12),) for d, n in days_and_counts for _ in range(n)]
        data = {f.name: [None] * len(rows) for f in schema.fields}
        data["tpep_pickup_datetime"] = [r[0] for r in rows]
        arrow_schema = spark.createDataFrame([], YELLOW_SCHEMA).toArrow().schema
        pq.write_table(pa.Table.from_pydict(data, schema=arrow_schema), os.path.join(incoming, name))

    batch("a.parquet", [(1, 2), (2, 3), (3, 1)])
    jobs.daily_demand_watermarked(spark, incoming, out, ckpt, lateness="1 day", max_files_per_trigger=1)
    batch("b.parquet", [(10, 4)])
    jobs.daily_demand_watermarked(spark, incoming, out, ckpt, lateness="1 day", max_files_per_trigger=1)
    batch("c.parquet", [(2, 5), (10, 1)])
    jobs.daily_demand_watermarked(spark, incoming, out, ckpt, lateness="1 day", max_files_per_trigger=1)
    got = {r.pickup_date.day: r.trip_count for r in jobs.read_daily(spark, out).collect()}
    assert got == {1: 2, 2: 3, 3: 1}
