"""Streaming jobs: clean ingest, running demand counts and file discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.columns import LAKE_FILES_SCHEMA, YELLOW_SCHEMA
from ridelake.functions import paths, times
from ridelake.operators import cleaning
from ridelake.operators.schema_audit import data_files
from ridelake.sources.tables import stream_table

INGEST_COLUMNS = ("year", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "passenger_count",
                  "trip_distance", "total_amount", "source_path")


def _run(writer, available_now: bool = True):
    """Start a stream and, for ``available_now``, wait until it has consumed all current input."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def clean_trip_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append light-clean yellow trips from a stream of files to a table partitioned by folder year.

    The Parquet file sink commits each micro-batch in its own log together
    with the checkpointed source offsets, which gives exactly-once output
    across stops and restarts.
    """
    trips = stream_table(spark, source, YELLOW_SCHEMA, max_files_per_trigger)
    clean = cleaning.clean_light(trips).withColumn("year", paths.folder_year("source_path"))
    writer = (clean.select(*INGEST_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint).partitionBy("year"))
    return _run(writer, available_now)


INGEST_SCHEMA = ("year int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                 "PULocationID bigint, passenger_count double, trip_distance double, total_amount double, "
                 "source_path string")


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The ingested table; only files committed by the stream's log are read."""
    return spark.read.schema(INGEST_SCHEMA).parquet(output).select(*INGEST_COLUMNS)


def _start_table(spark: SparkSession, output: str, schema: str) -> None:
    """Create the result table empty, so it can be read before the first batch lands."""
    (spark.createDataFrame([], schema + ", batch_id bigint").write.mode("append")
     .partitionBy("batch_id").parquet(output))


def _snapshot_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch id is a partition of the result table; a replayed batch
        # replaces its own partition, and readers take the newest one.
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))
    return write


def hourly_demand_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running light-clean trips per pickup hour; after every batch the complete counts are published."""
    trips = cleaning.clean_light(stream_table(spark, source, YELLOW_SCHEMA, max_files_per_trigger))
    counts = (trips.groupBy(times.pickup_hour("tpep_pickup_datetime").alias("pickup_hour"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    _start_table(spark, output, HOURLY_SCHEMA)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(output)))
    return _run(writer, available_now)


HOURLY_SCHEMA = "pickup_hour int, trip_count bigint"
CELL_SCHEMA = "location bigint, hour int, trip_count bigint"


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot published by ``hourly_demand_stream``."""
    table = spark.read.schema(HOURLY_SCHEMA + ", batch_id bigint").parquet(output)
    # The newest batch id is a scalar subquery over partition values, and the
    # scan keeps only that partition.
    latest = table.agg(F.max("batch_id")).scalar()
    return table.filter(F.col("batch_id") == latest).drop("batch_id")


def zone_hour_demand_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            snapshot_every: int = 20):
    """Running light-clean trips per (location, hour); each batch upserts only the cells it changed.

    The result table is a log of changed cells keyed by batch id; a cell's
    current count is its newest entry (merge on read).  Every
    ``snapshot_every`` batches the writer also stores the merged current
    cells as a snapshot, so a reader merges the newest snapshot with at
    most ``snapshot_every`` later batches however long the stream has run.
    Nothing is deleted: a replayed batch rewrites its own delta and
    snapshot, built only from snapshots older than itself.
    """
    trips = cleaning.clean_light(stream_table(spark, source, YELLOW_SCHEMA, max_files_per_trigger))
    cells = (trips.groupBy(F.col("PULocationID").alias("location"),
                           times.pickup_hour("tpep_pickup_datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("trip_count")))
    _start_table(spark, output, CELL_SCHEMA)
    _start_table(spark, snapshot_path(output), CELL_SCHEMA)
    writer = (cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_writer(output, snapshot_every)))
    return _run(writer, available_now)


def snapshot_path(output: str) -> str:
    """Where the snapshots of an upserted cell table are kept, beside the table."""
    return output.rstrip("/") + "_snapshots"


def _upsert_writer(output: str, snapshot_every: int):
    write_delta = _snapshot_writer(output)
    write_snapshot = _snapshot_writer(snapshot_path(output))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch, batch_id)
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            write_snapshot(_merged_cells(batch.sparkSession, output, upto=batch_id), batch_id)
    return write


def _merged_cells(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """Newest snapshot (older than ``upto``) merged with the deltas after it, up to ``upto``."""
    schema = CELL_SCHEMA + ", batch_id bigint"
    deltas = spark.read.schema(schema).parquet(output)
    snapshots = spark.read.schema(schema).parquet(snapshot_path(output))
    if upto is not None:
        deltas = deltas.filter(F.col("batch_id") <= F.lit(upto))
        snapshots = snapshots.filter(F.col("batch_id") < F.lit(upto))
    # The newest snapshot's id is a scalar subquery over the snapshot
    # partitions; null while no snapshot exists.
    base = snapshots.agg(F.max("batch_id")).scalar()
    newest = snapshots.filter(F.col("batch_id") == base)
    later = deltas.filter(base.isNull() | (F.col("batch_id") > base))
    return (newest.unionByName(later).groupBy("location", "hour")
            .agg(F.max_by("trip_count", "batch_id").alias("trip_count")))


def read_upserted_cells(spark: SparkSession, output: str) -> DataFrame:
    """Current value of every cell in the table written by ``zone_hour_demand_stream``."""
    return _merged_cells(spark, output)


def daily_demand_watermarked(spark: SparkSession, source: str, output: str, checkpoint: str,
                             lateness: str = "1 day", max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Pickups per calendar day, each day closed once the watermark passes it.

    The watermark trails the newest pickup seen by ``lateness``; a day is
    written once, when it closes, and rows arriving for a closed day are
    dropped.  A pickup over a month away from the month its file is named for
    is a clock fault: it would close all days before it, so a second stream
    writes it to the table at ``strays_path`` instead.
    """
    trips = stream_table(spark, source, YELLOW_SCHEMA, max_files_per_trigger)
    month = F.make_date(paths.named_year("source_path"), paths.named_month("source_path"), F.lit(1))
    pickup = F.col("tpep_pickup_datetime")
    near = F.coalesce((pickup >= F.add_months(month, -1)) & (pickup < F.add_months(month, 2)), F.lit(True))
    strays = (trips.filter(pickup.isNotNull() & ~near).select("tpep_pickup_datetime", "source_path")
              .writeStream.format("parquet").outputMode("append").option("path", strays_path(output))
              .option("checkpointLocation", strays_path(checkpoint)))
    _run(strays, available_now)
    trips = trips.filter(near)
    # Watermarks need a zoned timestamp: the wall-clock reading is taken as a
    # UTC instant, and day windows (aligned to the epoch) map back to dates
    # through epoch days, so no session time zone enters.
    event = F.timestamp_seconds(times.whole_seconds("tpep_pickup_datetime"))
    timed = trips.filter(F.col("tpep_pickup_datetime").isNotNull()).withColumn("event_time", event)
    day_number = (F.unix_micros(F.col("day.start")) / F.lit(86_400_000_000)).cast("int")
    daily = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day").alias("day"))
             .agg(F.count(F.lit(1)).alias("trip_count"))
             .select(F.date_from_unix_date(day_number).alias("pickup_date"), "trip_count"))
    writer = (daily.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def strays_path(path: str) -> str:
    """Where trips with impossible pickup times go, beside the daily table."""
    return path.rstrip("/") + "_strays"


def read_strays(spark: SparkSession, output: str) -> DataFrame:
    """Trips that ``daily_demand_watermarked`` kept out of the daily counts."""
    return spark.read.schema("tpep_pickup_datetime timestamp_ntz, source_path string").parquet(strays_path(output))


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """The daily counts written by ``daily_demand_watermarked``."""
    return spark.read.schema("pickup_date date, trip_count bigint").parquet(output)


DISCOVERY_COLUMNS = ("path", "dataset", "year", "column_count")


def file_discovery(spark: SparkSession, source: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Emit each newly listed data file once, remembering handled paths in checkpointed state."""
    listing = stream_table(spark, source, LAKE_FILES_SCHEMA, max_files_per_trigger)
    files = data_files(listing)
    column_count = F.when(F.col("columns").isNotNull(), F.size("columns")).cast("int")
    handled = (files.select("path", "dataset", "year", column_count.alias("column_count"))
               .dropDuplicates(["path"]))
    writer = (handled.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_discovered(spark: SparkSession, output: str) -> DataFrame:
    """The files recorded by ``file_discovery``."""
    return spark.read.schema("path string, dataset string, year int, column_count int").parquet(output)
