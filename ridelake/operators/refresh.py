"""Counts per lake file that are kept current as files arrive, change or vanish.

A folder holds, for each run that changed something, three written tables: the counts
of the files that the run read, a ledger that says which run's counts stand for each
file and which version of the file they came from, and the finished table.  A run
becomes valid all at once, when its commit file is moved into place.  Until then
readers see the tables of the run before, and leftovers of a failed run are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.sources.lake import file_system_of

LEDGER_SCHEMA = "source_path string, modified_at timestamp_ntz, run string"


def last_commit(folder: str) -> dict | None:
    """What the newest finished run wrote down: its number, name and the state of its input."""
    import pyarrow.fs as pafs

    fs, root = file_system_of(folder)
    files = fs.get_file_info(pafs.FileSelector(f"{root}/commits", allow_not_found=True))
    names = sorted(f.path for f in files if f.base_name.endswith(".json"))
    if not names:
        return None
    with fs.open_input_stream(names[-1]) as file:
        return json.loads(file.read())


def _commit(folder: str, commit: dict) -> None:
    fs, root = file_system_of(folder)
    fs.create_dir(f"{root}/commits", recursive=True)
    unfinished = f"{root}/commits/{commit['run']}.new"
    with fs.open_output_stream(unfinished) as out:
        out.write(json.dumps(commit).encode())
    fs.move(unfinished, f"{root}/commits/{commit['number']:09d}.json")


def storage_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file below one of the paths is added, removed or written anew.

    Only the listing is read: names, sizes and times of change.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    seen = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("hash")).first()
    return f"{seen['n']}:{seen['hash']}"


def add_counts(counts: DataFrame) -> DataFrame:
    """One row for each combination of the grouping columns, whichever files its trips came from."""
    keys = [c for c in counts.columns if c not in ("source_path", "trip_count")]
    return counts.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"))


def refresh_counts(trips: DataFrame, listing: DataFrame, folder: str, count: Callable[[DataFrame], DataFrame],
                   state: str | None = None, combine: Callable[[DataFrame], DataFrame] = add_counts, most_runs: int = 24, most_paths: int = 1_000) -> DataFrame:
    """Bring the table in ``folder`` up to date and return it whole.

    ``count`` turns trips into ``source_path``, grouping columns and ``trip_count``, or into
    other summaries of each file if ``combine`` can make the table from those.  A file is the trips with one
    ``source_path``.  It is counted if it is new, if ``listing`` (``path, modified_at``)
    does not have it, or if it changed since it was last counted; the counts of vanished
    files go.  With an unchanged ``state``, a text that names the input's version, no trip
    is read at all.

    Counts of up to ``most_runs`` runs are read side by side; a later run copies
    those that still stand into its own.  Up to ``most_paths`` changed files are
    picked by a filter that the scan can push down.
    """
    spark, last = trips.sparkSession, last_commit(folder)
    if last and state is not None and last["state"] == state:
        return _read(spark, folder, last)
    run = uuid.uuid4().hex
    versions = listing.groupBy(F.col("path").alias("source_path")).agg(F.max("modified_at").alias("modified_at"))
    present = trips.where("source_path is not null").select("source_path").distinct().join(versions, "source_path", "left")
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger/{last['ledger']}") if last
              else spark.createDataFrame([], LEDGER_SCHEMA))
    known = ledger.select("source_path", F.col("modified_at").alias("counted_at"), F.col("run").alias("counted_by"))
    same = F.col("modified_at") == F.col("counted_at")
    files = (present.join(known, "source_path", "left")
             .select("source_path", "modified_at", F.when(same, F.col("counted_by")).otherwise(run).alias("run")))
    files.write.parquet(f"{folder}/ledger/{run}")
    files = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger/{run}")

    changed = files.where(F.col("run") == run).select("source_path")
    few = [row["source_path"] for row in changed.limit(most_paths + 1).collect()]
    fresh = (trips.where(F.col("source_path").isin(few)) if len(few) <= most_paths
             else trips.join(changed, "source_path", "left_semi"))
    counts = count(fresh)
    kept = [row["run"] for row in files.where(F.col("run") != run).select("run").distinct().collect()]
    standing = files.select("source_path", "run")

    def counts_of(runs):
        parts = [spark.read.schema(counts.schema).parquet(f"{folder}/counts/{r}").withColumn("run", F.lit(r)) for r in runs]
        together = parts[0]
        for part in parts[1:]:
            together = together.union(part)
        return together.join(standing, ["source_path", "run"], "left_semi").select(*counts.columns)

    if len(kept) > most_runs:
        counts_of(kept).unionByName(counts).write.parquet(f"{folder}/counts/{run}")
        files.withColumn("run", F.lit(run)).write.parquet(f"{folder}/ledger/{run}-merged")
        standing = files.select("source_path", F.lit(run).alias("run"))
        kept, ledger_name = [], f"{run}-merged"
    else:
        counts.write.parquet(f"{folder}/counts/{run}")
        ledger_name = run
    table = combine(counts_of([*kept, run]))
    table.write.parquet(f"{folder}/table/{run}")
    commit = {"number": last["number"] + 1 if last else 1, "run": run, "ledger": ledger_name, "state": state,
              "schema": table.schema.json()}
    _commit(folder, commit)
    return _read(spark, folder, commit)


def _read(spark: SparkSession, folder: str, commit: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(json.loads(commit["schema"]))).parquet(f"{folder}/table/{commit['run']}")
