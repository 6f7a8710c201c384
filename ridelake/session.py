"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every ridelake job is designed for.  Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns a
# sort-merge join into a broadcast join only when the runtime size of a side
# is below spark.sql.autoBroadcastJoinThreshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ridelake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  When that setting is
    absent and Spark runs in local mode, a fresh folder is created and set as
    the checkpoint folder; on a cluster an absent setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ridelake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder owned by one job for one input, below the shared folder.

    The input path is part of the name, so jobs over different inputs never
    share a table or a stream checkpoint.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/ridelake/{job}/{tag}"


def materialise(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from there.

    Later steps read the written rows, so they neither recompute the frame nor
    see other rows after an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
