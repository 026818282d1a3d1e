"""Spark session defaults and the shared working folder.

Jobs that write (loaders, archives, table versions, streaming checkpoints) put
their output under the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local session without
it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Facts have a folder for each day: list a year of them without a job of a task each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str = "local[*]", app: str = "tezgah",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Reads ``spark.checkpoint.dir``. A local session without one gets a fresh
    temporary folder, which is then also set as the checkpoint folder; a
    cluster session without one is an error, since a machine-local folder is
    not visible to other executors.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="tezgah-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared folder for one job run; writers create it."""
    return f"{shared_dir(spark)}/tezgah/{name}-{uuid.uuid4().hex[:12]}"
