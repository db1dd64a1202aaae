"""Session settings shared by every job.

All event times in the fleet data are UTC, and hour-of-day buckets, report days and
windows must not depend on the machine running the job, so every job pins the session
time zone. Jobs that write (upserts, stream checkpoints, CSV reports) work below the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; a cluster session must
    name a shared folder, because executors on other machines cannot see a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally), so per-vehicle and per-trip state can outgrow executor memory.

    Takes effect for queries started afterwards with a new checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # Counting the stored rows would look up each key once more whenever it is written or removed.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most: int = 4 << 20) -> None:
    """Let Python workers get rows in batches of about ``most`` bytes, unless the session has a limit of its own.

    By default a batch has 10,000 rows, however long. Those of texts take tens of megabytes or more,
    several times over: in the executor and in each worker.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(most))
