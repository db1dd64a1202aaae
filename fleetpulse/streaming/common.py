"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.session import new_work_dir, use_rocksdb_state_store


def start(
    writer_df: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
    foreach_batch=None,
    sink_format: str | None = None,
    path: str | None = None,
    partition_by: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed stream; ``available_now`` drains the backlog and stops."""
    w = writer_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(sink_format or "parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if path:
            w = w.option("path", path)
    return w.start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` stream to drain; re-raise its failure if any."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    err = query.exception()
    if err is not None:
        raise err


def job_dirs(spark: SparkSession, name: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Target and checkpoint folders of a job; missing ones go below the checkpoint root.

    Stateful jobs keep their state in RocksDB.
    """
    use_rocksdb_state_store(spark)
    base = None
    if table is None or checkpoint is None:
        base = new_work_dir(spark, name)
    return (table or f"{base}/table", checkpoint or f"{base}/checkpoint")
