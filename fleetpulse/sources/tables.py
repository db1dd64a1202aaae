"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``): the two
landed broker topics (``telemetry_msgs``, ``expense_msgs``), the stored metrics and
profitability tables, component log lines, API request records and scraped metric
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import EVENT_TABLE
from fleetpulse.session import use_utc
from fleetpulse.sources.compaction import read_appended
from fleetpulse.sources.sinks import table_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir`` as a DataFrame (session pinned to UTC)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table that a job keeps at ``path``; empty if nothing has been written there yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_event_table(spark: SparkSession, path: str, day=None) -> DataFrame:
    """Clean events from the stored event table; with ``day``, from that date's partition alone."""
    events = read_appended(spark, path, EVENT_TABLE)
    return events if day is None else events.filter(F.col("event_date") == F.lit(str(day)).cast("date"))


def follow_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The event table as a stream of what its own stream appends, which must have been started before.

    A micro-batch takes all files stored since the last one. The files of one append hold many dates, so
    a part of them would move the watermark past events that are stored already.
    """
    use_utc(spark)
    return spark.readStream.schema(EVENT_TABLE).parquet(path)
