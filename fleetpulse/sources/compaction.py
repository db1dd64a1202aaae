"""Merging the many small files of a table that a stream appends to.

The stream's own files are never touched, so it can go on appending at any moment. The merged rows
go into a new folder beside the table, together with the names of the files they came from; readers
take the newest such folder that is complete, and those files of the stream that it doesn't cover.
A run that fails leaves a folder without its list of files, which no reader looks at. Older folders,
and files of the stream that are covered, can be deleted by whoever keeps the table.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.sinks import table_exists

ROWS_PER_FILE = 1_000_000  # about, in merged tables


def _newest(spark: SparkSession, path: str) -> str | None:
    """The folder of the last complete merge of the table at ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}-merged/*/files/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((f.getPath().getParent().getParent().toString() for f in found or []), default=None)


def _stream_files(spark: SparkSession, path: str, schema: str) -> list[str]:
    """The files that the stream has finished, as Spark lists them for any read of the table."""
    if not table_exists(spark, path):
        return []
    return [unquote(f) for f in spark.read.schema(schema).parquet(path).inputFiles()]


def _rows(spark: SparkSession, path: str, schema: str, merged: str | None, files: list[str]) -> DataFrame:
    """The rows of a merge, and of those of the stream's ``files`` that it doesn't cover."""
    reader = spark.read.schema(schema)
    rows = reader.parquet(f"{merged}/rows") if merged else spark.createDataFrame([], schema)
    known = {r.file for r in spark.read.parquet(f"{merged}/files").toLocalIterator()} if merged else set()
    fresh = [f for f in files if f not in known]
    return rows.unionByName(reader.option("basePath", path).parquet(*fresh)) if fresh else rows


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a table that a stream appends to; empty if nothing has been written there yet."""
    merged = _newest(spark, path)
    if merged is None:
        return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
    return _rows(spark, path, schema, merged, _stream_files(spark, path, schema))


def _finish(spark: SparkSession, merged: str, files: list[str]) -> None:
    """Name the stream's files that a merge covers; from then on, readers use it."""
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{merged}/files")


def merge_files(spark: SparkSession, path: str, schema: str, partition_col: str, stamp: str) -> None:
    """Rewrite a table that a stream appends to, with few files for each ``partition_col``.

    Rows that are equal in all columns but ``stamp`` become one, with the earliest stamp. Running it
    again changes no row. The rows are shuffled once: equal ones meet in the task that writes them.
    """
    merged, files = _newest(spark, path), _stream_files(spark, path, schema)
    if not files and merged is None:
        return
    rows = _rows(spark, path, schema, merged, files)
    # One row for each value of partition_col, such as a date.
    files_each = rows.groupBy(partition_col).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files"))
    others = [c for c in rows.columns if c != stamp]
    file = F.pmod(F.xxhash64(*others), F.coalesce("_files", F.lit(1))).alias("_file")
    dealt = rows.join(F.broadcast(files_each), partition_col, "left").select(*rows.columns, file).repartition(partition_col, "_file")
    once = dealt.groupBy(*others, "_file").agg(F.min(stamp).alias(stamp)).drop("_file")
    number = int(merged.rsplit("/", 1)[1].split("-")[0]) + 1 if merged else 1
    to = f"{path.rstrip('/')}-merged/{number:010d}-{uuid.uuid4().hex[:8]}"
    once.write.partitionBy(partition_col).parquet(f"{to}/rows")
    _finish(spark, to, files)
