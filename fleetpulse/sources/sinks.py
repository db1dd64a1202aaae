"""Sinks: keyed upserts into date-partitioned Parquet tables, and CSV exports.

Parquet has no ``MERGE``, so an upsert rewrites only the date partitions a batch
touches, with dynamic partition overwrite. The merged partitions are checkpointed
first, which cuts their lineage from the files being replaced and lets a lost executor
recompute from the checkpoint instead of from files that are half rewritten. One writer
per table is assumed. The merge itself is a pure DataFrame function, so a table format
with a native ``MERGE`` can replace the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.common import latest_by
from fleetpulse.session import checkpoint_root


_EMPTY = "\ue000empty"  # stands for a quoted empty text while a CSV file is read


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def dedupe_by_key(batch: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key. The greatest row by ``order`` wins; without an order, the
    greatest row over all other columns, so the choice never depends on input order."""
    others = [c for c in batch.columns if c not in keys]
    return latest_by(batch, keys, list(order or others), others).select(*batch.columns)


def merge_rows(existing: DataFrame, batch: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The keyed merge as a pure function.

    Without ``order`` the batch row replaces a stored row with the same key. With
    ``order`` the greater of the two by ``order`` survives, so an older, replayed row
    never overwrites a newer one. Stored keys that the batch does not mention stay.
    """
    batch = batch.select(*existing.columns)
    if order:
        return dedupe_by_key(existing.unionByName(batch), keys, order)
    kept = existing.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    order: list[str] | None = None,
) -> list:
    """Upsert ``batch`` into the Parquet table at ``path``, partitioned by ``partition_col``.

    Returns the partition values that were rewritten. Running it again with the same
    batch leaves the table unchanged. ``partition_col`` must be part of the key, so a
    key lives in exactly one partition.
    """
    checkpoint_root(spark)
    batch = dedupe_by_key(batch, keys, order).checkpoint(eager=True)
    # The touched partition values (dates) are a short list, bounded by the batch's span.
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return []
    if table_exists(spark, path):
        existing = (
            spark.read.schema(batch.schema)  # the table may have no file yet
            .parquet(path)
            .filter(F.col(partition_col).isin(touched))
            .select(*batch.columns)
        )
        merged = merge_rows(existing, batch, keys, order)
    else:
        merged = batch
    write_partitioned(merged.checkpoint(eager=True), path, partition_col)
    return touched


def write_partitioned(df: DataFrame, path: str, partition_col: str | list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    Rows are rebalanced by the partition column: adaptive execution splits a hot date
    into several write tasks and merges small ones, so one busy day neither lands in a
    single task nor leaves thousands of tiny files.
    """
    columns = [partition_col] if isinstance(partition_col, str) else partition_col
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def write_daily_csv(
    df: DataFrame,
    path: str,
    day_col: str,
    columns: list[str],
    sort: list | None = None,
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    one_file: bool = False,
) -> None:
    """CSV files with a header for each day, in folder ``<path>/day=<yyyy-MM-dd>``.

    The day column stays inside the file too (the folder level uses a copy of it).
    Rewriting a day replaces only that day's folder. Each file is sorted by ``sort``. A large
    day is written by several tasks, or by one with ``one_file``, for reports.
    """
    out = df.select(*columns, F.col(day_col).alias("day"))
    # Sorting by the folder column first lets the writer keep this order inside each file.
    out = out.repartition("day") if one_file else out.hint("rebalance", "day")
    out = out.sortWithinPartitions("day", *(sort or []))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", timestamp_format)
        .partitionBy("day")
        .csv(path)
    )


def read_daily_csv(spark: SparkSession, path: str, schema: str, days: list | None = None) -> DataFrame:
    """Read back CSV written by ``write_daily_csv`` with the given column types.

    Texts come back as they were: with their line breaks, and empty ones apart from nulls.
    """
    reader = (
        spark.read.schema(schema + ", day date")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY)  # else an empty text would be read as null
    )
    df = reader.csv(path)
    texts = [c for c, kind in df.dtypes if kind == "string"]
    df = df.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})
    if days is not None:
        df = df.filter(F.col("day").isin(days))
    return df.drop("day")
