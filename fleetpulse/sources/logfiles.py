"""Reading raw component log files as ``(log_file, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sources.sinks import table_exists

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def read_log_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of every existing log file in ``paths``; missing files are skipped.

    ``log_file`` is the file name and ``line_no`` the 1-based line number within the file.
    A large file is read in several splits, and a split may also hold other small files.
    Each line's number is its position within its file's run of rows in the split plus
    the lines of the file's earlier splits (one small row per file and split), so no file
    is read by a single task.
    """
    present = [p for p in paths if table_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], "log_file string, line_no bigint, line string")
    mid = F.monotonically_increasing_id()
    lines = spark.read.text(present).select(
        F.input_file_name().alias("_file"),  # two folders may hold files of the same name
        F.col("value").alias("line"),
        F.shiftright(mid, _POS_BITS).alias("_split"),
        mid.bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"),
    )
    per_split = lines.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start")
    )
    offsets = per_split.select(
        "_file",
        "_split",
        "_start",
        (F.sum("_n").over(Window.partitionBy("_file").orderBy("_split")) - F.col("_n")).alias("_offset"),
    )
    return lines.join(offsets, ["_file", "_split"]).select(
        F.regexp_extract("_file", r"([^/]+)$", 1).alias("log_file"),
        (F.col("_pos") - F.col("_start") + F.col("_offset") + 1).alias("line_no"),
        "line",
    )
