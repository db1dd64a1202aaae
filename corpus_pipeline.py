"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; ``run`` writes each
one's result as Parquet and reads it again as the next one's ``docs``. All but the last return
the columns of ``documents``. A stage that changes a text also sets ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.mixing import mix_sources, mixed_texts
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.repetition import judge_repetition, measure_repetition
from fleetpulse.llm.similarity import near_duplicate_groups
from fleetpulse.llm.templates import drop_recurring_lines
from fleetpulse.session import new_work_dir


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves too much."""
    rows = docs.select(F.struct("*").alias("_document"), "text")  # apart from the measures, whose names they may share
    measured = measure_repetition(rows, keep=["_document"])
    return judge_repetition(measured).filter("kept").select("_document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents; the first document keeps each."""
    return drop_recurring_lines(docs, dropped="_dropped_lines").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (null last) of each group of near-duplicates, once."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    rows = docs.withColumn("_row", key)
    first = near_duplicate_groups(rows, doc_id="_row").filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first.distinct(), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the sources until their shares suit their weights."""
    return mixed_texts(docs, mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 1,024 tokens."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
