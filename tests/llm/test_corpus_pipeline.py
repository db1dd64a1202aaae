"""The stages of the corpus pipeline on small made-up tables with odd rows."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.repetition import measure_repetition
from fleetpulse.session import BATCH_BYTES
from tests.llm.test_corpus_operators import TOKENIZER, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 60)
    rows = [(3, base), (2, base + " end"), (2, base + " end"), (None, base), (None, prose(2, 40)), (None, None), (5, prose(3, 40)), (5, prose(4, 40)), (6, "short"), (7, "")]
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], SCHEMA)


def test_short_texts_go(spark, docs):
    found = pipeline.good_texts(spark, docs, "")
    assert found.columns == docs.columns and found.count() == 7


def test_workers_get_long_texts_in_small_batches(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    measure_repetition(docs)  # made-up texts of a megabyte each

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 8_000_000


def largest_batch(docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    return docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]


def test_packing_gets_long_texts_in_small_batches(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    spark.conf.unset(BATCH_BYTES)  # other operators may have set it
    pack_sequences(docs, tokenizer=TOKENIZER)  # made-up texts of a megabyte each
    assert largest_batch(docs) < 8_000_000


def test_one_row_of_each_group_stays(spark, docs):
    found = pipeline.one_of_each(spark, pipeline.good_texts(spark, docs, ""), "")
    assert found.columns == docs.columns
    assert {(r.doc_id, r.text) for r in found.collect()} == {(2, prose(1, 60) + " end"), (None, prose(2, 40)), (5, prose(3, 40)), (5, prose(4, 40))}
    assert found.count() == 4


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
@pytest.mark.parametrize("rows", [100, 0])
def test_all_stages(spark, docs, tmp_path, monkeypatch, rows):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    docs.limit(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (pipeline.run(spark, str(tmp_path)).count() > 0) == (rows > 0)
