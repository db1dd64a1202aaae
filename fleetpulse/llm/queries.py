"""The operators of this package over the whole ``documents`` and ``embeddings`` tables.

Every function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.bpe import decode_texts, encode_texts
from fleetpulse.llm.language import fit_languages, identify_languages
from fleetpulse.llm.licences import scan_licences
from fleetpulse.llm.mixing import mix_sources
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.repetition import judge_repetition, measure_repetition
from fleetpulse.llm.similarity import near_duplicate_groups
from fleetpulse.llm.substrings import remove_earlier_passages
from fleetpulse.llm.templates import drop_recurring_lines
from fleetpulse.llm.tokenfiles import read_token_files, write_token_files
from fleetpulse.llm.topk import exact_top_k, quantized
from fleetpulse.llm.whitening import fit_whitening, whiten
from fleetpulse.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, next to its source's target."""
    mix = mix_sources(_documents(spark, folder))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much, with the measures behind the verdict."""
    return judge_repetition(measure_repetition(_documents(spark, folder), keep=["doc_id"]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages of 100 bytes that occur earlier are removed."""
    found = remove_earlier_passages(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.filter(F.coalesce(~held_out, F.lit(False))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and give each one's place and checksum."""
    files = write_token_files(_documents(spark, folder), new_work_dir(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = pack_sequences(_documents(spark, folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence, or carry the notice of one."""
    return scan_licences(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(_documents(spark, folder))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that recur across documents, and which lines went."""
    return drop_recurring_lines(_documents(spark, folder)).select("doc_id", "text", "dropped_lines")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids in a vocabulary of words, and of the text that they decode to."""
    found = decode_texts(encode_texts(_documents(spark, folder)))
    n_tokens = F.octet_length("ids").cast("long") / 4
    return found.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the 32 main directions of variance, a row for each; components are taken in 64ths."""
    fixed = F.transform(quantized(F.col("embedding"), 64), lambda x: x + 1_000_000)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", fixed.alias("vector"))
    fit = fit_whitening(vectors, components=32)
    found = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.lit(fit.explained).cast("array<double>"), F.col("place"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
