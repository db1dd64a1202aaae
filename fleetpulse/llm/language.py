"""Language identification with error-correcting output codes.

Each language has a codeword of signs. For each place of the codewords, a linear classifier
over hashed three-byte sequences learns the sign. A text gets the language whose codeword
suits the classifiers' outputs best, so some of them may err. Each classifier's loss is
weighted by how well it did on that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import LOWER, Chunk, text_chunks

FEATURES = 4096
_SCALE = 64.0  # shares of a text's sequences are small numbers
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A feature for each byte that begins a sequence in its text, and where each text's begin."""
    data = LOWER[chunk.data].astype(np.uint32)
    size = np.maximum(np.diff(chunk.bounds) - 2, 0)
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) + np.repeat(chunk.bounds[:-1] - first[:-1], size)
    joined = data[at] | (data[at + 1] << np.uint32(8)) | (data[at + 2] << np.uint32(16))
    return ((joined * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64), first


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A row of signs for each language: all ways to divide up to 7, else the best of random codes."""
    if languages <= 7:
        signs = np.array([[1 if (c >> r) & 1 else -1 for c in range(2 ** (languages - 1) - 1)] for r in range(languages - 1)])
        return np.vstack([np.ones(2 ** (languages - 1) - 1), signs.reshape(languages - 1, -1)]).astype(np.float64)
    random, bits = np.random.default_rng(seed), int(10 * np.log2(languages))
    codes = [random.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)]

    def distance(code: np.ndarray) -> float:
        agree = code @ code.T
        np.fill_diagonal(agree, -bits)
        return -agree.max()

    return max(codes, key=distance)


@dataclass
class LanguageModel:
    """``weights`` has a row for each feature and a column for each place of the ``codes``; ``trust``
    is the weight of each place for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def likelihood(self, outputs: np.ndarray) -> np.ndarray:
        """For each text (a row) and language, a share of 1 that falls with the loss of its codeword."""
        loss = np.stack([(np.logaddexp(0, -outputs * code) * trust).sum(axis=1) for code, trust in zip(self.codes, self.trust)], axis=1)
        share = np.exp(-(loss - loss.min(axis=1, keepdims=True)) * self.codes.shape[1])
        return share / share.sum(axis=1, keepdims=True)


def _train(texts: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 200) -> LanguageModel:
    codes = codewords(len(languages))
    signs = codes[labels]
    weights, bias = np.zeros((texts.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    share = 1 / (len(languages) * np.bincount(labels, minlength=len(languages))[labels])  # languages count alike
    speed = np.zeros_like(weights)
    for _ in range(steps):
        pull = (signs * share[:, None] / (1 + np.exp(signs * (texts @ weights + bias)))).astype(np.float32)
        speed = 0.9 * speed + texts.T @ pull - 1e-5 * weights
        weights += 2 * speed
        bias += pull.sum(axis=0)
    right = (np.sign(texts @ weights + bias) == signs).astype(np.float64)
    trust = np.stack([right[labels == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum(axis=1, keepdims=True))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = 4000) -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``rows`` different whole texts, as many for each.

    This bound keeps the fit on the driver small; the sample depends on the texts alone, so it is
    the same each time, and copies of a text count once. Rows with a null or empty text or a null language teach nothing.
    """
    known = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    known = known.filter("lang is not null and length(text) > 2")
    digest = F.xxhash64("text").alias("digest")
    distinct = known.groupBy("lang").agg(F.approx_count_distinct(digest)).collect()  # one row for each language
    none = np.zeros((FEATURES, 0), np.float32)
    if len(distinct) < 2:
        return LanguageModel([r[0] for r in distinct], np.zeros((len(distinct), 0)), none, none[0], np.zeros((len(distinct), 0)))
    share = F.create_map(*[F.lit(x) for lang, n in distinct for x in (lang, min(1.0, rows / len(distinct) / n))])
    draw = F.col("digest").bitwiseAND((1 << 40) - 1) / float(1 << 40)
    drawn = known.withColumn("digest", digest).filter(draw < share[F.col("lang")])
    drawn = drawn.groupBy("lang", "digest").agg(F.any_value("text").alias("text")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                features, first = _features(chunk)
                parts = [np.bincount(features[a:b], minlength=FEATURES) / (b - a) for a, b in zip(first, first[1:])]
                found = pa.array([(p * _SCALE).astype("<f4").tobytes() for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, chunk.n), found], names=["lang", "shares"])

    sample = drawn.mapInArrow(count, "lang string, shares binary").toArrow()
    texts = np.frombuffer(b"".join(sample["shares"].to_pylist()), "<f4").reshape(-1, FEATURES)
    languages = sorted(set(sample["lang"].to_pylist()))
    place = {k: i for i, k in enumerate(languages)}
    return _train(texts, np.array([place[x] for x in sample["lang"].to_pylist()]), languages)


def identify_languages(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", unsure: float = 0.7
) -> DataFrame:
    """For each row: doc_id, lang_pred, score (0 to 1) and ambiguous (the score is under ``unsure``).

    A text without a letter, or null, is ``und`` with score 0, and so is all if no language was
    learned. Whole texts are read, and nothing but the text counts; repeated rows agree.
    """
    kept = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {kept.schema[0].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                features, first = _features(chunk)
                outputs = np.tile(model.bias.astype(np.float64), (chunk.n, 1))
                for j in range(outputs.shape[1]):
                    sums = np.concatenate([[0], np.cumsum(np.ascontiguousarray(model.weights[:, j])[features], dtype=np.float64)])
                    outputs[:, j] += _SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
                share = model.likelihood(outputs) if len(names) > 1 else np.zeros((chunk.n, 1))
                best, score = share.argmax(axis=1), share.max(axis=1)
                letters = np.concatenate([[0], np.cumsum(_LETTER[chunk.data])])[chunk.bounds]
                texts = batch.column(1).slice(chunk.first, chunk.n)
                for i in np.flatnonzero(np.diff(letters) == 0):
                    if not any(c.isalpha() for c in texts[i].as_py() or ""):
                        best[i], score[i] = len(names) - 1, 0.0
                found = [pa.array(names[best], pa.string()), pa.array(score), pa.array(score < unsure)]
                ids = batch.column(0).slice(chunk.first, chunk.n)
                yield pa.RecordBatch.from_arrays([ids, *found], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return kept.mapInArrow(identify, schema)
