"""Exact nearest neighbours by inner product, one term at a time.

Components are the terms of an inverted index. A query visits the postings of its non-zero
components only, and adds each one's weighted column to a dense array of scores. The best of
each block of candidates are selected there, and merged for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantized(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector, or a component, is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, terms: int) -> np.ndarray:
    """A row for each vector, ended with zeros."""
    vectors = vectors.combine_chunks()
    size = np.asarray(pa.compute.list_value_length(vectors))
    out = np.zeros((len(vectors), terms), dtype=np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = np.asarray(vectors.flatten())
    return out


def best_of_block(query: np.ndarray, postings: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of the k best candidates, ties to the first; ``postings`` has a row for each term."""
    scores = np.zeros(postings.shape[1], dtype=np.int64)
    for term in np.flatnonzero(query):
        scores += query[term] * postings[term]
    places = np.flatnonzero(allowed)
    scores = scores[places]
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
        places, scores = places[chosen], scores[chosen]
    return places, scores


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    query_block: int = 4096,
    vector_block: int = 16384,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` highest inner products of each query
    with all vectors but its own; ties go to the smaller vec_id.

    Components are quantized first (see ``quantized``); vectors that can't be take no part, nor do
    rows with a null vec_id. A vector that is shorter than another counts as ended with zeros.
    Repeated rows count once. If vectors share a vec_id, they don't match each other, and the
    highest score stands. Every query meets every vector, in tiles of bounded size.
    """

    def terms(df: DataFrame) -> DataFrame:
        found = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), quantized(F.col(f"`{vector}`")).alias("terms"))
        return found.filter("id is not null and terms is not null").distinct()

    asked, given = terms(queries), terms(vectors)
    rows, columns = 1 + asked.count() // query_block, 1 + given.count() // vector_block

    def deal(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # An int like the other number of a tile: equal numbers of two types hash to different partitions.
        block = F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "terms", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(given):
            given = given.sort_by("id")
            longest = max(pa.compute.max(pa.compute.list_value_length(t["terms"])).as_py() for t in (asked, given))
            postings = np.ascontiguousarray(_matrix(given["terms"], longest).T)
            ids = np.asarray(given["id"])
            for name, query in zip(np.asarray(asked["id"]), _matrix(asked["terms"], longest)):
                places, scores = best_of_block(query, postings, ids != name, k)
                out["query_id"].append(np.full(len(places), name))
                out["vec_id"].append(ids[places])
                out["score"].append(scores)
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *x]) for c, x in out.items()})

    left = deal(asked, "row", rows, "column", columns).groupBy("row", "column")
    right = deal(given, "column", columns, "row", rows).groupBy("row", "column")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
