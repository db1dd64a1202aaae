"""Near-duplicate texts: the exact Jaccard self-join of their sets of word shingles.

Texts with equal sets become one node. Each node has a sketch and a bitmap signature with one
hashed bit for each shingle. An entry of the sketch names the set's first shingles in three
pseudorandom orders. Nodes of similar size with an entry in common meet in a tile, which is
named by the entry and a band of sizes. The number of bits in which two signatures differ
bounds the overlap of their sets from above; only pairs that may reach the threshold have
their sorted sets intersected.

Two sets of similarity s agree on an entry with probability s ** 3. For 0.75 and the default of
30 entries, they agree on none with a chance of 7e-8; more similar sets are missed more rarely.
Sets that only share a passage seldom meet. No tile is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.textbytes import LOWER, Chunk, SpanHashes, mix, text_chunks, words_of
from fleetpulse.session import bound_batches, checkpoint_root

SIGNATURE_WORDS = 16  # of 64 bits
ORDERS = 3  # for each entry of a sketch
MOST_BROADCAST = 500_000  # rows of two longs; more are joined by a shuffle
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, one text after the other,
    and where each text's begin. A text with fewer words than ``size`` is one shingle."""
    chunk = chunk._replace(data=LOWER[chunk.data])
    words = words_of(chunk)
    hashes = SpanHashes(chunk.data).of(words.start, words.end)
    counts = np.diff(words.first)
    left = words.first[1:][words.text] - np.arange(len(hashes))  # words from here to the end of the text
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        ahead = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])
        total = total * _STEP + np.where(left > k, ahead, np.uint64(0))
    use = left >= np.minimum(size, counts[words.text])
    text, total = words.text[use], mix(total[use])
    by = np.argsort(total)
    by = by[np.argsort(text[by].astype(np.uint16 if chunk.n < 65536 else np.int64), kind="stable")]
    text, total = text[by], total[by]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return total[new], np.searchsorted(text[new], np.arange(chunk.n + 1))


def _set_digests(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ _STEP), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def set_sketches(sets: np.ndarray, first: np.ndarray, entries: int) -> np.ndarray:
    """A row for each set, with a number for each entry. Those of an empty set mean nothing."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, (entries, ORDERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(first) - 1, entries), dtype=np.uint64)
    ordered = np.full(len(sets) + 1, np.iinfo(np.uint64).max)  # one more, where an empty set may begin
    for i, row in enumerate(factors):
        for factor in row:
            np.multiply(sets, factor, out=ordered[:-1])
            out[:, i] = mix(out[:, i] * _STEP + np.minimum.reduceat(ordered, first[:-1]))
    return out.view(np.int64)


def describe_sets(docs: DataFrame, doc_id: str, text: str, size: int, sketch: int) -> DataFrame:
    """For each row: doc_id, node (the name of its shingle set), n_shingles, sketch and signature."""
    kept = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {kept.schema[0].dataType.simpleString()}, node long, n_shingles long, "
    schema += "sketch array<long>, " + ", ".join(f"s{i} long" for i in range(SIGNATURE_WORDS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sets, first = shingle_sets(chunk, size)
                n = np.diff(first)
                bits = np.zeros((chunk.n, SIGNATURE_WORDS * 64), dtype=bool)
                bits[np.repeat(np.arange(chunk.n), n), (sets >> np.uint64(20)).astype(np.int64) % bits.shape[1]] = True
                signature = np.packbits(bits, axis=1).view(np.int64)
                entries = pa.array(set_sketches(sets, first, sketch).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.n),
                        pa.array(_set_digests(sets, first)),
                        pa.array(n.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(chunk.n + 1, dtype=np.int32) * sketch), entries),
                        *[pa.array(np.ascontiguousarray(x)) for x in signature.T],
                    ],
                    names=["doc_id", "node", "n_shingles", "sketch", *[f"s{i}" for i in range(SIGNATURE_WORDS)]],
                )

    return kept.mapInArrow(describe, schema)


def _may_link(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and signatures allow two sets to reach the threshold."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(
        (F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SIGNATURE_WORDS)), F.lit(0)
    )
    # overlap / union >= t needs overlap >= t / (1 + t) * (n + m), and overlap <= (n + m - differ) / 2
    most = (n + m - differ) * (1 + threshold) >= 2 * threshold * (n + m) - 1e-6
    return (F.least(n, m) >= threshold * F.greatest(n, m) - 1e-6) & most


def overlaps(a: pa.Array, b: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """For each pair of texts: the names of their sets, the number of shingles of both, and how many they share."""
    n = len(a)
    sets, first = [], [0]
    for chunk in text_chunks(pa.chunked_array([a, b]).combine_chunks()):
        found, at = shingle_sets(chunk, size)
        sets.append(found)
        first.extend((at[1:] + first[-1]).tolist())
    sets, first = np.concatenate(sets), np.array(first)
    names, count = _set_digests(sets, first), np.diff(first)
    parts = np.split(sets, first[1:-1])
    shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(parts[:n], parts[n:])]
    return names[:n], names[n:], count[:n] + count[n:], np.array(shared)


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b: nodes) whose sets reach the threshold, checkpointed.

    ``docs`` (doc_id, text) has the texts, ``nodes`` says in which row to find each set."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.select("node", F.col("doc_id").alias("of")).join(wanted, "node").checkpoint()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))).select("node", "text")
    both = pairs.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a")
    both = both.join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                a, b, total, shared = overlaps(part.column(2), part.column(3), size)
                near = shared >= threshold * (total - shared) - 1e-9
                near &= (a == np.asarray(part.column(0))) & (b == np.asarray(part.column(1)))  # rows may share a doc_id
                yield part.select(["a", "b"]).filter(pa.array(near))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long").checkpoint()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.75, sketch: int = 30
) -> DataFrame:
    """For each row: doc_id, n_shingles, and component_id, the smallest doc_id that links lead to.

    Two texts link when their sets of ``size``-word shingles (A-Z in lower case) have a Jaccard
    similarity of ``threshold`` or more. A text without words, or null, has an empty set and
    links with nothing, not even with another empty one. Rows with equal sets are linked, so
    repeated rows share a component. Null doc_ids take part, and never name a component that
    has another doc_id.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = describe_sets(docs, doc_id, text, size, sketch).checkpoint()
    signature = [f"s{i}" for i in range(SIGNATURE_WORDS)]
    marks = ["n_shingles", "sketch", *signature]
    one = rows.filter("n_shingles > 0").groupBy("node")
    nodes = one.agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in marks]).checkpoint()

    # Sets that may link differ by one band at most: each node enters the tiles of its own and, as a guest, the next.
    band = F.floor(F.log("n_shingles") / math.log(1 / threshold) + 1e-9)
    seats = nodes.select("node", band.alias("band"), F.posexplode("sketch").alias("entry", "value"))
    seats = seats.withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1))))
    seats = seats.select("node", "entry", "guest", F.xxhash64("entry", "value", F.col("band") + F.col("guest")).alias("tile"))
    pivots = seats.groupBy("tile").agg(F.min("node").alias("pivot"), F.max("node").alias("last"), F.min("guest").alias("guests"))
    pivots = pivots.filter("pivot < last and guests = 0").select("tile", "pivot")  # guests alone meet in their own band
    seats = seats.join(pivots, "tile").checkpoint()

    # First all against the pivots of their tiles, which joins most groups of copies ...
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    marks = nodes.drop("doc_id", "sketch")
    pairs = seats.filter("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(marks.alias("p"), F.col("a") == F.col("p.node")).join(marks.alias("q"), F.col("b") == F.col("q.node"))
    pairs = pairs.filter(_may_link("p", "q", threshold)).select("a", "b").checkpoint()
    links = _links(texts, nodes, pairs, size, threshold)

    # ... then, in tiles that still hold several components, whatever is not in the pivot's against the rest.
    joined = connected_components(links)
    seats = seats.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    home = F.max(F.when(F.col("node") == F.col("pivot"), F.col("component"))).alias("home")
    apart = seats.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), home)
    seats = seats.join(apart.filter("low < high").select("tile", "home"), "tile")
    # Of an entry, half the bits tell here whether two nodes agree on it.
    short = F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch")
    seats = seats.checkpoint().join(nodes.select("node", "n_shingles", short, *signature), "node")
    met = F.col("p.tile") == F.col("q.tile")
    new = (F.col("p.component") != F.col("q.component")) & (F.col("q.node") != F.col("q.pivot"))
    once = (F.col("q.component") == F.col("q.home")) | (F.col("p.node") < F.col("q.node"))
    # Each pair comes from one tile: that of the first entry on which it agrees, where one of them is no guest.
    agree = F.array_position(F.zip_with("p.sketch", "q.sketch", lambda x, y: x == y), True)
    here = (F.least("p.guest", "q.guest") == 0) & _may_link("p", "q", threshold) & (agree == F.col("p.entry") + 1)
    more = seats.filter("component <> home").alias("p").join(seats.alias("q"), met & new & once & here)
    more = more.select(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).checkpoint()
    more = _links(texts, nodes, more, size, threshold)
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))

    named = nodes.select("node", "doc_id").join(joined, "node", "left")
    named = named.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    found = rows.select("doc_id", "node", "n_shingles").join(named, "node", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))
