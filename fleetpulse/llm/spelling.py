"""Grouping words with their spelling variants: words that one changed, missing or extra character apart.

Two words are one edit apart if what they share at the start and at the end covers all but one
character of the longer one. To find all such pairs without comparing every word with every other,
each word is cut in thirds: an edit lies in one of them, and all around it is equal. Words that are
equal around a third form a tile. A tile's words are the rows of a padded matrix of code points,
and their pairs are compared all at once. Tiles of very many words are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

_WINDOWS = 3
_BLOCK = 2048  # words in a block of a split tile
_BIN = 100_000  # rows that one call compares, about
_PAIRS = 1 << 18  # pairs compared at once
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text: str = "text", pattern: str = r"[A-Za-zÀ-ÿ]+", shortest: int = 7) -> DataFrame:
    """word and n (its occurrences in all texts) for the runs of ``pattern`` with ``shortest`` characters or more.
    A to Z count as lower case. A null text has no words."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(pattern), F.lit(0))).alias("word"))
    found = found.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return found.groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame) -> DataFrame:
    """(word, n, size, window, tile, own, other): each word once for each third that an edit may lie in, as the
    longer (``size`` is its length) and as the shorter word of a pair, and in a split tile once for each block."""
    length = F.length("word")
    places = [
        F.struct((length + more).alias("size"), F.lit(j).alias("window"), F.floor((length + more) * j / _WINDOWS).cast("int").alias("start"),
                 (length + more - F.floor((length + more) * (j + 1) / _WINDOWS)).cast("int").alias("rest"))
        for more in (0, 1)
        for j in range(_WINDOWS)
    ]
    rows = words.select("word", "n", F.inline(F.array(*places)))
    around = F.xxhash64("size", "window", F.expr("left(word, start)"), F.expr("right(word, rest)"))
    rows = rows.select("word", "n", "size", "window", around.alias("tile"))
    large = rows.groupBy("tile").agg(F.count("*").alias("rows")).filter(F.col("rows") > _BLOCK)
    large = large.select(F.col("tile").alias("_tile"), F.ceil(F.col("rows") / _BLOCK).cast("int").alias("blocks"))
    rows = rows.join(large, F.col("tile") == F.col("_tile"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    return rows.select("word", "n", "size", "window", "tile", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))


def _same_tile(tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal numbers in ``tile``, which is sorted, some at a time."""
    rows = np.arange(len(tile))
    partners = np.searchsorted(tile, tile, side="right") - rows - 1
    before = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(tile):
        end = max(at + 1, int(np.searchsorted(before, before[at] + _PAIRS, side="right")) - 1)
        first = np.repeat(rows[at:end], partners[at:end])
        yield first, first + 1 + np.arange(len(first)) - (before[first] - before[at])
        at = end


def edits_apart(words: list[str], size: int, window: np.ndarray, tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``words`` in one tile (a sorted array of numbers) that are one edit apart, the longer one of
    ``size`` characters, with the edit in their ``window``; others have ``size`` or one less."""
    length = np.array([len(w) for w in words])
    codes = np.frombuffer("".join([w.ljust(size, "\0") for w in words]).encode("utf-32-le"), dtype="<u4").reshape(-1, size)
    if codes.max(initial=0) < 256:
        codes = codes.astype(np.uint8)
    ends = codes.copy()  # the same words, moved to the right edge
    short = length < size
    ends[short, 1:], ends[short, 0] = codes[short, :-1], 0
    for a, b in _same_tile(tile):
        long_enough = (length[a] == size) | (length[b] == size)
        a, b = a[long_enough], b[long_enough]
        shortest = np.minimum(length[a], length[b])
        differ = codes[a] != codes[b]
        prefix = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), size), shortest)
        differ = (ends[a] != ends[b])[:, ::-1]
        suffix = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), size), shortest)
        inside = (prefix >= window[a] * size // _WINDOWS) & (prefix < (window[a] + 1) * size // _WINDOWS)
        near = (prefix + suffix >= size - 1) & (prefix < size) & inside & (window[a] == window[b])
        yield a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two different words that are one edit apart, both ways round. ``words`` has a
    row for each word, with its count ``n``."""
    bins = 1 + 2 * _WINDOWS * words.count() // _BIN
    low, high = F.least("own", "other"), F.greatest("own", "other")
    rows = _tiles(words).withColumn("bin", F.pmod(F.xxhash64("tile", low, high), F.lit(bins)))

    def compare(rows: pa.Table) -> pa.Table:
        word, n = np.array(rows["word"].to_pylist(), dtype=object), np.asarray(rows["n"])
        size, window, tile, own, other = (np.asarray(rows[c]) for c in ("size", "window", "tile", "own", "other"))
        order = np.lexsort((np.maximum(own, other), np.minimum(own, other), tile, size))
        parts = np.stack([tile, np.minimum(own, other), np.maximum(own, other)])[:, order]
        number = np.cumsum(np.concatenate([[True], (parts[:, 1:] != parts[:, :-1]).any(axis=0)])[: len(order)])
        left, right = [], []
        for at in np.split(np.arange(len(order)), np.flatnonzero(np.diff(size[order])) + 1):
            if len(at):
                rows_at = order[at]
                for a, b in edits_apart(word[rows_at].tolist(), int(size[rows_at[0]]), window[rows_at], number[at]):
                    a, b = rows_at[a], rows_at[b]
                    met = (own[a] == other[b]) & (other[a] == own[b])  # pairs within a block meet in its own tile
                    left.append(a[met])
                    right.append(b[met])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({"word": pa.array(word[a], pa.string()), "near": pa.array(word[b], pa.string()), "near_n": n[b]})

    return rows.groupBy("bin").applyInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends. Each round doubles the steps taken; counts grow
    along a chain, so it has no loop and few steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("_via"), F.col("root").alias("_further"))
        ahead = roots.join(further, F.col("root") == F.col("_via"), "left").checkpoint()
        if ahead.filter("_further is not null").isEmpty():
            return roots
        roots = ahead.select("word", F.coalesce("_further", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """A row for each word of ``shortest`` characters or more that occurs ``fewest`` times or more: word, n, n_near
    (words one edit away), form and form_n (the most frequent of them, ties to the first in code-point order, if it
    occurs ``times`` times as often; else null) and root (the end of the chain of forms; the word itself if none).

    See ``count_words`` for what a word is. Whole texts count, and repeated rows count each.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text, shortest=shortest).filter(F.col("n") >= fewest).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left").drop("_word")
    usual = -F.col("best.n") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    ).checkpoint()
    roots = _roots(found.filter("form is not null")).withColumnRenamed("word", "_word")
    found = found.join(roots, F.col("word") == F.col("_word"), "left")
    return found.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
