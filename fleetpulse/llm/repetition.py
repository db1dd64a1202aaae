"""Quality rules on how much a text repeats itself, from its suffix array.

The suffix array of a text's words lists its suffixes in sorted order; neighbours share the
longest common prefixes. The intervals of that prefix array are the text's maximal repeated
passages. A text is rejected if the union of their occurrences covers too much of it, or if
one repeated passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import IS_SPACE, Chunk, SpanHashes, Words, per_text, text_chunks, words_of
from fleetpulse.session import bound_batches

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, n_covered long"
)


def suffix_array(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of several texts at once, and each one's common prefix with the one before it.

    ``symbols`` are the texts' symbols one after the other, ``text`` the (ascending) text of
    each. Suffixes end with their text, and those of different texts share nothing. By prefix
    doubling: a round sorts only the suffixes that are still tied, by their next symbols.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, codes = np.unique(symbols, return_inverse=True)
    key = text.astype(np.int64) * n + codes
    order = np.argsort(key, kind="stable")
    ranks = np.zeros(n + 1, dtype=np.int64)  # the last entry stands for the end
    ranks[n] = -1
    head = np.concatenate([[True], np.diff(key[order]) != 0])
    ranks[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    levels, width = [ranks.copy()], 1
    while not head.all():
        tied = np.flatnonzero(~(head & np.concatenate([head[1:], [True]])))
        at = order[tied]
        follow = np.minimum(at + width, n)
        same = (follow < n) & (text[np.minimum(follow, n - 1)] == text[at])
        key = ranks[at] * (n + 1) + np.where(same, ranks[follow] + 1, 0)
        by = np.argsort(key, kind="stable")
        key, at = key[by], at[by]
        order[tied] = at
        head[tied] = np.concatenate([[True], np.diff(key) != 0])
        ranks[at] = np.maximum.accumulate(np.where(head[tied], tied, 0))
        levels.append(ranks.copy())
        width *= 2
    common = np.zeros(n, dtype=np.int64)
    pairs = np.flatnonzero(np.concatenate([[False], levels[0][order[1:]] == levels[0][order[:-1]]]))
    a, b = order[pairs - 1], order[pairs]
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][a] == levels[k][b]
        a, b = np.where(same, np.minimum(a + (1 << k), n), a), np.where(same, np.minimum(b + (1 << k), n), b)
    common[pairs] = b - order[pairs]
    return order, common


def repeat_lengths(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that its text holds twice."""
    order, common = suffix_array(symbols, text)
    out = np.zeros(len(symbols), dtype=np.int64)
    out[order] = np.maximum(common, np.concatenate([common[1:], [0]])) if len(common) else common
    return out


def covered(length: np.ndarray) -> np.ndarray:
    """Which positions lie in a span; ``length[i]`` is that of the span from i, 0 for none."""
    reach = np.maximum.accumulate(np.arange(len(length)) + length) if len(length) else length
    return reach > np.arange(len(length))


def _dup_lines(chunk: Chunk, hashes: SpanHashes, words: Words) -> np.ndarray:
    breaks = np.flatnonzero(chunk.data == 10)
    start = np.unique(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    start = start[start < len(chunk.data)]
    text = np.searchsorted(chunk.bounds, start, side="right") - 1
    end = np.concatenate([start[1:], [len(chunk.data)]])
    end = end - ((end > start) & (chunk.data[end - 1] == 10))
    full = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end, text = start[full], end[full], text[full]
    lines = hashes.of(start, end)
    by = np.lexsort((lines, text))
    again = (np.diff(text[by]) == 0) & (lines[by][1:] == lines[by][:-1])
    return np.bincount(text[by][1:][again], minlength=chunk.n)


def measure_chunk(chunk: Chunk, window: int, least: int) -> list[np.ndarray]:
    """The MEASURES of each text of a chunk."""
    words = words_of(chunk)
    hashes = SpanHashes(chunk.data)
    length = repeat_lengths(hashes.of(words.start, words.end), words.text)
    points = (chunk.data & 0xC0) != 0x80
    longest = np.zeros(chunk.n, dtype=np.int64)
    np.maximum.at(longest, words.text, length)
    return [
        np.diff(words.first),
        per_text(points & ~IS_SPACE[chunk.data], chunk.bounds),
        per_text(_SYMBOL[chunk.data], chunk.bounds),
        _dup_lines(chunk, hashes, words),
        per_text(covered(np.where(length >= window, length, 0)), words.first),
        longest,
        per_text(covered(np.where(length >= least, length, 0)), words.first),
    ]


def measure_repetition(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = 8, least_words: int = 5,
) -> DataFrame:
    """The columns ``keep`` (default: all but the text) of every row, with its MEASURES.

    ``n_repeat_words`` counts the words in passages of ``window`` or more words that occur
    twice in the text, ``n_covered`` those in repeated passages of ``least_words`` or more,
    and ``longest_repeat`` is the length of the longest one; all occurrences count, also
    those that overlap. A null or empty text measures 0 everywhere. Rows are neither merged
    nor dropped; a column of ``keep`` must not have the name of a measure.
    """
    bound_batches(docs.sparkSession)
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    kept = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_measured_text"))
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]], MEASURES])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in MEASURES.split(", ")]
        for batch in batches:
            for chunk in text_chunks(batch.column(len(keep))):
                part = batch.slice(chunk.first, chunk.n)
                found = [pa.array(x.astype(np.int64)) for x in measure_chunk(chunk, window, least_words)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=[*keep, *names])

    return kept.mapInArrow(measure, schema)


def judge_repetition(
    measured: DataFrame,
    min_words: int = 20,
    max_window_share: float = 0.3,
    max_covered_share: float = 0.5,
    max_longest: int = 100,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_window_share`` of them in
    repeated windows. ``kept``: not so, no repeated passage of more than ``max_longest``
    words, and at most ``max_covered_share`` of the words in repeated passages.
    """
    n = F.col("n_words")
    failed = (n < min_words) | (F.col("n_repeat_words") > max_window_share * n)
    good = (F.col("longest_repeat") <= max_longest) & (F.col("n_covered") <= max_covered_share * n)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)
