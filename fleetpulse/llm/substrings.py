"""Removing passages that occur earlier in a corpus, byte by byte and exactly.

A byte goes if some string of ``width`` bytes around it also starts earlier. Sorting all
suffixes of a corpus would settle that, but needs many times its size. So each string of
``width`` bytes is filed under its anchor, the ``anchor`` bytes in it with the smallest hash:
equal strings have equal anchors at equal places. The neighbourhoods of repeated anchors are
short texts that line up, and only those are sorted: column by column from the right, one
symbol of each text a round, updating the order of the suffixes and the common prefixes of
neighbours (``repeated_windows``). Suffixes with a common prefix of ``width`` are equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import Chunk, SpanHashes, text_chunks
from fleetpulse.session import checkpoint_root

BUCKET_BYTES = 16 << 20
_LAST = np.iinfo(np.int64).max  # stands for a null doc_id
# A stretch of windows in one long: start (34 bits), further windows (7), anchor offset (7). Its text is named by
# doc_id and ``own``, 64 hashed bits of the text, since texts may share a doc_id or have none.
_START, _MORE = 14, 7


def pack_places(start: np.ndarray, more: np.ndarray, offset: np.ndarray) -> np.ndarray:
    return (start << _START) | (more << _MORE) | offset


def unpack_places(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> _START, (place >> _MORE) & 127, place & 127


def anchored_stretches(chunk: Chunk, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Consecutive windows with one anchor: text, place, hash of the anchor, hash of all their bytes."""
    n, w = len(chunk.data), width - anchor + 1
    hashes = SpanHashes(chunk.data)
    texts = np.flatnonzero(np.diff(chunk.bounds) >= width)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n - anchor + 1)
    grams = hashes.of(at, at + anchor)
    low = np.uint64((1 << int(n).bit_length()) - 1)
    best = (grams & ~low) | at.astype(np.uint64)  # among equal ones the leftmost
    span = 1
    while span * 2 <= w:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    best = np.minimum(best[: len(best) - (w - span)], best[w - span :])
    valid = np.zeros(n + 1, dtype=np.int32)
    valid[chunk.bounds[texts]] += 1
    valid[chunk.bounds[texts + 1] - width + 1] -= 1
    start = np.flatnonzero(np.cumsum(valid))
    found = (best[start] & low).astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 0) | (np.diff(start) != 1)]))
    last = start[np.concatenate([head[1:], [len(start)]]) - 1]
    first, found = start[head], found[head]
    text = np.searchsorted(chunk.bounds, first, side="right") - 1
    place = pack_places(first - chunk.bounds[text], last - first, found - first)
    return text, place, grams[found], hashes.of(first, last + width) + (found - first).astype(np.uint64)


def _later_copies(key: np.ndarray, whole: np.ndarray, doc: np.ndarray, own: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (key, whole, doc, own, place), and in that order whether a row repeats an earlier one's bytes."""
    by = np.lexsort((place, own, doc, whole, key))
    new = np.ones(len(by), dtype=bool)
    new[1:] = (key[by][1:] != key[by][:-1]) | (whole[by][1:] != whole[by][:-1])
    first = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))] if len(by) else by
    return by, (doc[by] != doc[first]) | (own[by] != own[first]) | (place[by] != place[first])


def repeated_windows(symbols: np.ndarray, group: np.ndarray, age: np.ndarray, width: int) -> np.ndarray:
    """For aligned texts, which windows of ``width`` symbols occur in an older text of the group.

    ``symbols`` has a row for each text, ``group`` is ascending, and ``age`` is smaller for
    older texts. Entry (i, c) of the result tells of the window of text i that starts in
    column c. The suffixes that start in a column are kept in sorted order with the common
    prefix of each with its predecessor; a round puts one symbol before each of them.
    """
    m, columns = symbols.shape
    order, common = np.arange(m), np.zeros(m + 1, dtype=np.int32)
    found = np.zeros((m, max(0, columns - width + 1)), dtype=bool)
    for c in range(columns - 1, -1, -1):
        key = group[order] * 512 + symbols[order, c]
        by = np.argsort(key, kind="stable")
        key, order = key[by], order[by]
        same = np.flatnonzero(key[1:] == key[:-1])
        longer = np.zeros(m + 1, dtype=np.int32)
        if len(same):
            between = np.stack([by[same] + 1, by[same + 1] + 1], axis=1).ravel()
            longer[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = longer
        if c < found.shape[1]:
            head = np.flatnonzero(common[:m] < width)
            oldest = np.minimum.reduceat(age[order], head)
            found[order, c] = age[order] > np.repeat(oldest, np.diff(np.concatenate([head, [m]])))
    return found


def _stretches(docs: DataFrame, width: int, anchor: int, buckets: int) -> DataFrame:
    """Packed stretches by bucket of their anchors. Copies within a chunk of texts are settled
    here, so a bucket gets each passage once from a chunk, however common it is."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "key", "whole", "doc", "own", "place", "settled"]
        for batch in batches:
            ids = np.asarray(batch.column(0).cast(pa.int64()).fill_null(_LAST))
            owns = np.asarray(batch.column(2))
            for chunk in text_chunks(batch.column(1)):
                text, place, grams, whole = anchored_stretches(chunk, width, anchor)
                if not len(text):
                    continue
                doc, own = ids[chunk.first + text], owns[chunk.first + text]
                key = (grams >> np.uint64(32)).astype(np.uint32)
                bucket = ((grams & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)
                by, copy = _later_copies(grams, whole, doc, own, place)
                rows = [(int(bucket[0]), b"", b"", *(x[by[copy]].tobytes() for x in (doc, own, place)), True)]
                by = np.sort(by[~copy])
                by = by[np.argsort(bucket[by], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[by])) + 1
                for part in np.split(by, cuts):
                    arrays = (x[part].tobytes() for x in (key, whole, doc, own, place))
                    rows.append((int(bucket[part[0]]), *arrays, False))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)

    return docs.mapInArrow(file, "bucket long, key binary, whole binary, doc binary, own binary, place binary, settled boolean")


def _repeated(table: pa.Table) -> pa.Table:
    """Stretches whose anchor occurs again: ``copy`` if all their bytes occur earlier."""

    def joined(name: str, settled: bool, kind: type) -> np.ndarray:
        rows = table.filter(table["settled"] if settled else pa.compute.invert(table["settled"]))
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)

    done = [joined(name, True, np.int64) for name in ("doc", "own", "place")]
    key, whole = joined("key", False, np.uint32), joined("whole", False, np.uint64)
    doc, own, place = (joined(name, False, np.int64) for name in ("doc", "own", "place"))
    by = np.argsort(key, kind="stable")
    same = key[by][1:] == key[by][:-1]
    by = by[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(by) else by
    key, whole, doc, own, place = key[by], whole[by], doc[by], own[by], place[by]
    by, copy = _later_copies(key, whole, doc, own, place)
    key, whole, doc, own, place = key[by], whole[by], doc[by], own[by], place[by]
    # An original is compared further only if other bytes surround the same anchor elsewhere.
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    mixed = whole != (whole[heads][group] if len(heads) else whole)
    use = copy | (np.bincount(group[mixed], minlength=len(heads))[group] > 0)
    bucket = table["bucket"][0].as_py()
    return pa.table(
        {
            "doc": np.concatenate([done[0], doc[use]]),
            "own": np.concatenate([done[1], own[use]]),
            "place": np.concatenate([done[2], place[use]]),
            "key": np.concatenate([np.zeros(len(done[0]), np.int64), key[use].astype(np.int64) | (bucket << 32)]),
            "copy": np.concatenate([np.ones(len(done[0]), bool), copy[use]]),
        }
    )


def _with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Each document with the list of what ``rows`` say of its doc_id and text."""
    told = F.struct(*[c for c in rows.columns if c not in ("doc", "own")])
    lists = rows.groupBy("doc", F.col("own").alias("_own")).agg(F.collect_list(told).alias("found"))
    return docs.join(lists, (F.coalesce("doc_id", F.lit(int(_LAST))) == F.col("doc")) & (F.col("own") == F.col("_own")), how)


def _found(batch: pa.RecordBatch, chunk: Chunk) -> tuple[np.ndarray, pa.StructArray]:
    """The text of each entry of the lists in column ``found``, and the entries."""
    lists = batch.column(batch.schema.get_field_index("found")).slice(chunk.first, chunk.n)
    text = np.repeat(np.arange(chunk.n), np.asarray(pa.compute.list_value_length(lists).fill_null(0)))
    return text, lists.flatten()


def _segments(docs: DataFrame, width: int) -> DataFrame:
    """The bytes of each listed stretch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                text, rows = _found(batch, chunk)
                start, more, _ = unpack_places(np.asarray(rows.field("place")))
                start, size = chunk.bounds[text] + start, more + width
                ends = np.concatenate([[0], np.cumsum(size)])
                flat = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
                data = pa.py_buffer(np.ascontiguousarray(chunk.data[flat]))
                segment = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), data])
                doc = batch.column(0).slice(chunk.first, chunk.n).cast(pa.int64()).fill_null(_LAST).take(pa.array(text))
                own = batch.column(2).slice(chunk.first, chunk.n).take(pa.array(text))
                arrays = [doc, own, rows.field("place"), rows.field("key"), segment]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "own", "place", "key", "segment"])

    return docs.mapInArrow(cut, "doc long, own long, place long, key long, segment binary")


def _compare(width: int, anchor: int):
    """Stretches of windows that occur in an older segment around the same anchor."""

    def compare(table: pa.Table) -> pa.Table:
        names = np.stack([np.asarray(table[c]) for c in ("key", "doc", "own", "place")])
        by = np.lexsort(names[::-1])
        again = (names[:, by[1:]] == names[:, by[:-1]]).all(axis=0)  # from repeated rows
        by = by[np.concatenate([[True], ~again])]
        key, doc, own, place = names[:, by]
        start, more, offset = unpack_places(place)
        segments = table["segment"].combine_chunks().take(pa.array(by))
        _, ends, data = segments.buffers()
        ends = np.frombuffer(ends, np.int32)[segments.offset : segments.offset + len(key) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        middle, m = width - anchor, len(key)
        symbols = np.zeros((m, middle + width), dtype=np.uint16)  # 0 where a segment has no byte
        size = np.diff(ends)
        row = np.repeat(np.arange(m), size)
        symbols[row, np.arange(len(data)) - np.repeat(ends[:-1] - ends[0], size) + (middle - offset)[row]] = data + np.uint16(1)
        group = np.cumsum(np.concatenate([[0], np.diff(key) != 0]))
        again = repeated_windows(symbols, group, np.arange(m), width)
        column = np.arange(again.shape[1]) - (middle - offset)[:, None]
        again &= (column >= 0) & (column <= more[:, None])
        edges = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        i, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        place = pack_places(start[i] + first - (middle - offset)[i], last - first, np.zeros_like(i))
        return pa.table({"doc": doc[i], "own": own[i], "place": place})

    return compare


def remove_earlier_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 100, anchor: int = 24
) -> DataFrame:
    """For each row: doc_id, n_bytes, removed (its spans: start and length) and kept (the bytes left).

    A byte is removed if a string of ``width`` bytes that covers it also starts earlier: in a
    row with a smaller (integer) doc_id, or before it in the same text. Strings are judged on
    the texts as given and never cross rows. A null text is empty. Null doc_ids come last.
    Rows with the same doc_id and text count as one document, and get the same result; texts
    that differ but share a doc_id come in an order that depends on the texts alone.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    texts = texts.withColumn("own", F.xxhash64("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    filed = _stretches(texts, width, anchor, buckets).groupBy("bucket")
    found = filed.applyInArrow(_repeated, "doc long, own long, place long, key long, copy boolean").checkpoint()

    segments = _segments(_with_lists(texts, found.filter("not copy").select("doc", "own", "place", "key"), "inner"), width)
    segments = segments.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"))
    partly = segments.applyInArrow(_compare(width, anchor), "doc long, own long, place long")
    spans = found.filter("copy").select("doc", "own", "place").unionByName(partly)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                text, rows = _found(batch, chunk)
                start, more, _ = unpack_places(np.asarray(rows.field("place")))
                start = chunk.bounds[text] + start
                depth = np.bincount(start, minlength=len(chunk.data) + 1)
                depth -= np.bincount(start + more + width, minlength=len(chunk.data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
                before[chunk.bounds[:-1][chunk.bounds[:-1] < len(gone)]] = False
                first = np.flatnonzero(gone & ~before)
                stop = np.concatenate([~gone[1:], [True]]) if len(gone) else gone
                stop[chunk.bounds[1:][chunk.bounds[1:] > 0] - 1] = True
                length = np.flatnonzero(gone & stop) + 1 - first
                ends = np.searchsorted(first, chunk.bounds).astype(np.int32)
                own = chunk.bounds[np.searchsorted(chunk.bounds, first, side="right") - 1]
                spans = pa.StructArray.from_arrays([pa.array(first - own), pa.array(length)], names=["start", "length"])
                left = np.concatenate([[0], np.cumsum(~gone)])[chunk.bounds].astype(np.int32)
                data = pa.py_buffer(np.ascontiguousarray(chunk.data[~gone]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.n),
                        pa.array(np.diff(chunk.bounds)),
                        pa.ListArray.from_arrays(pa.array(ends), spans),
                        pa.Array.from_buffers(pa.binary(), chunk.n, [None, pa.py_buffer(left), data]),
                    ],
                    names=["doc_id", "n_bytes", "removed", "kept"],
                )

    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, n_bytes long, "
    schema += "removed array<struct<start: long, length: long>>, kept binary"
    return _with_lists(texts, spans, "left").mapInArrow(clean, schema)
