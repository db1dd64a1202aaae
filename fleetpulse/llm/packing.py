"""Packing tokenized documents into sequences of fixed capacity, with almost no padding.

Harmonic packing sorts pieces into classes of 1/k of the capacity and fills each class's
sequences with k pieces. Documents may be cut, so the classes here are the halves: a document
gives full sequences, then one piece for each binary digit of what is left. A tail shorter than
the smallest half is not cut; tails of each length are a class of their own. Every worker fills
its own sequences; no row is moved.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import text_chunks
from fleetpulse.llm.tokens import SLICE_BYTES, encoder
from fleetpulse.session import bound_batches

_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


class SequenceFiller:
    """The open sequences of one worker, one for each class of pieces."""

    def __init__(self, worker: int, capacity: int, shortest: int):
        self._next = worker << 33
        self.capacity, self.shortest = capacity, shortest
        self._open: dict[int, list[tuple]] = {}

    def cut(self, total: int) -> Iterator[tuple[int, int]]:
        """(class, length) of the pieces of a document, in order."""
        for _ in range(total // self.capacity):
            yield self.capacity, self.capacity
        rest, size = total % self.capacity, self.capacity // 2
        while size >= self.shortest:
            if rest >= size:
                yield size, size
                rest -= size
            size //= 2
        if rest:
            yield rest, rest

    def add(self, size: int, piece: tuple) -> Iterator[tuple]:
        """Put a piece (doc_id, start, length, ...) into its class; the pieces of a sequence come out when it is full."""
        held = self._open.setdefault(size, [])
        held.append(piece)
        if len(held) == self.capacity // size:
            yield from self._close(held)
            held.clear()

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self._next, offset
            offset += piece[2]
        self._next += 1

    def finish(self) -> Iterator[tuple]:
        """Close what is open: equal pieces in sequences whose lengths are powers of two, other tails together."""
        mixed, length = [], 0
        for size, held in self._open.items():
            while held and size & (size - 1) == 0:
                n = 1 << (len(held).bit_length() - 1)
                yield from self._close(held[:n])
                del held[:n]
            for piece in held:
                if length + size > self.capacity:
                    yield from self._close(mixed)
                    mixed, length = [], 0
                mixed.append(piece)
                length += size
        self._open.clear()
        yield from self._close(mixed) if mixed else ()


def pack_sequences(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    capacity: int = 1024,
    shortest: int = 8,
    end_id: int = 0,
) -> DataFrame:
    """One row for each piece: doc_id, start (the document's ids before it), length, ids (unsigned
    32-bit, little-endian), doc_tokens, sequence_id, and offset in the sequence.

    ``tokenizer`` is the file of a byte-level BPE tokenizer (default: byte_bpe_50k.json in the
    folder TOKENIZER_DIR); ``end_id`` follows each document. ``capacity`` and ``shortest`` are
    powers of two. Each id of each row is in exactly one piece. A null or empty text is its end
    id alone; repeated rows are packed each; doc_id may be null and of any type. Sequence ids
    are unique, and depend on how Spark splits the input.
    """
    bound_batches(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {kept.schema[0].dataType.simpleString()}, start long, length long, ids binary, "
    schema += "doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = SequenceFiller(TaskContext.get().partitionId(), capacity, shortest)
        end = end_id.to_bytes(4, "little")

        def rows(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(_NAMES)
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.types[0]
            for chunk in text_chunks(batch.column(1), SLICE_BYTES):
                part, out = batch.slice(chunk.first, chunk.n), []
                found = encoder(path).encode([t or "" for t in part.column(1).to_pylist()])
                for name, ids in zip(part.column(0).to_pylist(), found):
                    data, start, total = ids.tobytes() + end, 0, len(ids) + 1
                    for size, length in filler.cut(total):
                        piece = (name, start, length, data[4 * start : 4 * (start + length)], total)
                        out.extend(filler.add(size, piece))
                        start += length
                yield rows(out, kind)
        yield rows(list(filler.finish()), kind)

    return kept.mapInArrow(pack, schema)
