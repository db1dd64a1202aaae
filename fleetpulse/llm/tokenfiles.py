"""Token ids of documents in files from which single documents can be read.

A file holds a Zstandard frame for each document, with a checksum; then, in frames that other
readers skip, the documents' ids and a seek table (sizes and checksums of all frames), in the
layout of the seekable Zstandard format. Any Zstandard tool can decompress the whole file.

    frames | index: 0x184D2A50, size, id width, number of null doc_ids, doc_ids
           | table: 0x184D2A5E, size, (compressed, decompressed, checksum) of each frame, count, flags, 0x8F92EAB1
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import text_chunks
from fleetpulse.llm.tokens import SLICE_BYTES, encoder
from fleetpulse.session import bound_batches, checkpoint_root

_INDEX, _TABLE, _END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


def write_frames(out: BinaryIO, documents: Iterable[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Write (doc_id, ids) in the given order, null doc_ids first; return the numbers of documents and ids."""
    import xxhash
    import zstandard

    pack = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
    names, nulls, entries, total = [], 0, [], 0
    for name, ids in documents:
        data = ids.astype(f"<u{width}").tobytes()
        frame = pack.compress(data)
        out.write(frame)
        entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        nulls += name is None
        names.append(name or 0)
        total += len(ids)
    head = struct.pack("<BQ", width, nulls) + np.array(names, dtype="<i8").tobytes()
    out.write(struct.pack("<II", _INDEX, len(head)) + head)
    entries.append((8 + len(head), 0, 0))  # the index counts as a frame without content
    table = np.array(entries, dtype=_ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, _END)
    out.write(struct.pack("<II", _TABLE, len(table)) + table)
    return len(names), total


class TokenFile:
    """Reads documents by their place in a file, and decompresses nothing else."""

    def __init__(self, file: BinaryIO, size: int):
        import zstandard

        self._file, self._unpack = file, zstandard.ZstdDecompressor()
        file.seek(size - 9)
        count, _, mark = struct.unpack("<IBI", file.read(9))
        if mark != _END:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - count * _ENTRY.itemsize)
        entries = np.frombuffer(file.read(count * _ENTRY.itemsize), dtype=_ENTRY)
        self._at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
        file.seek(int(self._at[-2]) + 8)
        head = file.read(int(entries["packed"][-1]) - 8)
        self._width, nulls = struct.unpack_from("<BQ", head)
        names = np.frombuffer(head, dtype="<i8", offset=9)
        self.doc_ids = pa.array(names, mask=np.arange(len(names)) < nulls)
        self._entries = entries[:-1]
        #: ids in the file before each document, and in all
        self.starts = np.concatenate([[0], np.cumsum(self._entries["plain"], dtype=np.int64)]) // self._width

    def read(self, i: int) -> np.ndarray:
        """The ids of document i; raises an error if its checksum doesn't hold."""
        import xxhash

        self._file.seek(int(self._at[i]))
        data = self._unpack.decompress(self._file.read(int(self._entries["packed"][i])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._entries["check"][i]:
            raise ValueError(f"document {i} is damaged")
        return np.frombuffer(data, dtype=f"<u{self._width}")


def write_token_files(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Encode all rows in ascending order of their integer doc_id into files below ``folder``.

    Returns a row for each file: part, path, n_docs, n_tokens, and first_token (the number of ids
    in the files before it). ``folder`` must be reachable from all workers. ``tokenizer`` is the
    file of a byte-level BPE tokenizer (default: byte_bpe_50k.json in the folder TOKENIZER_DIR);
    ``end_id`` follows each document. A null text is empty, null doc_ids come first, repeated
    rows are written each, and an empty table gives no files. A task that runs again writes a
    new file; only the files returned count.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kept = kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for chunk in text_chunks(batch.column(1), SLICE_BYTES):
                    part = batch.slice(chunk.first, chunk.n)
                    found = encoder(path).encode([t or "" for t in part.column(1).to_pylist()])
                    for name, ids in zip(part.column(0).to_pylist(), found):
                        yield name, np.append(ids, np.uint32(end_id))

        part = TaskContext.get().partitionId()
        to = f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}.tokens.zst"
        store, place = fs.FileSystem.from_uri(to)
        documents = encoded()
        first = next(documents, None)
        if first is None:
            return
        store.create_dir(os.path.dirname(place), recursive=True)
        with store.open_output_stream(place, compression=None) as out:
            n_docs, n_tokens = write_frames(out, _chain(first, documents), encoder(path).width)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [to], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    files = kept.mapInArrow(write, "part long, path string, n_docs long, n_tokens long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files that ``write_token_files`` returned: doc_id, start (ids of all
    documents before it), n_tokens and ids (unsigned 32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    documents = TokenFile(file, file.size())
                    starts = documents.starts + before
                    for at in range(0, len(documents.doc_ids), 1000):
                        part = range(at, min(at + 1000, len(documents.doc_ids)))
                        ids = [documents.read(i).astype("<u4").tobytes() for i in part]
                        arrays = [documents.doc_ids[at : part.stop], starts[at : part.stop], np.diff(starts[at : part.stop + 1])]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, arrays), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"]
                        )

    # As many tasks as files: by size alone, Spark would put these short rows into one task.
    spread = files.select("path", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
