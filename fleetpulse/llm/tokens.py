"""Fast encoding of many texts with a byte-level BPE tokenizer of the ``tokenizers`` library.

Such a tokenizer never joins bytes across a single white-space character between two others,
so a text can be cut there and each distinct piece encoded once. Corpora repeat their words,
and most pieces are then looked up instead of encoded.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_PIECES = 500_000  # kept in each Python worker, in about 100 MB
SLICE_BYTES = 1 << 21  # of text to encode at once
_OTHER_SPACE = re.compile(r"[^\S \n]|\0")
_CUT = re.compile(r"(?<=\S)(?=\s\S)")
_WORD = re.compile(r" ?(?!<\|)\S(?:(?!<\|)\S)*")


def _is_plain(text: str) -> bool:
    """Whether the only white space is single spaces and line breaks between words."""
    if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[:1].isspace() or text[-1:].isspace():
        return False
    return "\0" not in text and "\t" not in text and "\r" not in text if text.isascii() else not _OTHER_SPACE.search(text)


def _is_word(piece: str) -> bool:
    return piece[1:].isalnum() and (piece[0] == " " or piece[0].isalnum()) or bool(_WORD.fullmatch(piece))


def _texts(pieces: pa.LargeStringArray) -> list[str]:
    """The pieces, none of which holds a null character, as one text that is cut again: much faster than one by one."""
    if not len(pieces):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), pa.scalar("\0", pieces.type))
    return joined[0].as_py().split("\0")


class PieceEncoder:
    """Encodes texts to arrays of unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._break = self._encode(["\n"])[0]
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        #: bytes that an id needs
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces. Those used lately stay known; of the others, the older half is dropped."""
        found = list(map(self._ids.get, pieces))
        new = []
        for i, ids in enumerate(found):
            if ids is None:
                if pieces[i] in self._older:
                    found[i] = self._ids[pieces[i]] = self._older[pieces[i]]
                else:
                    new.append(i)
        texts = [pieces[i] for i in new]
        encoded = self._encode_pieces(texts)
        self._ids.update(zip(texts, encoded))
        for i, ids in zip(new, encoded):
            found[i] = ids
        if len(self._ids) > MOST_PIECES // 2:
            self._ids, self._older = {}, self._ids
        return found

    def _encode_pieces(self, new: list[str]) -> list[bytes]:
        # Short pieces are encoded many at a time, with line breaks between them, which become ids of their own.
        found = [b""] * len(new)
        words, rest = [], []
        for i, piece in enumerate(new):
            (words if len(self._break) == 1 and _is_word(piece) else rest).append(i)
        for at in range(0, len(words), 50):
            part = words[at : at + 50]
            ids = self._encode(["\n".join([new[i] for i in part])])[0]
            ends = np.append(np.flatnonzero(ids == self._break[0]), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for i, end in zip(part, ends.tolist(), strict=True):
                found[i] = data[start:end]
                start = end + 4
        for i, ids in zip(rest, self._encode([new[i] for i in rest])):
            found[i] = ids.tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._encode_by_pieces(texts)
        # Arrow would keep what the pieces took, many times the size of the texts, for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        return found

    def _encode_by_pieces(self, texts: list[str]) -> list[np.ndarray]:
        marked = [
            t.replace(" ", "\0 ").replace("\n", "\0\n\0") if _is_plain(t) else None if "\0" in t else "\0".join(_CUT.split(t))
            for t in texts
        ]
        cut = pc.split_pattern(pa.array([m or "" for m in marked], pa.large_string()), "\0")
        pieces = cut.flatten().dictionary_encode()
        ids = pa.array(self._learn(_texts(pieces.dictionary)), pa.large_binary()).take(pieces.indices)
        # The ids of all pieces now lie one after the other, in the order of the texts.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, dtype="<i8")[cut.offsets.to_numpy()] // 4
        data = np.frombuffer(data or b"", dtype="<u4", count=int(ends[-1]))
        found = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return [self._encode([t])[0] if m is None else f for t, m, f in zip(texts, marked, found)]


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks with what it has learned."""
    return PieceEncoder(path)
