"""Encoding and decoding with a BPE vocabulary of words, by proposing tokens and checking them.

Byte pair encoding joins neighbours in the order of its merge rules, one at a time. That order
only matters where tokens meet: a row of tokens is the right one if each token is what BPE makes
of its own text, and each two neighbours are what it makes of theirs. So the longest tokens that
fit are proposed from left to right, all neighbours of all new words are checked at once, and only
words that fail are joined rule by rule.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MOST_PIECES = 800_000  # kept in each Python worker, in about 160 MB
_PIECE = re.compile(r"[^ \t-\r]+")
_SPACE = re.compile(r"[ \t-\r]")
_ANY_SPACE = re.compile(r"\s")
_END = "\n"  # stands for the suffix of a word's last symbol; byte-level symbols have no line break
_NEVER = 1 << 40
_LONG = 50  # symbols of a word that is joined on its own


class WordEncoder:
    """Encodes texts as the ``tokenizers`` library does, for a byte-level BPE tokenizer that drops white
    space and marks the ends of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self._normalize, self._cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        #: whether plain letters are one word, in lower case, so that most pieces need no call of the library
        self._letters_join = [w for w, _ in self._cut(self._normalize(string.ascii_letters))] == [string.ascii_letters.lower()]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._between = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else re.compile("(?!)")
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self._ids = {name.removesuffix(suffix) + _END if name.endswith(suffix) else name: i for name, i in vocab.items()}
        self._longest = max(map(len, self._ids))
        self.names = [""] * (1 + max([*vocab.values(), *self._added.values()]))
        for name, i in [*vocab.items(), *self._added.items()]:
            self.names[i] = name
        self._read_rules([(vocab[a], vocab[b], vocab[a + b]) for a, b in map(tuple, spec["model"]["merges"])])
        self._known: dict[str, bytes] = {}

    def _read_rules(self, rules: list[tuple[int, int, int]]) -> None:
        self._rules = {(a, b): (rank, joined) for rank, (a, b, joined) in enumerate(rules)}
        left, right, joined = np.array(rules, dtype=np.int64).T
        size, order = len(self.names), np.arange(len(rules))
        pairs = left * size + right
        self._by_pair = np.argsort(pairs)
        self._pairs = pairs[self._by_pair]
        #: for each token, the rule that makes it (-1: a single symbol) and its two parts
        self._joined = joined
        self._made, self._left, self._right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._made[joined], self._left[joined], self._right[joined] = order, left, right
        sound = self.compatible(left, right, 2 * order)
        self._sound = np.ones(size, dtype=bool)  # BPE makes this token of its own text
        for (a, b, token), together in zip(rules, sound):
            self._sound[token] = together and self._sound[a] and self._sound[b]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the rule that joins each pair of tokens, or ``_NEVER``."""
        pair = left * len(self.names) + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._by_pair[at], _NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of tokens, whether no rule joins across the place where they meet.

        Goes back through the rules that made the two tokens, the latest first. Between two of them,
        a part of each token lies at the border, and a rule for these parts would have come earlier
        than the one that ended that state. Where both are the same rule, the first place goes first.
        ``until`` is twice the rank of the rule that ends the last state, if one does.
        """
        good = np.ones(len(left), dtype=bool)
        live, until = np.arange(len(left)), np.full(len(left), _NEVER) if until is None else until
        while len(live):
            joins = 2 * self._rank(left, right) < until
            good[live[joins]] = False
            a, b = self._made[left], self._made[right]
            on = ~joins & (np.maximum(a, b) >= 0)
            live, left, right, a, b = live[on], left[on], right[on], a[on], b[on]
            first = a > b
            left, right = np.where(first, self._right[left], left), np.where(first, right, self._left[right])
            until = np.where(first, 2 * a, 2 * b + 1)
        return good

    def propose(self, word: str) -> list[int]:
        """The longest token that fits, again and again; ``word`` ends with the mark of its end."""
        found, at, size = [], 0, len(word)
        while at < size:
            end = min(size, at + self._longest)
            while end == size - 1 or word[at:end] not in self._ids:  # the mark belongs to the last symbol
                end -= 1
            found.append(self._ids[word[at:end]])
            at = end
        return found

    def merge(self, word: str) -> list[int]:
        """Join pairs in the order of the rules, and of their places, until no rule applies."""
        tokens = [self._ids[s] for s in [*word[:-2], word[-2:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(*self._rules[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self._rules]
        heapq.heapify(queue)
        while queue:
            _, joined, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j == len(tokens) or tokens[j] != b:
                continue  # one of them is part of another token by now
            tokens[i], tokens[j], after[i] = joined, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (pair := (tokens[k], tokens[after[k]])) in self._rules:
                    heapq.heappush(queue, (*self._rules[pair], k, *pair))
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """As ``merge``, for many short words at once: a row of tokens for each, where each step joins one pair."""
        size = np.array([len(w) - 1 for w in words])
        tokens = np.full((len(words), size.max() + 1), -1)
        tokens[np.arange(tokens.shape[1]) < size[:, None]] = [self._ids[s] for w in words for s in [*w[:-2], w[-2:]]]
        rank = np.where(tokens[:, 1:] < 0, _NEVER, self._rank(tokens[:, :-1], tokens[:, 1:]))
        live, out, places = np.arange(len(words)), [[]] * len(words), np.arange(tokens.shape[1])
        while len(live):
            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(live)), at]
            done = lowest == _NEVER
            for i, row in zip(live[done].tolist(), tokens[done].tolist()):
                out[i] = row[: row.index(-1)]
            live, tokens, rank, at, lowest = live[~done], tokens[~done], rank[~done], at[~done], lowest[~done]
            rows = np.arange(len(live))
            tokens[rows, at] = self._joined[lowest]
            later = np.minimum(places + (places > at[:, None]), len(places) - 1)  # what follows moves up
            tokens = np.take_along_axis(tokens, later, axis=1)
            rank = np.take_along_axis(rank, np.minimum(later[:, :-1], rank.shape[1] - 1), axis=1)
            for i in (np.maximum(at - 1, 0), at):
                left, right = tokens[rows, i], tokens[rows, i + 1]
                rank[rows, i] = np.where(right < 0, _NEVER, self._rank(left, right))
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word of byte-level symbols."""
        words = [w + _END for w in words]
        found = [self.propose(w) for w in words]
        size = np.array([len(f) for f in found], dtype=np.int64)
        tokens = np.array([t for f in found for t in f], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), size)
        meet = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.concatenate([word[~self._sound[tokens]], word[meet[~self.compatible(tokens[meet], tokens[meet + 1])]]])
        wrong = sorted(set(wrong.tolist()), key=lambda i: len(words[i]))
        while wrong and len(words[wrong[-1]]) > _LONG:
            found[wrong[-1]] = self.merge(words[wrong.pop()])
        for i in range(0, len(wrong), 4096):
            part = wrong[i : i + 4096]
            for j, ids in zip(part, self.merge_all([words[j] for j in part])):
                found[j] = ids
        return found

    def _words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, in byte-level symbols. Texts without any white space are cut together."""
        out = [[w for w, _ in self._cut(self._normalize(t))] if _ANY_SPACE.search(t) else [] for t in texts]
        joined = [i for i, t in enumerate(texts) if not _ANY_SPACE.search(t)]
        line = self._normalize(" ".join([texts[i] for i in joined]))
        ends = np.cumsum([len(t) + 1 for t in line.split(" ")])
        found = self._cut(line)
        for (word, _), i in zip(found, np.searchsorted(ends, [start for _, (start, _) in found], side="right").tolist()):
            out[joined[i]].append(word)
        return out

    def _learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self._known]
        if len(self._known) + len(new) > MOST_PIECES:
            self._known.clear()
            new = pieces
        letters = [p for p in new if self._letters_join and p.isalpha() and p.isascii()]
        parts = {p: [p.lower()] for p in letters}
        rest = [p for p in new if p not in parts]
        marked = [p for p in rest if self._between.search(p)]
        plain = list(set(rest).difference(marked))
        parts |= zip(plain, self._words(plain))
        for piece in marked:
            texts = [t for t in self._between.split(piece) if t]
            parts[piece] = [w for t in texts for w in ([t] if t in self._added else self._words([t])[0])]
        words = list({w for p in parts.values() for w in p} - self._added.keys())
        ids = {w: struct.pack(f"<{len(found)}I", *found) for w, found in zip(words, self.encode_words(words))}
        ids |= {name: i.to_bytes(4, "little") for name, i in self._added.items()}
        for piece, words in parts.items():
            self._known[piece] = b"".join([ids[w] for w in words])

    def encode(self, text: str, most: int = 1 << 20) -> bytes:
        """The ids of a text as unsigned 32-bit little-endian numbers. Long texts are taken in parts of about
        ``most`` characters, cut at white space."""
        out, at = [], 0
        while at < len(text):
            cut = _SPACE.search(text, at + most)
            end = cut.start() if cut else len(text)
            out += self._encode_pieces([_PIECE.findall(text, at, end)])
            at = end
        return b"".join(out)

    def encode_all(self, texts: list[str], most: int = 1 << 16) -> list[bytes]:
        """As ``encode`` for each text; those of up to ``most`` characters go together, which is faster."""
        short = iter(self._encode_pieces([_PIECE.findall(t) for t in texts if len(t) <= most]))
        return [next(short) if len(t) <= most else self.encode(t) for t in texts]

    def _encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        self._learn(set().union(*texts))
        return [b"".join([self._known[p] for p in pieces]) for pieces in texts]

    def decode(self, ids: bytes) -> str:
        """The names of the tokens with spaces between them, as for any tokenizer without a decoder."""
        return " ".join([self.names[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks with what it has learned."""
    return WordEncoder(path)


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """doc_id and ids (unsigned 32-bit, little-endian) of each row, without special tokens added.

    ``tokenizer`` is the file of a tokenizer as ``WordEncoder`` takes it (default: word_bpe_49k.json in
    the folder TOKENIZER_DIR). Names of special tokens in a text become these tokens. A null or
    empty text, or one of white space, has no ids; repeated rows are encoded each.
    """
    path = _tokenizer(tokenizer)
    kept = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = word_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pa.array(one.encode_all([t or "" for t in part.column(1).to_pylist()]), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return kept.mapInArrow(encode, f"doc_id {kept.schema[0].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, ids: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """All rows and columns, and ``text``: what their ``ids`` (as ``encode_texts`` gives them) say, special tokens
    included. Null ids give a null text. A column named as ``text`` is replaced."""
    path = _tokenizer(tokenizer)
    rows = encoded.drop(text)
    place, names = rows.columns.index(ids), [*rows.columns, text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = word_encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if x is None else one.decode(x) for x in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(text, StringType())]))
