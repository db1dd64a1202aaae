"""Encoding by pieces and packing, against the tokenizer called on whole texts."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fleetpulse.llm import tokens
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.queries import packed_sequences, token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = [
    " ", "  ", "\n", "\n\n", "\t", "\r\n", "\0", "\x0b", "\x85", " ", "　", "a", "b", "The", " word", "'s", "12", "!", ".",
    "é", "日本", "🙂", "<|", "<|endoftext|>",
]


def plain_ids(texts):
    return [x.ids for x in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_PIECES", 500)  # so that pieces are forgotten and learned again
    some = random.Random(5)
    texts = ["".join(some.choices(PARTS, k=some.randint(0, 9))) for _ in range(20_000)]
    encoder = tokens.PieceEncoder(PATH)
    found = [ids.tolist() for at in range(0, len(texts), 1000) for ids in encoder.encode(texts[at : at + 1000])]
    assert found == plain_ids(texts)


def made_up_documents(spark, folder=None):
    """Mostly texts of a few characters, and some that need several sequences; ids repeat and may be null."""
    some = random.Random(6)
    rows = [(i // 2 * 2, "".join(some.choices("abc ", k=some.randint(0, 5)))) for i in range(6000)]
    rows += [(10_000 + i, " ".join(some.choices(["one", "two", "xyzzy"], k=700 * i))) for i in range(1, 5)]
    rows += [(None, "no id"), (20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    if folder:
        docs.write.parquet(f"{folder}/documents.parquet")
    return docs, rows


def test_packing_short_texts_pads_little(spark):
    docs, rows = made_up_documents(spark)
    pieces = pack_sequences(docs, tokenizer=PATH).toPandas()
    want = sorted(bytes(np.array([*ids, 0], dtype="<u4")) for ids in plain_ids([t or "" for _, t in rows]))
    assert pieces.length.sum() == sum(map(len, want)) // 4
    assert (pieces.ids.map(len) == 4 * pieces.length).all()

    whole = pieces[pieces.start == 0]
    assert len(whole) == len(rows)
    one_piece = whole[whole.length == whole.doc_tokens]
    long = pieces[pieces.doc_id.between(10_001, 10_004)].sort_values(["doc_id", "start"])
    joined = [b"".join(map(bytes, part.ids)) for _, part in long.groupby("doc_id")]
    assert set(joined) | set(map(bytes, one_piece.ids)) <= set(want)

    places = 0
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]]
        used = held.length.sum()
        assert used <= 1024
        places += used if used & (used - 1) == 0 else 1024
    assert places <= 1.01 * pieces.length.sum() + 2 * 1024  # each of the two workers may end with one that isn't full


def test_digests_of_packed_and_written_ids(spark, tmp_path):
    _, rows = made_up_documents(spark, str(tmp_path))
    ids = [bytes(np.array([*x, 0], dtype="<u4")) for x in plain_ids([t or "" for _, t in rows])]
    pieces = packed_sequences(spark, str(tmp_path)).toPandas()
    whole = pieces[pieces.length == pieces.doc_tokens]
    assert set(whole.ids_crc32) <= {zlib.crc32(x) for x in ids}

    files = token_files(spark, str(tmp_path)).toPandas().sort_values("start")
    assert sorted(files.ids_crc32) == sorted(map(zlib.crc32, ids))
    assert files.start.tolist() == [0, *files.n_tokens.cumsum()[:-1]]
    assert files.doc_id.dropna().is_monotonic_increasing
