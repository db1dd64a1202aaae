"""Spelling variants, word-level BPE and whitening on small made-up tables, each against a plain calculation."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import spelling
from fleetpulse.llm.bpe import WordEncoder, decode_texts, encode_texts
from fleetpulse.llm.whitening import fit_whitening, whiten

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 4])
def test_spelling_variants(spark, monkeypatch, block):
    """Made-up words from few letters, so that many are close; the small block splits their tiles."""
    monkeypatch.setattr(spelling, "_BLOCK", block)
    draw = random.Random(block)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(300)]
    words = [w for w in words for _ in range(draw.choice([1, 2, 3, 30, 400]))] + ["aaaaaaa", "aaaaaaaa"] * 50
    draw.shuffle(words)
    texts = [" ".join(words[i : i + 50]).replace("a", draw.choice("aA")) for i in range(0, len(words), 50)]
    rows = [(t, 0, "x") for t in [*texts, None, "", " .,1 "]]
    docs = spark.createDataFrame(rows, "text string, n int, word string")  # the last two clash with results

    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}
    assert found == {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert any(form.values())
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    library, draw = Tokenizer.from_file(TOKENIZER), random.Random(5)
    alphabet = "abcdehinorst" * 3 + "ÉéñßΣσİﬁ́ \t\n\xa0　\x1c1½'<|>日本한😀-.,"
    texts = ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(400)]
    texts += [None, "", " \n", "a<|endoftext|>b <|ENDOFTEXT|>", "don't", "ha" * 2000, "same", "same", "lower Words " * 3000]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    for row in decode_texts(encode_texts(docs)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, texts[row.doc_id]
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert decode_texts(encode_texts(docs.limit(0))).count() == 0


def test_long_texts_are_cut_between_words():
    encoder, text = WordEncoder(TOKENIZER), "several words, in\tparts " * 20
    assert encoder.encode(text, most=7) == encoder.encode(text)


def test_whitening(spark):
    """More dimensions than are followed, most of them with nearly the same variance."""
    draw = np.random.default_rng(2)
    values = np.floor(draw.standard_normal((3000, 40)) * np.linspace(90, 60, 40)).astype(int) + 1_000_000
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(values)] + [(None, values[0].tolist(), 1.0), (7, None, 1.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened double")
    fit = fit_whitening(vectors, components=4, spare=4)
    exact = np.vstack([values, values[:1]])
    off = exact - exact.mean(axis=0)
    variances, directions = np.linalg.eigh(off.T @ off / len(exact))
    assert np.allclose(fit.variances, variances[::-1][:4], rtol=1e-12)
    assert np.allclose(fit.explained, variances[::-1][:4] / variances.sum(), rtol=1e-12)
    assert np.allclose(np.abs((fit.directions * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    found = whiten(vectors, fit).orderBy(F.col("vec_id").asc_nulls_last()).collect()
    white = np.array([r.whitened for r in found])
    assert np.abs(white.T @ white / len(white) - np.eye(4)).max() < 1e-9 and fit.identity_error < 1e-9
    assert np.allclose(np.abs(white), np.abs(off @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])), atol=1e-8)
    sums = exact.sum(axis=0)
    assert [int(r.deviation) for r in found] == [sum(int(x) ** 2 for x in len(exact) * v - sums) for v in exact]


def test_whitening_of_odd_tables(spark):
    vectors = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    for table, n in ((vectors, 3), (vectors.limit(0), 0), (vectors.limit(1), 1)):
        fit = fit_whitening(table)
        assert (fit.n, len(fit.variances)) == (n, 0)
        assert [(int(r.deviation), r.whitened) for r in whiten(table, fit).collect()] == [(0, [])] * n
    line = spark.createDataFrame([(i, [i, 2 * i] if i else [0]) for i in range(9)], "vec_id long, vector array<long>")
    assert len(fit_whitening(line).variances) == 1  # a short vector ends with zeros
