"""The corpus operators on small made-up tables, each against a plain calculation."""

import hashlib
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.language import fit_languages, identify_languages
from fleetpulse.llm.licences import TEXTS, scan_licences
from fleetpulse.llm.mixing import mix_sources, mixed_texts
from fleetpulse.llm.packing import pack_sequences
from fleetpulse.llm.repetition import judge_repetition, measure_repetition
from fleetpulse.llm.similarity import near_duplicate_groups
from fleetpulse.llm.substrings import remove_earlier_passages
from fleetpulse.llm.templates import drop_recurring_lines
from fleetpulse.llm.tokenfiles import read_token_files, write_token_files
from fleetpulse.llm.topk import exact_top_k

SCHEMA = "doc_id long, text string, lang string, source string, component long, n_words string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed, n):
    """Made-up words; equal seeds give equal texts."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdeéf"), random.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows; the last two columns clash with results."""
    base, shared = prose(1, 120), prose(2, 60)
    texts = [
        (1, base, "s1"), (2, base + " more", "s1"), (3, base.upper(), None), (4, prose(3, 90) + "\n" + shared, "s1"),
        (5, prose(4, 90) + "\n" + shared, "s2"), (6, None, "s2"), (7, "", "s2"), (8, " \n\t ", "s3"), (9, "two words", "s3"),
        (9, "two words", "s3"), (10, "other text", "s3"), (10, prose(5, 30), "s3"), (None, base, "s1"), (None, None, None),
        (11, "x " * 300, "s1"), (12, prose(6, 4000), "s2"),
    ]
    return spark.createDataFrame([(i, t, "xx", s, 0, "") for i, t, s in texts], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repetition_measures(docs):
    found = {r.text: r for r in judge_repetition(measure_repetition(docs.select("doc_id", "text"), keep=["doc_id"]))
             .join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id").collect()}
    row = found["x " * 300]
    assert (row.n_words, row.n_repeat_words, row.longest_repeat, row.base_failed, row.kept) == (300, 300, 299, True, False)
    assert found[prose(1, 120)].kept and not found["two words"].kept
    assert judge_repetition(measure_repetition(docs.select("doc_id", "text").limit(0))).count() == 0


def test_near_duplicates(docs):
    found = near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    group = {r.doc_id: r.component_id for r in found if r.doc_id not in (None, 10)}
    assert [group[i] for i in (1, 2, 4, 5, 6, 7, 8, 9)] == [1, 1, 4, 5, 6, 7, 8, 9]
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == ["1", "None"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    """Copies with edits at every rate, so that many similarities lie close to the threshold."""
    random, texts = np.random.default_rng(3), []
    for family in range(12):
        base = prose(100 + family, 150).split()
        for _ in range(15):
            edited = random.random(150) < random.uniform(0, 0.06)
            texts.append(" ".join("edited" + str(random.integers(1000)) if e else w for w, e in zip(base, edited)))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    lowest = list(range(len(sets)))
    links = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (lowest[i], len(x)) for i, x in enumerate(sets)}
    assert 12 < len(set(lowest)) < len(texts)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30), (7, 7), (None, 1)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 1 for i in range(1, 21)} | {30: 30, 40: 30}


def test_earlier_passages(docs):
    rows = {(r.doc_id, r.n_bytes): r for r in remove_earlier_passages(docs).collect()}
    seen = set()
    for doc_id, text in [(r.doc_id, r.text) for r in docs.collect() if r.doc_id not in (None, 10)]:
        data, gone = (text or "").encode(), set()
        new = [data[i : i + 100] for i in range(len(data) - 99)]
        for i, part in enumerate(new):
            if part in seen:
                gone.update(range(i, i + 100))
            seen.add(part)
        kept = bytes(c for i, c in enumerate(data) if i not in gone)
        assert hashlib.sha256(rows[doc_id, len(data)].kept).digest() == hashlib.sha256(kept).digest(), doc_id
    assert remove_earlier_passages(docs.limit(0)).count() == 0


def test_passages_of_texts_without_id(spark):
    shared = prose(7, 40)
    texts = [f"{prose(i + 100, i % 50 + 1)} {shared} {prose(i + 9000, 3)}" for i in range(1500)]
    again = [(1, f"{shared} {prose(8, 40)}"), (2, f"{prose(9, 40)} {shared}"), (2, f"{prose(9, 40)} {shared}")]
    docs = spark.createDataFrame([*again, *((None, text) for text in texts)], "doc_id long, text string")
    found = {(r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_earlier_passages(docs).collect()}
    seen, want = set(), set()
    for doc_id, text in docs.distinct().orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).collect():
        data, gone = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        want.add((doc_id, len(data), bytes(c for i, c in enumerate(data) if i not in gone)))
    assert found == want


def test_mix_takes_its_targets(docs):
    mix = mix_sources(docs, block=16)
    rows = mix.documents.collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    by = {}
    for r in rows:
        assert r.taken <= 2 * r.size
        by.setdefault(r.source, []).append(r)
    assert sum(round(x[0].target) for x in by.values()) == pytest.approx(1.5 * total, abs=3)
    assert all(sum(r.taken for r in x) == round(x[0].target) for x in by.values())
    texts = mixed_texts(docs, mix).collect()
    assert sum(len(words(r.text)) for r in texts) == sum(r.taken for r in rows)
    assert mix_sources(docs.limit(0)).documents.count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_tokens_round_trip(docs, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    want = sorted(np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in docs.collect())
    found = read_token_files(write_token_files(docs, str(tmp_path), tokenizer=TOKENIZER)).orderBy("start").collect()
    assert sorted(bytes(r.ids) for r in found) == want
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
    assert [r.doc_id or 0 for r in found] == sorted(r.doc_id or 0 for r in found)

    pieces = pack_sequences(docs, tokenizer=TOKENIZER, capacity=64).collect()
    assert sum(r.length for r in pieces) == sum(r.n_tokens for r in found)
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert pack_sequences(docs.limit(0), tokenizer=TOKENIZER).count() == 0


def test_licences(spark):
    rows = [(1, "Copyright 2020 A. Person\nRELEASED under the MIT licence"), (2, "Some text.\nAll rights reserved.\nEnd."), (3, None), (4, "")]
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["all-rights-reserved"]), 3: (None, []), 4: (None, [])}


ISC_FILE = """ISC License

Copyright (c) 2019, A. Person

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
MIT_FILE = """MIT License

Copyright (c) 2021 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_licence_files(spark):
    full = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    bsd += full["BSD-3-Clause"][full["BSD-3-Clause"].index("Redistribution") :]
    apache = full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")
    narrow = "\n".join(textwrap.wrap(full["Apache-2.0"].partition("END OF TERMS")[0], 50))
    rows = [("ISC", ISC_FILE), ("MIT", MIT_FILE), ("BSD-3-Clause", bsd), ("Apache-2.0", apache), ("Apache-2.0", narrow), *full.items()]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 15 and [(r.doc_id, r.licence) for r in found if r.doc_id != r.licence] == []


def test_boilerplate(spark):
    rows = [(i, f"{prose(i, 12)}\nThis page was visited {i} times today\n{prose(i + 50, 9)}", "keep") for i in range(8)]
    docs = spark.createDataFrame([*rows, (None, None, "keep"), (20, "", "keep")], "doc_id long, text string, leaf string")
    found = {r.doc_id: r for r in drop_recurring_lines(docs, min_docs=5).collect()}
    assert found[0].text == rows[0][1] and found[None].text is None and found[20].text == ""
    assert all(found[i].dropped_lines == [1] and "visited" not in found[i].text for i in range(1, 8))


def test_tables_of_numbers_are_no_boilerplate(spark):
    rows = [(i, f"{i} {i * 7} {i + 2000} {i}.5\n2001 12 13 14\nBerlin 5 6 {i} {i * 3}") for i in range(8)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=5).collect()
    assert {r.doc_id: r.dropped_lines for r in found} == {0: []} | {i: [1] for i in range(1, 8)}


def test_different_lines_with_one_beginning_stay(spark):
    rows = [(i, f"it is one of {''.join(prose(i, 3).split())} {''.join(prose(i + 70000, 3).split())}") for i in range(6000)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=5)
    assert found.filter("size(dropped_lines) > 0").count() == 0


def test_each_template_of_one_beginning_is_found(spark):
    ends = ["was kept open by {} for all", "was kept shut with {} since then", "had been left near {} last night"]
    rows = [(i, f"the door of this {ends[i % 3 if i < 24 else 0].format(prose(i, 1) + 'xyz'[i % 3] * i)}") for i in range(40)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=5).collect()
    assert {r.doc_id for r in found if not r.dropped_lines} == {0, 1, 2}


def test_exact_copies_go_the_sooner_the_longer(spark):
    lines = [(prose(900, 20), 3), (prose(901, 19), 3), (prose(902, 40), 2), ("All rights reserved.", 20), ("Read more", 29)]
    rows = [(i, "\n".join([prose(i, 9), *(line for line, n in lines if i < n)])) for i in range(30)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [sum(line in r.text.split("\n") for r in found) for line, _ in lines]
    assert left == [1, 3, 2, 1, 29]


def test_languages(spark):
    letters = {"aa": "abcde", "bb": "uvwxy", "cc": "éèàùç"}
    random = np.random.default_rng(0)
    rows = [(k, " ".join("".join(random.choice(list(v), 5)) for _ in range(20))) for k, v in letters.items() for _ in range(30)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "abc"), ("aa", None)], "lang string, text string"))
    asked = [(i, text) for i, (_, text) in enumerate(rows)] + [(900, None), (901, "12 34!"), (902, "")]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert all(found[i].lang_pred == k for i, (k, _) in enumerate(rows))
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_top_k(spark):
    random = np.random.default_rng(1)
    vectors = [(i, random.integers(-2, 3, 6).astype(float).tolist()) for i in range(60)]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")] * 6), (None, [1.0] * 6), (7, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = exact_top_k(table.filter("vec_id % 20 = 0"), table, k=4, vector_block=16).collect()
    for i in (0, 20, 40):
        scores = [(-int(np.dot(np.array(v) * 1024, np.array(vectors[i][1]) * 1024)), j) for j, v in vectors if j != i]
        mine = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in mine] == sorted(scores)[:4]


def test_top_k_with_many_shuffle_partitions(spark):
    """Tiles must meet even if no shuffle partitions are merged."""
    random = np.random.default_rng(2)
    vectors = {i: random.integers(-9, 10, 5).astype(float).tolist() for i in range(50)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = exact_top_k(table.filter("vec_id % 10 = 0"), table, k=3, query_block=2, vector_block=16).collect()
    finally:
        spark.conf.set(name, before)
    expected = []
    for i in range(0, 50, 10):
        scores = sorted((-int(np.dot(v, vectors[i])) * 1024**2, j) for j, v in vectors.items() if j != i)
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:3], 1)]
    assert sorted(map(tuple, found)) == expected


def test_a_language_of_copies_does_not_spoil_the_others(spark):
    """Made-up languages, one of which consists of one text in many copies."""
    random = np.random.default_rng(8)

    def text(letters):
        return " ".join("".join(random.choice(list(letters), 5)) for _ in range(40))

    rows = [(text("abcde"), "aa") for _ in range(150)] + [(text("fghij"), "bb") for _ in range(150)] + [(text("klmno"), "cc")] * 9000
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), rows=60)
    asked = [(1, text("abcde")), (2, text("fghij")), (3, text("klmno"))]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "aa", 2: "bb", 3: "cc"}
    assert all(0 <= r.score <= 1 for r in found)


def test_boilerplate_in_a_text_of_many_lines(spark):
    """Each third line is in all documents; the first document keeps them."""
    shared = " ".join(["a line of these texts"] * 4)
    texts = ["\n".join(shared if i % 3 == 0 else f"w{n} x{i}" for i in range(60_000)) for n in range(3)]
    docs = spark.createDataFrame([(i, t, [0.5]) for i, t in enumerate(texts)], "doc_id long, text string, dropped_lines array<double>")
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert found[0].text == texts[0]
    assert found[2].text.split("\n") == [line for i, line in enumerate(texts[2].split("\n")) if i % 3]
    assert found[2].dropped_lines == list(range(0, 60_000, 3))
