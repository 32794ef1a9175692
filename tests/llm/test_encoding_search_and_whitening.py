"""Byte-pair encoding, ranked search and whitening against the tokenizer
library and brute force, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from attrition.llm import bpe, jobs, lexical, whitening


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.byte_vocabulary()


def odd_texts(rows=1500):
    rng = random.Random(5)
    parts = list("ab'sd tl.,!?;\n\t 　\x1c\x85é²½٣字1ſ0́") + ["<|endoftext|>", "'ll", "  ", "\r\n", " the", " word"]
    texts = [(i if i % 7 else None, "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for i in range(rows)]
    return texts + [(9, None), (9, None), (10, ""), (11, "x" * 50_000), (12, "the same"), (12, "the same")]


@pytest.mark.parametrize("frequent", [0, 20, bpe.FREQUENT])
def test_byte_pair_ids_and_texts_equal_the_library(spark, definition, frequent):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(definition)
    expected = Counter()
    for doc_id, text in odd_texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False), "clash"] += 1
    docs = spark.createDataFrame([(*row, "clash", 1) for row in odd_texts()], "doc_id long, text string, word string, ids int").repartition(3)
    found = bpe.decode_ids(bpe.encode_texts(docs, definition, frequent=frequent), definition)
    assert Counter((r.doc_id, bytes(r.ids), r.text, r.word) for r in found.collect()) == expected


def test_byte_pair_encoding_of_no_rows(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_ids(bpe.encode_texts(docs, definition), definition).count() == 0


def test_ids_that_are_no_utf8_decode_to_replacement_characters(spark, definition):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(definition)
    rng = random.Random(1)
    lists = [[rng.randrange(50257) for _ in range(20)] for _ in range(200)] + [[]]
    rows = spark.createDataFrame([(i, np.array(x, "<u4").tobytes()) for i, x in enumerate(lists)], "i int, ids binary")
    for row in bpe.decode_ids(rows, definition).collect():
        assert row.text == library.decode(lists[row.i], skip_special_tokens=False)


def ranked(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda text: term.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    counts = [(i, Counter(split(text))) for i, text in docs if split(text)]
    documents, occurrences = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, text in queries:
        wanted.setdefault(i, set()).update(split(text))
    out = Counter()
    for query, words in wanted.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * documents // occurrences
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if t in c)
            scores.append((-score, i is None, i))
        scores = sorted(s for s in scores if s[0] < 0)[:k]
        out.update((query, rank + 1, i, -score) for rank, (score, _, i) in enumerate(scores))
    return out


@pytest.mark.parametrize("block", [3, lexical.BLOCK_DOCS])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 4)
    rng = random.Random(2)
    words = ["".join(rng.choice("abCdÉé1") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words[:rng.randint(1, 150)]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(None, docs[0][1]), (400, docs[0][1]), (400, docs[0][1]), (401, None), (402, "- -"), (403, text(9000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(20)] + [(20, docs[0][1]), (21, None), (22, "zzz unseen"), (3, "again"), (None, docs[5][1])]
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(queries, "item_id int, text string"), k=4)
    assert Counter(map(tuple, found.collect())) == ranked(docs, queries, 4)


def test_search_in_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lexical.search(docs, spark.createDataFrame([(1, "a")], "item_id int, text string")).count() == 0


@pytest.mark.parametrize("size", [0, 5, 1000, 1 << 40])
def test_bit_slices_give_exact_cross_products(size):
    x = np.random.default_rng(size).integers(-size, size + 1, (300, 6))
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, vectors[8].tolist())]
    bad = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [1.0]), (905, [])]
    found = whitening.whitened(spark.createDataFrame(rows + bad, "vec_id int, embedding array<double>"), components=4).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    expected = np.abs((x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4]))
    key = lambda values: sorted(values, key=lambda v: (v[0] is None, v))
    got = key((r.vec_id, r.component, abs(r.whitened), r.deviation) for r in found)
    want = key((i, c + 1, expected[row, c], ((n * x[row] - sums) ** 2).sum()) for row, (i, _) in enumerate(rows) for c in range(4))
    assert [g[:2] for g in got] == [w[:2] for w in want] and [g[3] for g in got] == [w[3] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert math.isclose(sum({r.component: r.explained for r in found}.values()), variance[1:].sum() / variance.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    assert whitening.whitened(rows).count() == whitening.whitened(rows.limit(0)).count() == 0
