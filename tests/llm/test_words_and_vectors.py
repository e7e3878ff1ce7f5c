"""Whitening, spelling variants and word tokens against brute-force versions, over rows that the tests make up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import spelling, whitening, word_lexicon

VECTORS = "vec_id long, embedding array<float>, whitened string, n string"
DOCS = "doc_id long, text string, ids string, word string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS).repartition(3)


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    usable = [(i, (rng.standard_normal(20) * np.linspace(0.2, 2, 20)).astype(np.float32).tolist()) for i in range(300)]
    usable += [(i % 7, usable[5][1]) for i in range(400)]  # copies, also of ids
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None, *[1.0] * 19]), (None, usable[1][1]),
           (904, [float("nan"), *[1.0] * 19]), (905, [float("inf"), *[1.0] * 19])]
    rows = [*usable, odd[4]]
    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :16]
    far = ((n * x - sums) ** 2).sum(1)
    found, model = whitening.whiten(vectors(spark, [*usable, *odd]))
    got = sorted((repr(r.vec_id), r.deviation, *np.abs(r.whitened).tolist()) for r in found.collect())
    assert np.allclose([r[2:] for r in got],
                       [r[2:] for r in sorted((repr(i), d, *w) for (i, _), d, w in zip(rows, far.tolist(), want.tolist()))],
                       atol=1e-8)
    assert Counter(r[:2] for r in got) == Counter((repr(i), d) for (i, _), d in zip(rows, far.tolist()))
    assert model.vectors == n and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1][:16] / values.sum(), rtol=1e-10)


def test_whitening_without_vectors_or_variance(spark):
    rows, model = whitening.whiten(vectors(spark, [(1, None)]))
    assert rows.count() == 0 and model is None
    rows, model = whitening.whiten(vectors(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]))
    assert [(r.deviation, r.whitened) for r in rows.collect()] == [(0, []), (0, [])]
    rows, _ = whitening.whiten(vectors(spark, [(1, [0.5, 1.0, 3.0]), (2, [1.5, 1.0, 3.0]), (3, [1.5, 3.0, 3.0])]))
    assert {len(r.whitened) for r in rows.collect()} == {2}


def test_eigenpairs_of_a_wide_matrix_with_close_values():
    rng = np.random.default_rng(5)
    axes, _ = np.linalg.qr(rng.standard_normal((300, 300)))
    values = np.sort(np.concatenate([[50.0, 50.0, 49.99], rng.random(297) * 40]))[::-1]
    matrix = (axes * values) @ axes.T
    found, vectors_ = whitening.leading_eigenpairs(lambda x: matrix @ x, 300, 6)
    assert np.allclose(found, values[:6], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors_ - vectors_ * found, axis=0).max() < 1e-11


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
        a + c + b[1:] for a, b in cuts if b for c in letters}


@pytest.mark.parametrize("tile", [3, 512])
def test_variants_match_a_search_of_all_edits(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    base += ["long" * 40, "long" * 40 + "x", "lung" + "long" * 39, "aaaaaaa", "aaaaaaaa"]
    words = ["kettles"] * 400 + ["kettlesa"] * 30 + ["kettlesab"] * 2  # forms that lead on
    for k, word in enumerate(base):
        words += [word] * (200 if k % 5 == 0 else 15)
        for near in rng.sample(sorted(one_edit(word, "abé")), 8):
            words += [near] * rng.choice([1, 2, 20])
    n = {w: c for w, c in Counter(words).items() if c >= 2 and len(w) >= 7}
    want = {}
    for w in n:
        near = sorted((one_edit(w, "abcdélonguxr") & n.keys()) - {w}, key=lambda x: (-n[x], x))
        want[w] = (n[w], len(near), near[0] if near and n[near[0]] >= 10 * n[w] else None)
    frame = spark.createDataFrame([(w,) for w in [*words, None, "", "short"]], "word string").repartition(5)
    found = {r.word: r for r in spelling.group_variants(frame).collect()}
    assert {w: (r.n, r.n_near, r.form) for w, r in found.items()} == want
    assert found["kettlesab"].root == "kettles"
    for w, r in found.items():
        last = w
        while want[last][2]:
            last = want[last][2]
        assert r.root == last and r.form_n == n.get(r.form)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Héllo ÀB don't x1y", "", ""), (2, None, "", ""), (None, "Éa Éa", "", "")], DOCS)
    assert sorted((r.id or 0, r.word) for r in spelling.find_words(docs).collect()) == [
        (0, "Éa"), (0, "Éa"), (1, "don"), (1, "héllo"), (1, "t"), (1, "x"), (1, "y"), (1, "Àb")]
    assert sorted(r.word for r in spelling.find_words(docs, 3).collect()) == ["don", "héllo"]
    assert spelling.group_variants(spelling.find_words(docs.limit(0))).count() == 0


#: Made-up texts with what cuts words in odd ways.
TEXTS = [None, "", " \n", "Hello  World's I'LL don't ''s 123½²", "<|endoftext|>a<|startoftext|> <|EndOfText|>", "ΟΔΟΣ İß ﬁ é",
         "漢字かな 🙂🙂 \x00\x1c x", "ab" * 4000, "é" * 60, "the cat and the hat", "the cat and the hat", "́x \xa0y​z"]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], DOCS).repartition(3)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for size in (0, 3, 1000):
        encoded = word_lexicon.encode_words(docs, path, size)
        got = {r.doc_id: (np.frombuffer(r.ids, np.uint32).tolist(), r.decoded)
               for r in word_lexicon.decode_words(encoded, path).collect()}
        assert got == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(want)}
    assert word_lexicon.encode_words(docs.limit(0), path).count() == 0


def test_the_lexicon_shares_endings_and_gives_all_ids():
    words = {a + b: (len(a), 7, 8) if a != "x" else (7, 9) for a in ("walk", "talk", "x", "") for b in ("ing", "ings", "ed")}
    words |= {"walk": (4,), "é": (5, 5, 5, 5)}
    cells = word_lexicon.compile_lexicon(sorted((w.encode(), ids) for w, ids in words.items()))
    lexicon = word_lexicon.Lexicon(cells)
    ask = [*words, "wal", "walks", "", "q", "w" * 100]
    assert [None if x is None else tuple(np.frombuffer(x, np.int32)) for x in lexicon.find(ask)] == [
        words.get(w) for w in ask]
    assert len(lexicon.tail) < 20 < sum(map(len, words))
