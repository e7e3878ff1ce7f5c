"""Corpus operators on repeated and missing ids, empty texts and hostile characters, against plain versions."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saleslake.llm import boosted_trees, exact_dedup, merge_dropout, mixing, ngram_join, sharding, toxicity, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LONG = " ".join(f"word{i}" for i in range(80))
#: Made up for the tests: ids that several texts share, rows without an id, whole rows twice.
ROWS = [
    (1, "Alpha beta"), (1, "gamma"), (2, "alpha beta"), (2, "alpha beta"), (None, "delta"), (None, "delta"),
    (None, "ALPHA beta"), (3, None), (3, ""), (4, LONG), (4, LONG + " end"), (5, LONG.replace("word40", "x")),
    (5, "only here"), (None, LONG + " more"), (6, "only here too"), (6, "only here too"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "a", "k") for r in ROWS], "doc_id long, text string, source string, digest string")


def test_exact_copies_are_judged_by_row(docs):
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").lower() for r in left.collect()]
    assert sorted(texts) == sorted({(t or "").lower() for _, t in ROWS})
    assert {r.doc_id for r in left.collect() if r.text == "alpha beta"} == {2}


def test_near_copies_are_judged_by_row(docs):
    left = [(r.doc_id, r.text) for r in ngram_join.drop_near_duplicates(docs).collect()]
    assert sum((t or "").startswith("word0") for _, t in left) == 1
    others = [t for _, t in left if t and not t.startswith("word0")]
    assert Counter(map(str.lower, others)) == Counter({t.lower() for _, t in ROWS if t and not t.startswith("word0")})


def test_dropping_copies_of_an_empty_table(docs):
    none = docs.where("false")
    assert exact_dedup.drop_duplicates(none).count() == ngram_join.drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_mix_with_empty_texts_matches_plain_sums(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(i, [None, "", "w " * int(rng.integers(1, 9))][int(rng.integers(3))], [None, "a", "b", "c"][i % 7 % 4])
            for i in range(900)]
    rows += [(1000 + i, "", "only empty") for i in range(5)]
    words = defaultdict(int)
    for _, text, source in rows:
        words[source] += len((text or "").split())
    weight = dict(zip(sorted(words, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2)))
    total, target, open_ = sum(words.values()), {}, set(words)
    while open_:  # the plain form of water-filling: fix sources above their limit until there is none
        share = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= 3 * words[s]}
        target |= {s: 3 * words[s] for s in full} or {s: weight[s] * share for s in open_}
        open_ = open_ - full if full else set()
    taken = defaultdict(int)
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=seed).collect():
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in words)


def plain_merges(encoder, chunk, skips):
    """Merge the best pair of neighbours again and again; skipped pairs stay out until a neighbour changes."""
    parts, out = [(i, i + 1) for i in range(len(chunk))], set()
    for skip in skips:
        best = min(((encoder.rank[chunk[a[0]:b[1]]], a[0], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                    if chunk[a[0]:b[1]] in encoder.rank and (a, b) not in out), default=None)
        if best is None:
            return [chunk[a:b] for a, b in parts]
        i = best[2]
        if skip:
            out.add((parts[i], parts[i + 1]))
        else:
            parts[i:i + 2] = [(parts[i][0], parts[i + 1][1])]
    raise AssertionError("more candidates than skips")


def test_skipped_merges_match_a_plain_agenda():
    with open(MODEL, "rb") as f:
        encoder = merge_dropout.PieceEncoder(f.read(), 0.3, 5)
    rng = np.random.default_rng(6)
    for chunk in (" international", " understanding", " aaaaaaaaaaaa", " 漢é", " x", " misunderstandings"):
        skips = (rng.random((40, 64)) < 0.3).astype(np.uint8)
        want = [plain_merges(encoder, chunk, turns) for turns in skips]
        assert [encoder.merge_long(chunk, turns.tobytes()) for turns in skips] == want
        bits = np.packbits(skips, axis=1, bitorder="little").view("<u8").ravel()
        side_by_side = encoder.merge_short([chunk, *[chunk[:-1]] * 40, *[chunk] * 39], np.insert(bits, 1, bits))[0]
        assert [side_by_side[0], *side_by_side[41:]] == [encoder._ids(pieces) for pieces in want]


def test_a_word_takes_many_segmentations_and_what_is_known_changes_none(monkeypatch):
    with open(MODEL, "rb") as f:
        model = f.read()
    texts = [f"international understanding {i} international the of and" for i in range(400)]
    texts.append("the understanding of international " * 300 + "y" * 500)
    encoder = merge_dropout.PieceEncoder(model, 0.1, 1)
    found = [encoder.encode(t).tolist() for t in texts]
    assert [encoder.encode(t).tolist() for t in texts] == found
    assert [encoder.decode(f) for f in found] == texts
    assert len({tuple(f[:-8]) for f in found}) > 60
    assert np.unpackbits(encoder.skips(merge_dropout._mixed(np.arange(20_000, dtype=np.uint64))).view(np.uint8)
                         ).mean() == pytest.approx(0.1, abs=0.002)
    monkeypatch.setattr(merge_dropout, "CACHE", 0)
    fresh = merge_dropout.PieceEncoder(model, 0.1, 1)
    assert [fresh.encode(t).tolist() for t in texts] == found


def test_an_encoder_keeps_little_of_a_large_vocabulary():
    with open(MODEL, "rb") as f:
        encoder = merge_dropout.PieceEncoder(f.read(), 0.1, 1)
    # Words made up for this test, all of them different.
    letters = np.random.default_rng(4).integers(ord("a"), ord("z") + 1, (250_000, 7), dtype=np.uint8)
    words = [w.tobytes().decode() for w in letters]
    tracemalloc.start()
    try:
        for i in range(0, len(words), 10_000):
            encoder.encode(" ".join(words[i:i + 10_000]))
        assert tracemalloc.get_traced_memory()[0] < 45e6
    finally:
        tracemalloc.stop()


def test_addresses_with_line_breaks_survive_the_archives(spark, tmp_path):
    rows = [("a\r\nb", "http://h/1\r\nX: y", "z" * 200), ("100%25", None, "z" * 200), (" c ", "http://h/\n", None)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    read = {r.page_id: r for r in warc.read_pages(warc.write_pages(pages, f"{tmp_path}/warc")).collect()}
    assert read.keys() == {r[0] for r in rows}
    assert read["a\r\nb"].refers_to == "100%25" and read["a\r\nb"].url == "http://h/1%0D%0AX:%20y"


def test_an_archive_may_compress_its_dictionary():
    import io
    import struct

    import zstandard

    record = warc.make_record("1", "u", b"payload" * 30, hashlib.sha256(b"payload" * 30).hexdigest(), None)
    words = zstandard.train_dictionary(2048, [f"{record}{i * i}".encode() for i in range(300)]).as_bytes()
    packed = zstandard.ZstdCompressor().compress(words)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)).compress(record)
    archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + frame
    assert [r["page_id"] for r in warc.read_archive(io.BytesIO(archive))] == ["1"]


def test_rows_are_placed_by_a_plain_lookup(spark, docs):
    names = [f"s{i}" for i in range(7)]
    slots = sharding.claim_slots(names, 101)
    placed = sharding.place_on_shards(docs, "doc_id", names, 101).collect()
    assert len(placed) == len(ROWS) and all(names[slots[r.slot]] == r.shard for r in placed)
    assert len({r.shard for r in placed if r.doc_id is None}) == 1
    with pytest.raises(ValueError):
        sharding.claim_slots(names, 4096)


def test_trees_match_a_plain_walk():
    rng = np.random.default_rng(4)
    x = rng.random((500, 4)).round(1)
    forest = boosted_trees.fit_forest(x, (x[:, 0] + x[:, 1] > 1).astype(float))

    def walk(row):
        total = forest.start
        for node in forest.roots:
            while forest.left[node] != node and forest.left[node] >= 0:
                node = forest.left[node] + int(row[forest.feature[node]] > forest.threshold[node])
            total += forest.value[node]
        return 1 / (1 + np.exp(-total))

    assert forest.predict(x) == pytest.approx(np.array([walk(r) for r in x]))


def test_the_whole_pipeline_on_odd_rows(spark, tmp_path):
    # Made-up insults among harmless words, copies, near copies, repeated and missing ids.
    rng = np.random.default_rng(8)
    plain = [f"{a}{b}" for a in ("to", "ma", "re", "li", "so") for b in ("ral", "ten", "vis", "nop", "kel")]
    rows = [(i, " ".join([*rng.choice(plain, 60), *["grumblefonk"] * (i % 5 == 0)]), "ab"[i % 2]) for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    clean = [r for r in rows if r[0] % 5]
    rows += [(900, clean[0][1].upper(), "a"), (901, clean[1][1] + " end", None), (clean[2][0], "alone here", "a"),
             (None, None, "a"), (None, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "source"]
        kept[name] = [r.text for r in docs.collect()]
    toxic, exact, near, mix = kept.values()
    assert not any("grumblefonk" in (t or "") for t in toxic) and len(toxic) == len(clean) + 5
    assert Counter((t or "").lower() for t in exact) == Counter({(t or "").lower() for t in toxic})
    assert len(near) == len(exact) - 1 and "alone here" in near
    assert set(mix) <= set(near) and "" not in mix and None not in mix
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(mix)


def test_toxicity_learns_from_long_texts(spark):
    # One made-up insult, found only in texts longer than what is fitted of a text.
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(["grumblefonk" if i % 3 == 0 and j % 9 == 0 else f"w{rng.integers(50)}" for j in range(400)]))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    score = toxicity.toxicity_model(docs, labels, max_fit_chars=1200)
    found = docs.groupBy((F.col("doc_id") % 3 == 0).alias("toxic")).agg(
        F.min(score("text")).alias("least"), F.max(score("text")).alias("most")).orderBy("toxic").collect()
    assert found[0].most < found[1].least
    assert docs.limit(0).select(score("text")).count() == 0
