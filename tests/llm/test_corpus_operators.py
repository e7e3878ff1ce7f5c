"""Corpus operators against brute-force versions, over small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import io
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import (
    boosted_trees, exact_dedup, license_texts, licenses, merge_dropout, mixing, ngram_join, quality_rules, sharding,
    statistics, toxicity, warc,
)

BASE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river"
SCHEMA = "doc_id long, text string, source string, score double, id string, digest string"


def near(k: int) -> str:
    """A long text with one word changed: near copies of each other."""
    words = (BASE + " " + BASE[::-1] + " ").split() * 3 + [f"w{i}" for i in range(60)]
    words[(k * 7) % len(words)] = f"changed{k}"
    return " ".join(words)


#: Made up for the tests: nulls, empty and white texts, copies, other alphabets, odd characters, a long text.
TEXTS = [
    None, "", "   \n\t ", "one", "Hello World", "hello WORLD", "hello world", "ÀB hello", "àb hello",
    "Licensed under CC BY-NC 4.0. All rights reserved. CC BY", "GNU General Public License general public license",
    "Licensed under the Apache License, Version 2.0.\nx", "tab\tand\x0bvertical space ▁ ▁▁ 😀 漢字 \x00",
    "a b c d e f g h " * 6, "line\nline\n\nline\nother", "x" * 5000, BASE, BASE.upper(), *(near(k) for k in range(6)),
    " ".join(f"long{i % 977}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text once, some rows twice, and extra columns whose names results also use."""
    rows = [(i, t, [None, "a", "b"][i % 3], 1.0, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_license_phrases_match_a_word_by_word_search(docs, empty):
    want = []
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        found = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                       if words[at:at + len(phrase.split())] == phrase.split())
        want.append((i, len(words), found))
    got = [(r.doc_id, r.n_words, sorted((s.first_word, s.label) for s in r.spans if s.phrase))
           for r in licenses.scan_licenses(docs).collect()]
    assert sorted(got) == want
    assert licenses.scan_licenses(empty).count() == 0


def test_notices_are_found_with_gaps_and_changes():
    automaton = licenses.license_automaton()
    mit = licenses.NOTICES["mit"]
    changed = "Intro. " + mit.replace("publish,", "publish again and again,").replace("substantial", "large") + " End."
    _, spans = automaton.scan(changed, 4, 12, 0.6)
    assert [s[0] for s in spans] == ["mit"]
    assert automaton.scan(" ".join(mit.split()[:20]), 4, 12, 0.6)[1] == []


@pytest.mark.parametrize("table", ["MENTIONS", "NOTICES", "FULL_TEXTS"])
def test_each_license_text_has_one_label(table):
    automaton = licenses.license_automaton()
    for label, text in getattr(license_texts, table).items():
        words = text.split()
        _, spans = automaton.scan(f"Some words before. {text} Some words after.", 4, 12, 0.6)
        assert [s[0] for s in spans if not s[1]] == [label]
        assert [s[2:] for s in spans if not s[1]] == [(3, 2 + len(list(licenses.words(text))), 1.0)]
        if len(words) > 60:  # every tenth word is another one
            changed = " ".join("other" if i % 10 == 9 else w for i, w in enumerate(words))
            assert [s[0] for s in automaton.scan(changed, 4, 12, 0.6)[1] if not s[1]] == [label]


def test_licenses_in_a_row_are_told_apart():
    texts = license_texts.FULL_TEXTS
    for order in (list(texts), list(texts)[::-1]):
        _, spans = licenses.license_automaton().scan("\n\n".join(texts[label] for label in order), 4, 12, 0.6)
        assert [s[0] for s in spans] == order


def test_near_duplicates_match_all_pairs(docs, empty, monkeypatch):
    sets = {i: set(ngram_join.ngrams(t or "").tolist()) for i, t in enumerate(TEXTS)}
    links, root = Counter(), {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    want = sorted(((i, root[i], links[i]) for i in sets), key=repr)
    assert max(links.values()) == 5
    assert rows(ngram_join.near_duplicates(docs), "doc_id", "class_id", "n_links") == want
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)  # the group is now compared in pairs of blocks
    assert rows(ngram_join.near_duplicates(docs), "doc_id", "class_id", "n_links") == want
    assert ngram_join.near_duplicates(empty).count() == 0
    assert ngram_join.drop_near_duplicates(docs).count() == len(set(root.values()))


def test_a_chain_of_edges_has_one_root(spark):
    edges = spark.createDataFrame([(e, e + k) for e in range(40) for k in (0, 1)] + [(90, 77), (90, 78)],
                                  "edge long, class long")
    assert {(r["class"], r.root) for r in ngram_join.connect(edges).collect()} == {
        *((c, 0) for c in range(41)), (77, 77), (78, 77)}


def test_bands_reach_the_recall():
    bands, per_band = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**per_band) ** bands >= 0.999


def test_exact_duplicates_with_and_without_digest_collisions(docs, empty):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[(text or "").encode().lower()].append(i)
    want = sorted(((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g), key=repr)
    columns = ("doc_id", "keep_id", "group_size", "kept")
    assert rows(exact_dedup.deduplicate(docs), *columns) == want
    assert rows(exact_dedup.deduplicate(docs, digest=lambda c: bytes([zlib.crc32(c) % 3])), *columns) == want
    assert exact_dedup.deduplicate(empty).count() == 0
    left = exact_dedup.drop_duplicates(docs.union(docs.where("doc_id = 4 or doc_id = 6")))
    assert left.columns == docs.columns
    assert rows(left, "doc_id") == sorted(((max(g),) for g in groups.values()), key=repr)


def test_state_remembers_digests_of_earlier_runs(spark, tmp_path):
    schema = "id long, digest binary, locator long"
    for first in (0, 10):
        spark.createDataFrame([(first + i, bytes([i % 2]), first + i) for i in range(4)], schema).write.mode(
            "append").parquet(f"{tmp_path}/in")
        known = exact_dedup.remember(spark, f"{tmp_path}/in", spark.read.parquet(f"{tmp_path}/in").schema,
                                     f"{tmp_path}/state")
    assert rows(known, "keep_id", "group_size") == [(12, 4), (13, 4)]


def test_pages_survive_the_archives(spark, tmp_path):
    long = "page " * 40
    html = [None, "", "short", "short", long, long, "é漢\x00\r\n\r\n", long + "x"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    read = warc.read_pages(warc.write_pages(pages, f"{tmp_path}/warc")).collect()
    want = {str(i): (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                     *(("revisit", "4", None) if i == 5 else ("response", None, (h or "").encode())))
            for i, h in enumerate(html)}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                        None if r.payload is None else bytes(r.payload))
            for r in read} == want
    assert warc.read_pages(warc.write_pages(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    record = warc.make_record("1", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    out.write(warc.write_archive(out, b"").compress(record))
    assert [r["payload"] for r in warc.read_archive(io.BytesIO(out.getvalue()))] == [b"payload"]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))
    for wrong in (record.replace(b"payload", b"paylaod"), record + b"x", record.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(wrong)


def test_counts_match_a_plain_count(docs, empty):
    want = []
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated)))
    assert rows(statistics.document_statistics(docs), "doc_id", *statistics.COUNTS) == sorted(want, key=repr)
    assert statistics.document_statistics(empty).count() == 0


def test_rules_cover_bad_rows_and_run_as_spark_conditions(spark, docs):
    rng = np.random.default_rng(1)
    table = {"a": rng.random(600), "b": rng.random(600)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.5)
    found = quality_rules.learn_rules(table, bad)
    frame = spark.createDataFrame(list(zip(table["a"].tolist(), table["b"].tolist(), bad.tolist())),
                                  "a double, b double, bad boolean")
    assert frame.where((quality_rules.decision(found) > 0) != F.col("bad")).count() <= 12
    none = quality_rules.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none.where("kept = base_failed").count() == 0


def test_trees_learn_and_score_empty_tables(spark, docs):
    rng = np.random.default_rng(2)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosted_trees.fit_forest(x[:1500], y[:1500])
    assert ((forest.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    scored = boosted_trees.score_quality(docs, spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int"))
    assert scored.where("score between 0 and 1").count() == len(TEXTS)


def test_toxicity_knows_unseen_misspellings():
    # Made-up insults among harmless words.
    rng = np.random.default_rng(3)
    plain = [f"{a}{b}" for a in ("to", "ma", "re", "li", "so") for b in ("ral", "ten", "vis", "nop", "kel")]
    toxic = np.arange(400) % 4 == 0
    texts = [" ".join([*rng.choice(plain, 40), *(["grumblefonk", "grumblefonks"][i % 8 // 4:][:1] if t else [])])
             for i, t in enumerate(toxic)]
    score = toxicity.text_scorer(*toxicity.fit_word_logits(texts, toxic.astype(int)))
    assert score(" ".join(plain) + " grumblefonkz " + " ".join(plain)) > 0.5 > score(" ".join(plain))
    assert score("") < 0.5


def test_slots_are_shared_evenly_and_mostly_stay(spark, docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.claim_slots(names, 5003), sharding.claim_slots(names[:-1], 5003)
    shares = Counter(before).values()
    assert max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 5003
    placed = sharding.place_on_shards(docs, "doc_id", names)
    assert placed.count() == len(TEXTS) and placed.where("shard is null").count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    # Made-up sources, one with most words and one that reaches its limit.
    sizes = [(i, "w " * (i % 7 + 1), "big" if i % 3 else "mid") for i in range(300)] + [(900, "w " * 5, None)]
    mix = mixing.mix_sources(spark.createDataFrame(sizes, "doc_id long, text string, source string"), seed=1)
    found = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                      F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in found)
    assert {r.source: r.target for r in found}[None] == 15
    assert sum(r.target for r in found) == pytest.approx(sum(r["size"] for r in found))
    assert mix.where("taken > 3 * size").count() == 0
    assert mixing.mix_sources(docs).count() == len(TEXTS)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_pieces_decode_to_the_text(docs, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = merge_dropout.encode_pieces(docs, path, dropout=0.3, verify=True).cache()
    assert encoded.where("lossless").count() == len(TEXTS)
    assert rows(merge_dropout.decode_pieces(encoded, path), "doc_id", "text") == sorted(
        ((i, t or "") for i, t in enumerate(TEXTS)), key=repr)
    assert merge_dropout.encode_pieces(empty, path).count() == 0
    model = open(path, "rb").read()
    plain, own = sentencepiece.SentencePieceProcessor(model_proto=model), merge_dropout.PieceEncoder(model)
    for text in (t for t in TEXTS if t and "▁" not in t):
        assert own.encode(text).tolist() == plain.encode(text)
    seeds = [merge_dropout.PieceEncoder(model, 0.3, seed).encode(BASE).tolist() for seed in (1, 1, 2)]
    assert seeds[0] == seeds[1] != seeds[2]
