"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import drop_rows, map_texts, mark, marked, small_batches, stage_table

NGRAM = 5
#: Different texts that one task compares with each other at a time, and their characters.
BLOCK_TEXTS = 256
BLOCK_CHARS = 16_000_000

_words = re.compile(r"\w+").findall


def choose_bands(threshold: float, recall: float, max_rows: int = 12, max_hashes: int = 128) -> tuple[int, int]:
    """Numbers of bands and of rows in a band.

    A pair of similarity s shares a band of r rows with probability s**r.  Of
    all pairs of numbers that find a pair at ``threshold`` with probability
    ``recall`` and need at most ``max_hashes`` hashes, the one with most rows is
    best: it makes the fewest dissimilar candidates.
    """
    for rows in range(max_rows, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("this recall needs more hashes")


def ngrams(text: str, n: int = NGRAM) -> np.ndarray:
    """Sorted different 64-bit hashes of the word n-grams of a text.

    Words are runs of letters and digits in lower case.  A text of fewer than
    ``n`` words is one n-gram; a text without words has none.
    """
    found = _words(text.lower())
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(n, len(one))
    out = np.zeros(len(one) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ one[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def min_hashes(grams: np.ndarray, starts: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """``count`` MinHash values for each run of ``grams`` that begins at ``starts``."""
    factors = np.random.default_rng(seed).integers(1, 2**63, (count, 2), dtype=np.uint64) | np.uint64(1)
    out = np.empty((len(starts), count), np.uint64)
    for i, (a, b) in enumerate(factors):
        mixed = (grams ^ b) * a
        mixed ^= mixed >> np.uint64(31)
        out[:, i] = np.minimum.reduceat(mixed, starts)
    return out


def _signatures(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """id, ``content`` (a 128-bit hash of the n-gram set; null without words) and one hash per band."""
    weights = np.random.default_rng(9).integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def make():
        def compute(texts: list[str]) -> list:
            sets = [ngrams(t) for t in texts]
            used = [i for i, s in enumerate(sets) if len(s)]
            content, band = [None] * len(texts), [None] * len(texts)
            if used:
                sizes = np.array([len(sets[i]) for i in used])
                hashes = min_hashes(np.concatenate([sets[i] for i in used]), np.cumsum(sizes) - sizes, bands * rows)
                grouped = (hashes.reshape(len(used), bands, rows) * weights).sum(2) + np.arange(bands, dtype=np.uint64)
                grouped = ((grouped ^ grouped >> np.uint64(29)) * weights[0]).astype(np.int64)
                for k, i in enumerate(used):
                    content[i], band[i] = xxhash.xxh3_128_digest(sets[i]), grouped[k].tolist()
            return [content, band]
        return compute

    return map_texts(docs, id_col, text_col, make, "content binary, bands array<long>")


def _linked(members: list[dict], band: int, threshold: float, cross: bool) -> Iterator[tuple[int, int, int]]:
    """For each member with a partner: its class, its partners' documents and its local component.

    ``cross`` compares only members of different sides.  Links of a pair that an
    earlier shared band also has are counted there, not here.
    """
    sets = [ngrams(m["text"]) for m in members]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    side = np.array([m["side"] for m in members])
    weight = np.array([m["copies"] for m in members])
    buckets = np.array([m["buckets"][:band] for m in members], np.int64).reshape(len(members), band)
    seen = np.zeros(grams.max() + 1, bool)
    near = np.zeros((len(members), len(members)), bool)
    links = np.zeros(len(members), np.int64)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        own = grams[start:start + size]
        seen[own] = True
        both = np.add.reduceat(seen[grams], starts, dtype=np.int64)
        seen[own] = False
        near[i] = both >= threshold * (sizes + size - both) - 1e-9
        near[i, i] = False
        if cross:
            near[i] &= side != side[i]
        partners = np.flatnonzero(near[i])
        if len(partners):
            earlier = ((buckets[partners] == buckets[i]) & (buckets[i] != 0)).any(1)
            links[i] = weight[partners[~earlier]].sum()
    left = near.any(1)
    while left.any():
        group = np.zeros(len(members), bool)
        edge = np.flatnonzero(left)[:1]
        name = members[edge[0]]["class"]
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero(near[edge].any(0) & ~group)
        left &= ~group
        for i in np.flatnonzero(group):
            yield members[i]["class"], int(links[i]), name


def _compare(rows: DataFrame, threshold: float) -> DataFrame:
    """Partner counts and local components of all members that share a bucket and block pair."""
    out = StructType.fromDDL("class long, links long, edge long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = lambda r: (r["bucket"], r["low"], r["high"])
        found: list[tuple[int, int, int]] = []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, pa.int64()) for x in zip(*found)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, out.names)

        for (bucket, low, high), group in groupby((r for b in batches for r in b.to_pylist()), key):
            members = list(group)
            if len(members) > 1:
                for cls, links, name in _linked(members, members[0]["band"], threshold, low != high):
                    edge = xxhash.xxh3_64_intdigest(f"{bucket} {low} {high} {name}") - 2**63
                    found.append((cls, links, edge))
            if len(found) > 10_000:
                yield flush()
        if found:
            yield flush()

    keys = ["bucket", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, out)


def connect(edges: DataFrame) -> DataFrame:
    """``class`` and ``root``, the smallest class connected to it through shared edges.

    ``edges`` has rows of ``edge`` and ``class``; an edge joins all its classes.
    In each round every class moves to the smallest class that it shares an edge
    with, and edges that are left with one class vanish, so a long chain takes
    few rounds.
    """
    edges = edges.select("edge", "class")
    roots = edges.select("class", F.col("class").alias("root")).distinct()
    while True:
        least = edges.groupBy("edge").agg(F.min("class").alias("root"), F.max("class").alias("most"))
        live = stage_table(edges.join(least.where("root < most").drop("most"), "edge"), "near-live")
        if live.isEmpty():
            return roots
        moves = stage_table(live.groupBy("class").agg(F.min("root").alias("next")), "near-moves")
        roots = stage_table(
            roots.join(moves.withColumnRenamed("class", "root"), "root", "left")
            .select("class", F.coalesce("next", "root").alias("root")), "near-roots")
        edges = live.select("edge", "class").join(moves, "class").select("edge", F.col("next").alias("class")).distinct()


def _texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the texts whose keys are ``wanted``; few others are shuffled."""
    shared = keyed.sparkSession.sparkContext.broadcast(mark(wanted, "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(marked(shared.value, [k.encode() for k in batch.column(0).to_pylist()]))

    rows = keyed.select("key", "text")
    return rows.mapInArrow(run, rows.schema).groupBy("key").agg(F.first("text").alias("text"))


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    n-grams is at least ``threshold``; classes are what links connect.  Returns
    the id of every row with ``class_id``, the smallest id of its class, and
    ``n_links``, the number of other rows linked to it.  Documents without words
    have no links and are classes of their own.  Rows that share an id are
    documents like others; a class whose rows all lack an id has a null
    ``class_id``.  An empty table gives an empty result.

    Documents with equal sets are one text from here on, with a number of
    copies.  Of all documents only hashes are shuffled; buckets with one
    text are dropped, as are buckets with the same members as another.  The
    texts left are compared on their full sets within their buckets.  A large
    bucket is cut into blocks, and each pair of blocks is compared by itself, so
    a task holds two blocks at most, and counts leave it instead of pairs.
    """
    return _judge(docs, threshold, recall, id_col, text_col).select(
        F.col("id").alias(id_col), "class_id", "n_links")


def _judge(docs: DataFrame, threshold: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """For every row its id, the ``key`` of its text, class and links, and whether it is ``first`` in its class."""
    bands, rows = choose_bands(threshold, recall)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.md5(text).alias("key"), text.alias("text"))
    signed = stage_table(
        _signatures(keyed.select(F.struct("id", "key", F.char_length("text").alias("chars")).alias("row"), "text"),
                    "row", "text", bands, rows).select("row.*", "content", "bands"),
        "near-signatures")
    classes = stage_table(
        signed.where("content is not null").groupBy("content").agg(
            F.min(F.struct(F.isnull("id").alias("none"), "id", "key")).alias("first_row"), F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("key", "chars", "bands")).alias("sample"))
        .select("content", "first_row", "copies", "sample.*")
        .withColumn("class", F.monotonically_increasing_id()), "near-classes")

    entries = classes.select("class", "chars", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("chars").alias("chars"), F.min("band").alias("band"),
        F.bit_xor(F.xxhash64("class")).alias("one"), F.bit_xor(F.xxhash64("class", F.lit(1))).alias("two"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).cast("int")
    buckets = stage_table(
        shared.where("members > 1").withColumn("blocks", blocks)
        .groupBy("members", "one", "two", "blocks").agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select("first.bucket", "blocks"), "near-buckets")
    wanted = stage_table(
        entries.select("class", "band", "bucket").join(buckets, "bucket")
        .groupBy("class").agg(F.collect_list(F.struct("band", "bucket", "blocks")).alias("places"))
        .join(classes.select("class", "key", "copies"), "class"), "near-wanted")

    in_band = lambda i: F.get(F.filter("places", lambda p: p["band"] == i), F.lit(0))["bucket"]
    members = (
        _texts(keyed, wanted).join(wanted, "key")
        .withColumn("buckets", F.array(*[F.coalesce(in_band(i), F.lit(0)) for i in range(bands)]))
        .select("class", "copies", "text", "buckets", F.explode("places").alias("at"))
        .select("class", "copies", "text", "buckets", "at.*")
        .withColumn("side", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                "side", "band", "class", "copies", "buckets", "text"))
    compared = stage_table(_compare(members, threshold), "near-compared")

    roots = connect(compared)
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    linked = classes.select("class", "first_row").join(roots, "class")
    names = linked.groupBy("root").agg(F.min("first_row").alias("root_row"))
    found = stage_table(
        classes.join(linked.join(names, "root").select("class", "root_row").join(links, "class"), "class", "left")
        .select("content", F.coalesce("root_row", "first_row").alias("first_row"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "near-found")
    wordless = F.col("content").isNull()
    return signed.select("id", "key", "content").join(found, "content", "left").select(
        "id", "key",
        F.when(wordless, F.col("id")).otherwise(F.col("first_row.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (wordless | F.col("id").eqNullSafe(F.col("first_row.id")) & (F.col("key") == F.col("first_row.key")))
        .alias("first"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that of the smallest id; columns as they are.

    Rows that share an id are judged one by one.  Rows without words stay; of rows
    with the same id and text one stays.
    """
    judged = _judge(docs, threshold, recall, id_col, text_col)
    found = judged.select("id", F.col("key").alias("digest"), F.col("first").alias("kept"))
    return drop_rows(docs, found, id_col, F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
