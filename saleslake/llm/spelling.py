"""Grouping of spelling variants: words one edit apart, led by the more frequent one.

Two words that differ by one inserted or deleted letter have letter counts at a
squared distance of 1, and of at most 2 if a letter is replaced.  So matrix
products of letter counts find all candidates, and only those are compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import small_batches, stage_table

#: Letters fall into 32 classes for counting; letters that share a class only add candidates.
CLASSES = 32
#: A word's block is the sum of its letters' weights, by code point modulo 6.  One edit moves a word by one
#: weight or by the difference of two, so its near words are in a few known blocks.
WEIGHTS = tuple(37**i for i in range(6))
#: Words in one matrix; larger blocks are cut into tiles by hash.
TILE_WORDS = 512
#: Longer words are compared one by one.
PADDED = 48


def find_words(docs: DataFrame, min_length: int = 1, letters: str = "A-Za-zÀ-ÿ",
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each word of each document as ``id`` and ``word``: maximal runs of letters, A-Z in lower case.

    Words shorter than ``min_length`` are left out.  Null texts have no words.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.col(f"`{text_col}`"), upper, upper.lower())
    runs = F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.explode(runs).alias("word"))


class _Words:
    """The words of many lists at once, as arrays."""

    def __init__(self, column: pa.ListArray):
        items = column.flatten()
        self.ends = column.offsets.to_numpy() - column.offsets[0].as_py()
        self.text, self.n = items.field("word"), items.field("n")
        self.words = self.text.to_pylist()
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.codes = np.frombuffer("".join(self.words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(self.words)), self.length)
        self.counts = np.bincount(
            owner * CLASSES + self.codes % CLASSES, minlength=len(self.words) * CLASSES,
        ).reshape(-1, CLASSES).astype(np.float32 if self.length.max(initial=0) < 2000 else np.float64)
        self.squares = np.square(self.counts).sum(1, keepdims=True)
        self.starts = np.cumsum(self.length) - self.length
        self.head, self.tail = (self._three(offset) for offset in (self.starts, self.starts + self.length - 3))

    def _three(self, at: np.ndarray) -> np.ndarray:
        """Three letters from each place on as one number."""
        return sum(self.codes[(at + k).clip(0, max(len(self.codes) - 1, 0))].astype(np.int64) << 21 * k for k in range(3))

    def letters(self, at: np.ndarray, pad: int, from_end: bool) -> np.ndarray:
        """The first or last letters of the words, padded to one width."""
        place = np.arange(PADDED)
        length = self.length[at, None]
        places = self.starts[at, None] + (length - 1 - place if from_end else place)
        return np.where(place < length, self.codes[places.clip(0, len(self.codes) - 1)], pad)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _may_be_near(a: _Words, b: _Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which candidates agree in three letters at one end, as words of seven letters and more do after one edit."""
    return (a.head[i] == b.head[j]) | (a.tail[i] == b.tail[j]) | (a.length[i] < 7) | (b.length[j] < 7)


def _verified(a: _Words, b: _Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which candidates are one edit apart: what agrees at both ends leaves at most one letter over."""
    longer = np.maximum(a.length[i], b.length[j])
    same = np.zeros(len(i), np.int64)
    for from_end in (False, True):
        equal = a.letters(i, 0, from_end) == b.letters(j, 1, from_end)
        same += np.where(equal.all(1), PADDED, equal.argmin(1))
    near = (same >= longer - 1) & (np.abs(a.length[i] - b.length[j]) <= 1)
    for k in np.flatnonzero(longer > PADDED):
        near[k] = one_edit_apart(a.words[i[k]], b.words[j[k]])
    return near


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the words of each pair of tiles, in both directions."""
    for batch in small_batches(batches, 1024):
        a, b = _Words(batch.column(0)), _Words(batch.column(1))
        left = np.hstack([a.counts, a.squares, np.ones_like(a.squares)])
        right = np.hstack([-2 * b.counts, np.ones_like(b.squares), b.squares])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        last = batch.num_rows - 1
        for k, same_tile in enumerate(batch.column(2).to_pylist()):
            rows, columns = left[a.ends[k]:a.ends[k + 1]], right[b.ends[k]:b.ends[k + 1]]
            i, j = np.divmod(np.flatnonzero((rows @ columns.T).ravel() <= 2), max(len(columns), 1))
            if same_tile:
                i, j = i[i < j], j[i < j]
            i, j = i + a.ends[k], j + b.ends[k]
            likely = _may_be_near(a, b, i, j)
            found.append((i[likely], j[likely]))
            waiting += len(found[-1][0])
            if waiting > 20_000 or k == last:
                i, j = (np.concatenate(x) for x in zip(*found))
                near = _verified(a, b, i, j)
                i, j = pa.array(i[near]), pa.array(j[near])
                for one, other, p, q in ((a, b, i, j), (b, a, j, i)):
                    yield pa.RecordBatch.from_arrays(
                        [one.text.take(p), other.text.take(q), other.n.take(q)], ["word", "near", "near_n"])
                found, waiting = [], 0


def _with_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.array(WEIGHTS)
    for batch in batches:
        words = batch.column(0).to_pylist()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *map(len, words)])
        total = np.concatenate([[0], np.cumsum(weights[codes % len(weights)])])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(total[ends]))], ["word", "n", "block"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of ``vocabulary`` (distinct ``word``, ``n``) that are one edit apart.

    One row per direction: ``word``, ``near``, ``near_n``.  Words meet only in
    blocks that one edit can connect, each pair of blocks once, and large blocks
    in tiles, so no task holds more than two tiles at a time.
    """
    placed = vocabulary.select("word", "n").mapInArrow(_with_block, "word string, n long, block long")
    sizes = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TILE_WORDS).alias("tiles"))
    tiles = stage_table(
        placed.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words")), "spelling-tiles")
    steps = [0, *(-w for w in WEIGHTS), *(a - b for k, a in enumerate(WEIGHTS) for b in WEIGHTS[:k])]
    others = tiles.select(
        F.explode(F.array(*[F.col("block") + F.lit(s) for s in steps])).alias("block"),
        F.col("block").alias("other_block"), F.col("tile").alias("other_tile"), F.col("words").alias("other_words"))
    same_block = F.col("block") == F.col("other_block")
    pairs = tiles.join(others, "block").where(~same_block | (F.col("tile") <= F.col("other_tile")))
    return pairs.select("words", "other_words", (same_block & (F.col("tile") == F.col("other_tile"))).alias("same")
                        ).mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that its forms lead to.  Each round doubles the steps taken."""
    found = stage_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage_table(found.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
        found = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return found


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """What each word is a variant of.

    ``words`` has a column ``word`` with one row per occurrence.  Distinct words
    of at least ``min_length`` letters and ``min_count`` occurrences take part.
    A word's form is its most frequent near word (ties: the first in code-point
    order) if that one occurs at least ``ratio`` times as often.

    Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (near
    words), ``form`` and ``form_n`` (null without one) and ``root``, the last
    word that forms lead to (the word itself without one).  Null words are left
    out; an empty table gives an empty result.  ``ratio`` must be over 1, so
    forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    vocabulary = stage_table(
        words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count), "spelling-words")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    leads = -F.col("best.order") >= F.col("n") * ratio
    found = stage_table(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.order")).alias("form_n")),
        "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
