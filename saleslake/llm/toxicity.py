"""Toxicity of documents from embeddings of parts of words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import fitting_labels

BUCKETS = 1 << 17
#: Words whose embeddings are averaged before the softmax.
WINDOW = 3
#: Words whose logits a task keeps; beyond that it starts again.
CACHE = 500_000
#: Places of a long text from which it is sampled for fitting.
FIT_PIECES = 50

_words = re.compile(r"\w+").findall


def word_parts(word: str) -> list[int]:
    """Buckets of a word and of its runs of 3, 5 and 7 bytes, with marks at both ends."""
    marked = f"<{word}>".encode()
    parts = [marked[i:i + n] for n in (3, 5, 7) for i in range(len(marked) - n + 1)]
    return [x & (BUCKETS - 1) for x in map(zlib.crc32, [marked, *parts])]


class _Batch:
    """Windows of some documents as arrays: parts by word, words by window, windows by document."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        number: dict[str, int] = {}
        words, windows, docs = [], [], []
        for i, text in enumerate(texts):
            found = [number.setdefault(w, len(number)) for w in _words(text.lower())]
            for at in range(0, len(found), WINDOW):
                windows.append(len(words))
                docs.append(i)
                words += found[at:at + WINDOW]
        parts = [word_parts(w) for w in number]
        self.parts, self.part_of = np.unique(np.concatenate(parts), return_inverse=True)
        self.part_count = np.array([len(p) for p in parts])
        self.part_start = np.cumsum(self.part_count) - self.part_count
        self.words = np.array(words)
        self.window_start = np.array(windows)
        self.window_count = np.diff([*windows, len(words)])
        self.doc = np.array(docs)
        self.toxic = toxic[self.doc]
        self.share = 1 / np.bincount(self.doc)[self.doc]
        self.doc_start = np.flatnonzero(np.diff(self.doc, prepend=-1))


def fit_word_logits(
    texts: list[str],
    toxic: np.ndarray,
    dim: int = 8,
    epochs: int = 20,
    batch: int = 128,
    rate: float = 0.5,
    seed: int = 5,
) -> tuple[np.ndarray, float]:
    """Train part embeddings and the softmax over their averages together.

    A window's embedding is the mean of its words', a word's the mean of its
    parts'.  Labels are known per document only: at first every window of a
    toxic document counts as toxic, later only the one that the model finds most
    toxic; in other documents no window is.

    With two classes the softmax depends on the difference of their weights, one
    direction.  So one number per part passes forward (its embedding along the
    direction) and one passes back (its share in the error), and the gradients
    of embeddings and direction are products with it.  The result is the logit
    of each part, and the bias.
    """
    rng = np.random.default_rng(seed)
    used = [i for i, t in enumerate(texts) if _words(t)]
    texts, toxic = [texts[i] for i in used], np.asarray(toxic)[used]
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(BUCKETS, np.float32), -6.0 if not toxic.sum() else 6.0
    embedding = np.zeros((BUCKETS, dim), np.float32)
    direction, bias = rng.normal(0, 1, dim), -3.0
    steps = [np.full(BUCKETS, 1e-8, np.float32), 1e-8, 1e-8]
    batches = [_Batch(texts[i:i + batch], toxic[i:i + batch]) for i in range(0, len(texts), batch)]
    for epoch in range(epochs):
        for b in (batches[i] for i in rng.permutation(len(batches))):
            own = embedding[b.parts]
            word = np.add.reduceat((own @ direction)[b.part_of], b.part_start) / b.part_count
            logit = np.add.reduceat(word[b.words], b.window_start) / b.window_count + bias
            top = logit == np.maximum.reduceat(logit, b.doc_start)[b.doc]
            weight = b.share + top
            if epoch >= epochs // 4:
                weight[(b.toxic == 1) & ~top] = 0
            error = (1 / (1 + np.exp(-np.clip(logit, -60, 60))) - b.toxic) * weight / len(b.doc_start)
            by_word = np.bincount(b.words, (error / b.window_count).repeat(b.window_count), len(b.part_count))
            by_part = np.bincount(b.part_of, (by_word / b.part_count).repeat(b.part_count), len(b.parts))
            change, turn, shift = by_part[:, None] * direction, by_part @ own, error.sum()
            steps[0][b.parts] += (change**2).mean(1)
            embedding[b.parts] -= rate * change / np.sqrt(steps[0][b.parts])[:, None]
            steps[1] += (turn**2).mean()
            direction -= 0.3 * rate * turn / np.sqrt(steps[1])
            steps[2] += shift**2
            bias -= 0.3 * rate * shift / np.sqrt(steps[2])
    return embedding @ direction.astype(np.float32), float(bias)


def text_scorer(logits: np.ndarray, bias: float) -> Callable[[str], float]:
    """Scores a text by its most toxic window; a text without words by the bias."""
    known: dict[str, float] = {}

    def score(text: str) -> float:
        words = _words(text.lower())
        if len(known) > CACHE:
            known.clear()
        new = list(set(words).difference(known))
        if new:
            parts = [word_parts(w) for w in new]
            sizes = np.fromiter(map(len, parts), int, len(parts))
            flat = np.fromiter(chain.from_iterable(parts), int, sizes.sum())
            known.update(zip(new, (np.add.reduceat(logits[flat], np.cumsum(sizes) - sizes) / sizes).tolist()))
        at = np.arange(0, len(words), WINDOW)
        top = bias
        if words:
            total = np.add.reduceat(np.fromiter(map(known.__getitem__, words), float, len(words)), at)
            top += (total / np.diff([*at, len(words)])).max()
        return float(1 / (1 + np.exp(-np.clip(top, -60, 60))))

    return score


def toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fit_rows: int = 5_000,
    max_fit_chars: int = 50_000,
) -> Callable[[Column], Column]:
    """A column expression that scores texts from 0 to 1, higher: more toxic.

    It is fitted to at most ``max_fit_rows`` labelled documents outside the
    held-out fold.  Of a text of more than ``max_fit_chars`` characters as many
    are taken, in pieces from all of its parts, which bounds what reaches the
    driver.  Whole texts are scored.  Null and empty ones get the score of no words.
    """
    spark = docs.sparkSession
    chosen = fitting_labels(labels.withColumnRenamed(label, "__label").select(id_col, "__label"),
                            id_col, "__label", max_fit_rows)
    size = F.char_length("text")
    place = lambda i: (i * size / FIT_PIECES).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(FIT_PIECES - 1)),
                         lambda i: F.substring("text", place(i), F.lit(max_fit_chars // FIT_PIECES)))
    fit = (
        docs.select(F.col(id_col), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
        .withColumn("text", F.when(size <= max_fit_chars, F.col("text")).otherwise(F.array_join(pieces, " ")))
        .join(F.broadcast(chosen), id_col)
        .orderBy(F.xxhash64(id_col), id_col).limit(max_fit_rows).select("text", "label").toPandas())
    shared = spark.sparkContext.broadcast(fit_word_logits(list(fit["text"]), fit["label"].to_numpy()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = text_scorer(*shared.value)
        for texts in batches:
            yield pd.Series([one(t or "") for t in texts], dtype=float)

    return score
