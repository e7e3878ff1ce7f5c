"""Statistics of whole documents that quality rules and classifiers judge by."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from saleslake.llm.common import WORD, map_texts

SYMBOLS = "#*$%&|<>"
#: Length in words of the windows whose repetition counts.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = (
    "mean_word_chars",    # characters per word
    "symbols_per_word",
    "upper_share",        # upper-case letters among the characters of words
    "digit_share",
    "mark_share",         # . , ! ? ; : among the characters of words
    "exclaim_per_word",
    "distinct_share",     # different words among all words
    "top_word_share",     # the most frequent word among all words
    "dup_line_share",     # repeated lines among lines
    "repeat_share",       # words in repeated windows among all words
    "same_next_share",    # words equal to the word before them
    "words_per_line",
)
SCHEMA = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATIOS)])
#: What models may judge by.
FEATURES = (*COUNTS, *RATIOS)

_SPACES = " \t\n\v\f\r"
_MIXERS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more.

    ``ids`` numbers the words; equal words have equal numbers.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    key = np.zeros(n, np.uint64)
    for i in range(window):
        key += (ids[i:i + n].astype(np.uint64) + np.uint64(1)) * _MIXERS[i % WINDOW]
        key ^= key >> np.uint64(29)
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edge = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def describe(text: str, find=re.compile(WORD).findall) -> tuple:
    """The values of ``COUNTS`` and ``RATIOS`` for one text."""
    words = find(text)
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    dup_lines = len(lines) - len(set(lines))
    chars = len(text) - sum(text.count(c) for c in _SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    repeat = repeated_words(ids)
    per_word, per_char = max(n, 1), max(chars, 1)
    raw = np.frombuffer(text.encode(), np.uint8)
    ascii_counts = np.bincount(raw, minlength=256)
    return (
        n, chars, symbols, dup_lines, repeat,
        chars / per_word,
        symbols / per_word,
        int(ascii_counts[65:91].sum()) / per_char,
        int(ascii_counts[48:58].sum()) / per_char,
        int(ascii_counts[[33, 44, 46, 58, 59, 63]].sum()) / per_char,
        int(ascii_counts[33]) / per_word,
        len(number) / per_word,
        int(np.bincount(ids).max()) / n if n else 0.0,
        dup_lines / max(len(lines), 1),
        repeat / per_word,
        int(np.count_nonzero(ids[1:] == ids[:-1])) / per_word,
        n / max(len(lines), 1),
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of statistics per document; null and empty texts have zeros."""
    def make():
        return lambda texts: list(zip(*map(describe, texts))) or [()] * len(FEATURES)

    return map_texts(docs, id_col, text_col, make, SCHEMA)
