"""Licences in documents, found with a suffix automaton of licence texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame

from saleslake.llm.common import map_texts
from saleslake.llm.license_texts import FULL_TEXTS, MENTIONS, NOTICES, PHRASES

#: Runs of ASCII letters and digits and of all characters beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SCHEMA = """n_words long,
    spans array<struct<label: string, phrase: boolean, first_word: long, last_word: long, coverage: double>>"""


def words(text: str) -> Iterator[str]:
    """Words in lower case, one at a time.  Words with other than ASCII letters stay as they are."""
    for found in re.finditer(LICENSE_WORD, text):
        word = found[0]
        yield word.lower() if word.isascii() else word


class LicenseAutomaton:
    """The suffix automaton of several token sequences.

    After each token of a text it knows the longest run of tokens, ending
    there, that stands somewhere in a template (the matching statistic).
    """

    def __init__(self, templates: Sequence[tuple[str, list[str]]], phrases: Mapping[str, list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # templates and places in them where a state's runs end
        self.templates = [(label, len(tokens)) for label, tokens in templates]
        for t, tokens in [*enumerate(tokens for _, tokens in templates), *((None, p) for p in phrases.values())]:
            last = 0
            for i, token in enumerate(tokens):
                last = self._extend(last, token)
                if t is not None:
                    self.ends[last].add((t, i + 1))
        order = sorted(range(1, len(self.link)), key=lambda s: -self.length[s])
        for s in order:
            self.ends[self.link[s]] |= self.ends[s]
        # Phrases that end where a state's match ends, from each state's suffixes.
        at = {self._walk(tokens): (label, len(tokens)) for label, tokens in phrases.items()}
        self.phrases: list[tuple[tuple[str, int], ...]] = [()] * len(self.link)
        for s in reversed(order):
            here = self.phrases[self.link[s]]
            self.phrases[s] = (*here, at[s]) if s in at else here

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append(dict(self.next[like]) if like is not None else {})
        self.link.append(self.link[like] if like is not None else -1)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _redirect(self, state: int, token: str, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(token) == old:
            self.next[state][token] = new
            state = self.link[state]

    def _split(self, state: int, token: str) -> int:
        """The state of exactly the runs that ``state`` and ``token`` make, cut from a longer one if need be."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, like=target)
        self.link[target] = copy
        self._redirect(state, token, target, copy)
        return copy

    def _extend(self, last: int, token: str) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, state = self._state(self.length[last] + 1), last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, token)
        return new

    def _walk(self, tokens: list[str]) -> int:
        state = 0
        for token in tokens:
            state = self.next[state][token]
        return state

    def statistics(self, tokens: Iterator[str]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest match) after each token that matches something."""
        state = length = 0
        following, link, longest = self.next, self.link, self.length
        start = following[0]
        for i, token in enumerate(tokens):
            if token not in start:
                if length:
                    yield i, 0, 0
                    state = length = 0
                self.seen = i + 1
                continue
            while token not in following[state]:
                state = link[state]
                length = longest[state]
            state = following[state][token]
            length += 1
            self.seen = i + 1
            yield i, state, length

    def scan(self, text: str, min_match: int, max_gap: int, min_coverage: float) -> tuple[int, list[tuple]]:
        """The number of words, and the phrase and template spans of a text.

        Matches of ``min_match`` tokens or more are chained while they go on in
        the same template, in order and at most ``max_gap`` tokens apart.  A
        chain that covers ``min_coverage`` of its template is a span; of spans
        at the same place only the best stays (see :func:`best_spans`).
        """
        phrases: list[tuple] = []
        spans: list[tuple] = []
        # By template, then by the place in it where a chain ends: covered tokens, first and last word.
        chains: dict[int, dict[int, tuple[int, int, int]]] = {}
        self.seen = 0

        def close(template: int, before: float) -> dict[int, tuple[int, int, int]]:
            """Turn chains that ended before a word into spans; returns the others."""
            label, size = self.templates[template]
            alive = {}
            for end, chain in chains.get(template, {}).items():
                if chain[2] >= before:
                    alive[end] = chain
                elif chain[0] >= min_coverage * size:
                    spans.append((chain[1], chain[2], chain[0], chain[0] / size, label))
            return alive

        def add(last: int, state: int, length: int) -> None:
            first = last - length + 1
            found: dict[int, list[int]] = {}
            for template, end in self.ends[state]:
                found.setdefault(template, []).append(end)
            for template, ends in found.items():
                alive = close(template, first - max_gap)
                longer = {}
                for end in ends:
                    longer[end] = max([(length, first, last), *(
                        (covered + min(length, end - place, last - stop), start, last)
                        for place, (covered, start, stop) in alive.items() if place < end)])
                chains[template] = alive | {e: max(c, alive.get(e, c)) for e, c in longer.items()}

        before = (0, 0, 0)
        for now in self.statistics(words(text)):
            i, state, length = now
            if before[2] >= min_match and length <= before[2]:  # the match that ended one token ago could not grow
                add(*before)
            for label, size in self.phrases[state]:
                if size <= length:
                    phrases.append((label, True, i - size + 1, i, 1.0))
            before = now
        if before[2] >= min_match:
            add(*before)
        for template in chains:
            close(template, float("inf"))
        return self.seen, phrases + [(label, False, first, last, coverage)
                                     for first, last, _, coverage, label in best_spans(spans)]


def best_spans(spans: list[tuple]) -> list[tuple]:
    """One span for each place of a text, in order.

    Licences share sentences, so one passage can cover several templates.  Where
    two spans share more than half of the shorter one, the one that covers more
    tokens stays; if they are equal, the one that covers more of its template.
    """
    best: list[tuple] = []
    for span in sorted(spans):
        if best:
            first, last, covered, coverage, _ = best[-1]
            shared = min(last, span[1]) - max(first, span[0]) + 1
            if 2 * shared > min(last - first, span[1] - span[0]) + 1:
                if span[2:4] > (covered, coverage):
                    best[-1] = span
                continue
        best.append(span)
    return best


@lru_cache(maxsize=1)
def license_automaton() -> LicenseAutomaton:
    split = lambda text: list(words(text))
    return LicenseAutomaton(
        [(label, split(text)) for texts in (MENTIONS, NOTICES, FULL_TEXTS) for label, text in texts.items()],
        {label: split(phrase) for phrase, label in PHRASES.items()})


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Number of words and licence spans of every document.

    A span has a label, its first and last word (counted from 0), whether it is
    a fixed phrase, and the share of the licence text that it covers.  Null and
    empty texts have no words and no spans; repeated rows and ids are scanned row
    by row, and an empty table gives no rows.  A text is read as a stream of words,
    so memory grows with its spans only.
    """
    def make():
        automaton = license_automaton()
        return lambda texts: list(zip(*(automaton.scan(t, min_match, max_gap, min_coverage)
                                        for t in texts))) or [(), ()]

    return map_texts(docs, id_col, text_col, make, SCHEMA)
