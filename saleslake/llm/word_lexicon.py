"""Byte-pair encoding of words with a compiled lexicon of the frequent ones, and decoding.

For vocabularies whose merges stay within words and mark the word's end.  The
most frequent words of the corpus are encoded once and compiled into a minimal
acyclic transducer: an automaton over the words' bytes that shares beginnings
and endings and gives the ids on the way.  Workers map its file into memory.
All other words are merged one by one, with the same result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import small_batches

#: What the vocabulary file must say about words for this module to cut texts as it does.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that Python and the tokenizers library class alike.  Texts with others are cut by the library.
PLAIN = "\t-\r -~\xa0-ɏͰ-ӿ぀-ヿ一-鿯가-힣‐-‧"
_OTHER = re.compile(f"[^{PLAIN}]")
_WORDS = re.compile(r"[^\W\d_²³¹¼½¾]+|'(?:s|t|re|ve|m|ll|d)|[\d²³¹¼½¾]|(?:[^\s\w]|_)+").findall
_NEVER = 1 << 62
#: Words of up to so many bytes are merged without a heap, and only they are in the lexicon.
SHORT = 48
#: Encoded words that a worker keeps.
CACHE = 200_000
#: Different words that a task counts before it passes them on.
COUNTED = 200_000


class WordPieces:
    """Cuts texts into words and merges the bytes of a word, as a tokenizers file of this kind says."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model, steps = rules["model"], rules["pre_tokenizer"]["pretokenizers"]
        normal = [s["type"] for s in rules["normalizer"]["normalizers"]]
        if (steps[0]["pattern"]["Regex"] != SPLIT or normal != ["NFC", "Replace", "Lowercase"] or rules["decoder"]
                or not model["end_of_word_suffix"] or any(t["normalized"] for t in rules["added_tokens"])):
            raise ValueError(f"{path} cuts texts in another way")
        self.library = Tokenizer.from_file(path)
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = {text: array("I", [i]).tobytes() for text, i in added.items()}
        self._special = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})" if added else "(?!)")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = [""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in (vocab | added).items():
            self.tokens[i] = token
        # The printable stand-ins of bytes: printable Latin-1 stands for itself, the others follow from U+0100 on.
        itself = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        names = {b: chr(b) for b in itself} | {
            b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in itself)}
        self.inner = [vocab[names[b]] for b in range(256)]
        self.last = [vocab[names[b] + end] for b in range(256)]
        self.merges = {vocab[a] << 20 | vocab[b]: rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}

    def _plain_words(self, text: str) -> list[str]:
        if _OTHER.search(text):
            text = self.library.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        # Each sigma is lower-cased by itself, also at a word's end.
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORDS(text.lower())

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        parts = self._special.split(text)
        if len(parts) == 1:
            return self._plain_words(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._plain_words(part))]

    def merge(self, word: str) -> bytes:
        """The ids of one word as 32-bit integers: the best-ranked pair is merged first, of equal ones the leftmost."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        rank = self.merges.get
        agenda = [rank(a << 20 | b, _NEVER) for a, b in pairwise(ids)]
        while agenda and (least := min(agenda)) < _NEVER:
            i = agenda.index(least)
            ids[i] = least & 0xFFFFF
            del ids[i + 1], agenda[i]
            if i < len(agenda):
                agenda[i] = rank(ids[i] << 20 | ids[i + 1], _NEVER)
            if i:
                agenda[i - 1] = rank(ids[i - 1] << 20 | ids[i], _NEVER)
        return array("I", ids).tobytes()

    def _merge_long(self, ids: list[int]) -> bytes:
        """The same for words of any length, with a heap."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        agenda: list[tuple[int, int, int]] = []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                pair = ids[i] << 20 | ids[after[i]]
                if (found := self.merges.get(pair)) is not None:
                    heapq.heappush(agenda, (found, i, pair))

        for i in range(len(ids)):
            propose(i)
        while agenda:
            found, i, pair = heapq.heappop(agenda)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ids[i] << 20 | ids[j] != pair:
                continue  # one of the two has changed since
            ids[i], ids[j], after[i] = found & 0xFFFFF, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            propose(i)
            propose(before[i])
        return array("I", [x for x in ids if x >= 0]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids: without a decoder, the file asks for its tokens with spaces between them."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class _State:
    """A state whose last arc can still change: arcs as [byte, state, ids]; ``tail``: ids if a word ends here."""

    __slots__ = ("arcs", "tail")

    def __init__(self) -> None:
        self.arcs: list[list] = []
        self.tail: tuple[int, ...] | None = None


def compile_lexicon(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> np.ndarray:
    """A minimal acyclic transducer of (word, ids) pairs in byte order, as one array of 32-bit integers.

    Ids move as far to the front as the words that share a path allow.  States
    with equal arcs and ids are one.  The array has four lengths, the arcs (keys
    of state * 256 + byte in order, next states, places of ids), the places of
    the states' own ids, the ids' bounds and the ids.
    """
    known: dict[tuple, int] = {}
    outputs: dict[tuple[int, ...], int] = {(): 0}

    def settle(state: _State) -> int:
        place = -1 if state.tail is None else outputs.setdefault(state.tail, len(outputs))
        arcs = tuple((b, to, outputs.setdefault(ids, len(outputs))) for b, to, ids in state.arcs)
        return known.setdefault((place, arcs), len(known))

    path, before = [_State()], b""
    for word, ids in entries:
        shared = len(os.path.commonprefix([word, before]))
        while len(path) > shared + 1:
            done = settle(path.pop())
            path[-1].arcs[-1][1] = done
        for at in range(shared):
            arc, state = path[at].arcs[-1], path[at + 1]
            common = len(os.path.commonprefix([arc[2], ids]))
            if rest := arc[2][common:]:
                arc[2] = arc[2][:common]
                for a in state.arcs:
                    a[2] = rest + a[2]
                if state.tail is not None:
                    state.tail = rest + state.tail
            ids = ids[common:]
        for byte in word[shared:]:
            path[-1].arcs.append([byte, -1, ids])
            ids = ()
            path.append(_State())
        path[-1].tail = ids
        before = word
    while len(path) > 1:
        done = settle(path.pop())
        path[-1].arcs[-1][1] = done
    settle(path[0])
    arcs = np.array([(s << 8 | b, to, out) for (_, found), s in known.items() for b, to, out in found],
                    np.int32).reshape(-1, 3)
    bounds = np.cumsum([0, *map(len, outputs)])
    return np.concatenate([
        [len(arcs), len(known), len(outputs), bounds[-1]], arcs.T.ravel(), [place for place, _ in known],
        bounds, [i for ids in outputs for i in ids]]).astype(np.int32)


class Lexicon:
    """Looks words up in the array of :func:`compile_lexicon`, many at a time."""

    def __init__(self, cells: np.ndarray):
        arcs, states, outputs, ids = map(int, cells[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, outputs + 1, ids])
        self.keys, self.next, self.given, self.tail, self.bounds, self.ids = (
            cells[a:b] for a, b in pairwise(cuts.tolist()))
        self.root = states - 1

    def find(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word as bytes; None for words that aren't in the lexicon."""
        raw = [w.encode() for w in words]
        length = np.array([len(w) if len(w) <= SHORT else 0 for w in raw])
        letters = np.frombuffer(b"".join(w[:SHORT] for w in raw), np.uint8)
        start = np.cumsum([0, *(min(len(w), SHORT) for w in raw)])
        given = np.zeros((len(words), SHORT + 1), np.int32)  # places of the ids of each arc; 0 has none
        at, state = np.flatnonzero(length if len(self.keys) else []), None
        found = np.zeros(len(words), bool)
        state = np.full(len(at), self.root)
        for step in range(SHORT):
            if not len(at):
                break
            key = state << 8 | letters[start[at] + step]
            arc = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            hit = self.keys[arc] == key
            at, arc = at[hit], arc[hit]
            given[at, step] = self.given[arc]
            state = self.next[arc].astype(np.int64)
            end = length[at] == step + 1
            tail = self.tail[state[end]]
            done = at[end][tail >= 0]
            given[done, step + 1], found[done] = tail[tail >= 0], True
            at, state = at[~end], state[~end]
        steps = given[found].ravel()
        size = self.bounds[steps + 1] - self.bounds[steps]
        ends = np.cumsum(size)
        places = np.repeat(self.bounds[steps] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        ids = self.ids[places].tobytes()
        stops = iter((4 * np.concatenate([[0], ends[SHORT::SHORT + 1]])).tolist())
        last, out = next(stops), []
        for hit in found.tolist():
            if hit:
                first, last = last, next(stops)
                out.append(ids[first:last])
            else:
                out.append(None)
        return out


class WordEncoder:
    """Encodes whole texts with a lexicon, merging the words that it lacks."""

    def __init__(self, pieces: WordPieces, lexicon: Lexicon):
        self.pieces, self.lexicon, self.known = pieces, lexicon, dict(pieces.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = [self.pieces.words(t) for t in texts]
        if len(self.known) > CACHE:
            self.known = dict(self.pieces.special)
        new = list(set().union(*words).difference(self.known))
        self.known |= {w: self.pieces.merge(w) if ids is None else ids for w, ids in zip(new, self.lexicon.find(new))}
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _pieces(name: str) -> WordPieces:
    return WordPieces(SparkFiles.get(name))


def _ship(df: DataFrame, path: str) -> str:
    """Send a file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def frequent_words(docs: DataFrame, tokenizer_path: str, words: int = 65_536, text_col: str = "text") -> list[str]:
    """The words that occur most often in all texts (ties: in code-point order), ``words`` at most."""
    name = _ship(docs, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, found = _pieces(name), Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                found.update(pieces.words(text or ""))
            if len(found) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values())], ["word", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word string, n long")
    return (counted.where(F.octet_length("word") <= SHORT).groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(words).select("word").toArrow()["word"].to_pylist())


def build_lexicon(docs: DataFrame, tokenizer_path: str, words: int = 65_536, text_col: str = "text") -> str:
    """Compile the frequent words of the corpus and send the lexicon to all executors; returns its name there."""
    pieces = WordPieces(tokenizer_path)
    entries = sorted((w.encode(), tuple(memoryview(pieces.merge(w)).cast("I")))
                     for w in frequent_words(docs, tokenizer_path, words, text_col) if w not in pieces.special)
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.bin")
    compile_lexicon(entries).astype("<i4").tofile(path)
    return _ship(docs, path)


def encode_words(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = 65_536, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The id of each document with ``ids``: its whole text's token ids as little-endian unsigned 32-bit integers.

    The ids are those of the tokenizers library for the same file, without added
    start and end.  The ``lexicon_words`` most frequent words of ``docs`` go into
    the lexicon; how many it holds changes the time, not the result.  Null and
    empty texts have no ids.  Repeated ids stay repeated; an empty table gives an
    empty result.
    """
    tokenizer, lexicon = _ship(docs, tokenizer_path), build_lexicon(docs, tokenizer_path, lexicon_words, text_col)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    out = StructType([rows.schema["id"], *StructType.fromDDL("ids binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(_pieces(tokenizer), Lexicon(np.memmap(SparkFiles.get(lexicon), "<i4", "r")))
        for batch in small_batches(batches):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], out.names)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def decode_words(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ``ids``, special tokens included (null: empty)."""
    tokenizer = _ship(encoded, tokenizer_path)
    out = StructType([*encoded.schema.fields, *StructType.fromDDL("decoded string").fields])
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer)
        for batch in small_batches(batches):
            texts = [pieces.decode(ids or b"") for ids in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], out.names)

    return encoded.mapInArrow(run, out)
