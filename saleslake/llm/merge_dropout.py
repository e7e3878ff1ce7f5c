"""SentencePiece encoding with seeded merge-dropout, and decoding."""

from __future__ import annotations

import heapq
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import small_batches

_LATIN = "A-Za-z\u00C0-\u024F"
#: Ways to cut a text into chunks that are encoded one by one, each with the places where it cuts:
#: before spaces and between Latin letters and other characters, or only before spaces.
CUTS = (
    (re.compile(f" *[{_LATIN}]+| *[^ {_LATIN}]+| +"), re.compile(f"[^ ] |[{_LATIN}][^ {_LATIN}]|[^ {_LATIN}][{_LATIN}]")),
    (re.compile(" *[^ ]+| +"), re.compile("[^ ] ")),
)
#: Stands for the result of neighbours that don't merge.
_NEVER = np.int32(2**31 - 1)
#: A chunk of n characters has at most 3 * (n - 1) candidate merges, so 64 bits decide all of a chunk
#: of this length; longer ones take further bits and are merged with a heap.
SHORT = 22
#: Chunks up to each of these lengths are merged side by side.
WIDTHS = (6, 10, SHORT)
#: Encoded chunks that a worker keeps, also between jobs: about 30 MB.  More of them save hardly any time.
CACHE = 100_000
#: Binary digits of the skip rate that count.
DIGITS = 12
#: Words whose bits are drawn at a time.
SLICE = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_DIGIT = np.arange(1, DIGITS + 1, dtype=np.uint64) * _MIX
#: The lowest n bits.
_LOW = np.array([(1 << n) - 1 for n in range(64)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    x = (x ^ x >> np.uint64(29)) * _MIX
    return x ^ x >> np.uint64(32)


class PieceEncoder:
    """Encodes with the pieces and merge order of a SentencePiece model of merge (BPE) type.

    Candidate merges wait in an agenda by rank.  With ``dropout`` above 0 each
    one is skipped with that probability when its turn comes.  A hash, keyed by
    ``seed``, of the text, the word's place in it and the candidate's turn
    decides, so a word is segmented in many ways across and within texts, and
    the same text always alike.  Characters without a piece become byte pieces,
    so every segmentation decodes to the same text.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        import sentencepiece

        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rate, self.seed = round(dropout * (1 << DIGITS)), seed
        scores: dict[str, float] = {}
        self.packed: dict[str, bytes] = {}  # each piece's id as it is stored
        self.bytes: list[bytes] = []
        self.byte_ids = [bytes(4)] * 256
        for i in range(len(m)):
            piece = m.id_to_piece(i)
            if m.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = np.int32(i).tobytes()
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif m.is_control(i) or m.is_unknown(i) or m.is_unused(i):
                self.bytes.append(b"")
            else:
                scores[piece.replace("▁", " ")] = m.get_score(i)
                self.packed[piece.replace("▁", " ")] = np.int32(i).tobytes()
                self.bytes.append(piece.replace("▁", " ").encode())
        whole = [chunk for chunk, cut in CUTS if not any(map(cut.search, scores))]
        if not whole:
            raise ValueError("the model has pieces that go on after a word's end")
        self.chunks = whole[0].findall
        # Symbols are numbered from 1: first the results of merges in the order of their ranks, then characters.
        results = sorted((p for p in scores if len(p) > 1), key=scores.get, reverse=True)
        characters = sorted(set("".join(scores)))
        self.rank = {p: n for n, p in enumerate(results, 1)}
        numbers = self.rank | {c: n for n, c in enumerate(characters, len(results) + 1)}
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[[ord(c) for c in characters]] = [numbers[c] for c in characters]
        self.lengths = np.array([1, *map(len, numbers)], np.int64)
        self.ids = np.array([-1, *[np.frombuffer(self.packed[p], np.int32)[0] if p in self.packed else -1
                                   for p in numbers]], np.int32)
        splits = sorted((numbers[p[:i]] << 32 | numbers[p[i:]], n) for p, n in self.rank.items()
                        for i in range(1, len(p)) if p[:i] in numbers and p[i:] in numbers)
        self.pairs, self.results = np.array([*splits, (2**63 - 1, 0)], np.int64).T.copy()
        self.results = self.results.astype(np.int32)
        self.known: dict[tuple[str, int], bytes] = {}
        self.turns: dict[str, int] = {}  # how many candidates of a chunk usually count

    def skips(self, keys: np.ndarray) -> np.ndarray:
        """64 bits for each key, each of them set with the probability of a skip."""
        bits = np.zeros(len(keys), np.uint64)
        for digit in range(DIGITS):
            if self.rate >> digit:
                drawn = _mixed(keys + _DIGIT[digit])
                bits = drawn | bits if self.rate >> digit & 1 else drawn & bits
            elif bits.any():
                bits &= _mixed(keys + _DIGIT[digit])
        return bits

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that neighbours merge into; ``_NEVER`` where they don't."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.results[at], _NEVER)

    def merge_short(self, chunks: list[str], skips: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of short chunks of similar length, and how many candidates' turn came in each.

        All chunks take their turns side by side.  The agenda is a matrix with the
        result of each pair of neighbours, and the least result is next.
        """
        count, width = len(chunks), max(map(len, chunks))
        points = "".join([c.ljust(width + 1, "\0") for c in chunks]).encode("utf-32-le")
        parts = self.symbols[np.frombuffer(points, np.uint32)].reshape(count, width + 1)
        agenda = np.full_like(parts, _NEVER)
        agenda[:, :-1] = self._merged(parts[:, :-1], parts[:, 1:])
        columns, rows, turn = np.arange(width + 1), np.arange(count), 0
        merged, turns = np.zeros_like(parts), np.zeros(count, np.int64)
        while len(rows):
            at = agenda.argmin(1)
            result = agenda[np.arange(len(rows)), at]
            ended = result == _NEVER
            if ended.any():
                merged[rows[ended]], turns[rows[ended]] = parts[ended], turn
                rows, parts, agenda, skips, at, result = (x[~ended] for x in (rows, parts, agenda, skips, at, result))
            agenda[np.arange(len(rows)), at] = _NEVER
            row = np.flatnonzero(skips >> np.uint64(turn) & np.uint64(1) == 0)
            at, result = at[row], result[row]
            moved = np.minimum(columns + (columns > at[:, None]), width)
            parts[row] = np.take_along_axis(parts[row], moved, 1)
            agenda[row] = np.take_along_axis(agenda[row], moved, 1)
            parts[row, at] = result
            agenda[row, at] = self._merged(result, parts[row, at + 1])
            row, at, result = row[at > 0], at[at > 0], result[at > 0]
            agenda[row, at - 1] = self._merged(parts[row, at - 1], result)
            turn += 1
        sizes = np.fromiter(map(len, chunks), np.int64, count)
        # A symbol covers one character or more, so the parts of a chunk end where its characters do.
        ends = np.cumsum(self.lengths[merged], axis=1)
        used = ends <= sizes[:, None]
        ids = self.ids[merged]
        stops = np.cumsum(used.sum(1) * 4).tolist()
        packed = ids[used].tobytes()
        out = [packed[a:b] for a, b in pairwise([0, *stops])]
        for i in np.flatnonzero((used & (ids < 0)).any(1)).tolist():  # characters without a piece
            cuts = [0, *ends[i][used[i]].tolist()]
            out[i] = self._ids([chunks[i][a:b] for a, b in pairwise(cuts)])
        return out, turns

    def merge_long(self, chunk: str, skips: bytes) -> list[str]:
        """The same pieces with a heap as agenda and one byte for each turn, for chunks of any length."""
        rank, end, turns = self.rank, len(chunk), iter(skips)
        size = [1] * end  # characters of the symbol that starts here; 0: merged into one before
        before = list(range(-1, end - 1))
        agenda: list[tuple[float, int, int, int]] = []

        def propose(left: int) -> None:
            right = left + size[left]
            if right < end:
                stop = right + size[right]
                found = rank.get(chunk[left:stop])
                if found is not None:
                    heapq.heappush(agenda, (found, left, right, stop))

        for i in range(end - 1):
            propose(i)
        while agenda:
            _, left, right, stop = heapq.heappop(agenda)
            if left + size[left] != right or not size[right] or right + size[right] != stop:
                continue  # one of the two has changed since
            if next(turns):
                continue
            size[left], size[right] = stop - left, 0
            if stop < end:
                before[stop] = left
            propose(left)
            if before[left] >= 0:
                propose(before[left])
        return [chunk[i:i + n] for i, n in enumerate(size) if n]

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return b"".join([self.packed[p] for p in pieces])
        except KeyError:
            return b"".join([self.packed.get(p) or b"".join([self.byte_ids[b] for b in p.encode()]) for p in pieces])

    def _encode_long(self, chunk: str, key: np.uint64) -> bytes:
        words = np.arange(3 * len(chunk) // 64 + 1, dtype=np.uint64)
        skips = self.skips(_mixed(key + words * _STEP))
        return self._ids(self.merge_long(chunk, np.unpackbits(skips.view(np.uint8)).tobytes()))

    def _encode_short(self, chunks: list[str], skips: np.ndarray) -> list[bytes]:
        """Encode chunks that aren't known with these skips, and keep the results for the same first skips."""
        out, turns = self.merge_short(chunks, skips)
        if len(self.known) < CACHE:  # frequent chunks come early
            for chunk, ids, bits, n in zip(chunks, out, skips.tolist(), turns.tolist()):
                plain = not bits & (1 << n) - 1
                usual = max(self.turns.get(chunk, 0), n) if plain else self.turns.get(chunk, n)
                self.turns[chunk] = usual
                if plain:
                    self.known[chunk, 0] = ids
                elif n <= usual + 1:
                    self.known[chunk, bits & (2 << usual) - 1] = ids
        return out

    def _encode_chunks(self, chunks: list[str], keys: np.ndarray) -> list[bytes]:
        skips = self.skips(keys)
        usual = np.fromiter(map(self.turns.get, chunks, repeat(0)), np.int64, len(chunks))
        # One more candidate may count if one is skipped, and none of them does otherwise.
        names = np.where(skips & _LOW[usual], skips & _LOW[usual + 1], np.uint64(0)).tolist()
        found = list(map(self.known.get, zip(chunks, names)))
        new: list[list[int]] = [[] for _ in WIDTHS]
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if len(chunks[i]) > SHORT:
                found[i] = self._encode_long(chunks[i], keys[i])
            else:
                new[bisect_left(WIDTHS, len(chunks[i]))].append(i)
        for places in filter(None, new):
            for i, ids in zip(places, self._encode_short([chunks[i] for i in places], skips[places])):
                found[i] = ids
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text.  The chunks of many texts, or a part of a long one's, are handled together."""
        out: list[list[bytes]] = [[] for _ in texts]
        chunks: list[str] = []
        keys: list[np.ndarray] = []
        owners: list[tuple[int, int]] = []

        def finish() -> None:
            ids, at = self._encode_chunks(chunks, np.concatenate(keys)), 0
            for n, size in owners:
                out[n].append(b"".join(ids[at:at + size]))
                at += size
            chunks.clear(), keys.clear(), owners.clear()

        for n, text in enumerate(texts):
            found = self.chunks(" " + text) if text else []
            start = np.uint64(xxhash.xxh3_64_intdigest(text.encode(), self.seed))
            for first in range(0, len(found), SLICE):
                part = found[first:first + SLICE]
                chunks += part
                keys.append(_mixed(start + np.arange(first, first + len(part), dtype=np.uint64) * _STEP))
                owners.append((n, len(part)))
                if len(chunks) >= SLICE:
                    finish()
        if chunks:
            finish()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in out]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _ship_model(df: DataFrame, model_path: str) -> str:
    """Send the model file to all executors; returns its name there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


@lru_cache(maxsize=2)
def _load(name: str, dropout: float = 0.0, seed: int = 0) -> PieceEncoder:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceEncoder(f.read(), dropout, seed)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id of each document with ``pieces``, the piece ids of its whole text.

    Each candidate merge of each word is skipped with probability ``dropout``.
    Another ``seed`` gives other segmentations, the same seed the same ones, and
    equal texts are segmented alike.  Null and empty texts have no pieces.  With
    ``verify``, ``lossless`` says whether the pieces decode to the text.  Rows
    that share an id are encoded one by one; an empty table gives an empty result.
    """
    name = _ship_model(docs, model_path)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    out = StructType([rows.schema["id"], *StructType.fromDDL(
        "pieces array<int>" + ", lossless boolean" * verify).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(name, dropout, seed)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            pieces = encoder.encode_all(texts)
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            columns = [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(pieces))]
            if verify:
                columns.append(pa.array([encoder.decode(p) == t for p, t in zip(pieces, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, out.names)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """The id of each row with ``text``, decoded from its ``pieces`` (null or none: empty)."""
    name = _ship_model(encoded, model_path)
    rows = encoded.select(F.col(f"`{id_col}`").alias("id"), "pieces")
    out = StructType([rows.schema["id"], *StructType.fromDDL("text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(name)
        for batch in small_batches(batches):
            texts = [encoder.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], out.names)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
