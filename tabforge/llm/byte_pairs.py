"""Byte-level BPE encoding and decoding of whole texts with NumPy matrices.

A text is split into pieces, and each worker encodes a piece once and remembers
it. New pieces of about the same length are the rows of one padded matrix. In
each round every row merges its leftmost pair of lowest rank and closes the
gap; rows without such a pair are done.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tokenizing import SPLIT
from tabforge.session import ship_package

_NO_PAIR = np.int32(np.iinfo(np.int32).max)
_WIDEST_ROW = 256
_CELLS = 1 << 20  # of a matrix
_STRIP = 1 << 20  # characters split at once
_CACHE_BYTES = 48 << 20
_ROWS = 500  # encoded or decoded at once
_ENTRY_BYTES = 220  # of a remembered piece, besides its own characters


class PairRanks:
    """The token that two tokens merge into, in a hash table with open addressing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, (2 * len(pairs)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._merged = np.full(1 << bits, _NO_PAIR, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]  # one of those that want the same slot gets it
            placed = self._keys[slots] == keys
            self._merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self._last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is its rank as well; -1 merges with nothing."""
        out = np.full(left.shape, _NO_PAIR, dtype=np.int32)
        flat, keys = out.reshape(-1), ((left.astype(np.int64) << 32) | right).reshape(-1)
        todo = np.flatnonzero(((left >= 0) & (right >= 0)).reshape(-1))
        slots = self._slots(keys[todo])
        while len(todo):
            there = self._keys[slots]
            hit = there == keys[todo]
            flat[todo[hit]] = self._merged[slots[hit]]
            more = ~hit & (there != -1)
            todo, slots = todo[more], (slots[more] + 1) & self._last
        return out


def merge_rows(rows: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """The final tokens of each row, as 32-bit numbers; rows are padded with at least one -1."""
    out = [b""] * len(rows)
    number = np.arange(len(rows))
    ranks = np.full(rows.shape, _NO_PAIR, dtype=np.int32)
    ranks[:, :-1] = pairs(rows[:, :-1], rows[:, 1:])
    while len(rows):
        best = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), best]
        done = merged == _NO_PAIR
        if done.any():
            data, width = rows[done].astype("<i4").tobytes(), 4 * rows.shape[1]
            for k, (i, size) in enumerate(zip(number[done].tolist(), (4 * (rows[done] >= 0).sum(axis=1)).tolist())):
                out[i] = data[k * width : k * width + size]
            rows, ranks, number, best, merged = rows[~done], ranks[~done], number[~done], best[~done], merged[~done]
        every = np.arange(len(rows))
        rows[every, best] = merged
        keep = np.ones(rows.shape, dtype=bool)
        keep[every, best + 1] = False
        rows, ranks = (a[keep].reshape(len(a), a.shape[1] - 1) for a in (rows, ranks))
        ranks[every, best] = pairs(merged, rows[every, best + 1])
        later = np.flatnonzero(best)
        ranks[later, best[later] - 1] = pairs(rows[later, best[later] - 1], merged[later])
    return out


def merge_long(row: np.ndarray, pairs: PairRanks, ranks: dict[bytes, int], tokens: dict[int, bytes]) -> np.ndarray:
    """The final tokens of one very long row: the same merges, taken from a queue."""
    low = pairs(row[:-1], row[1:])
    at = np.flatnonzero(low != _NO_PAIR)
    first = np.sort((low[at].astype(np.int64) << 32) | at)
    none, size = int(_NO_PAIR), len(row)
    row, low = array("i", row.tobytes()), array("i", np.append(low, _NO_PAIR).tobytes())
    after, before = array("i", range(1, size + 1)), array("i", range(-1, size))
    made: list[int] = []
    taken = 0
    while taken < len(first) or made:
        if not made or (taken < len(first) and first[taken] < made[0]):
            rank, left = divmod(int(first[taken]), 1 << 32)
            taken += 1
        else:
            rank, left = divmod(heapq.heappop(made), 1 << 32)
        if low[left] != rank:
            continue
        gone = after[left]
        row[left], row[gone], low[gone] = rank, -1, none
        after[left] = after[gone]
        before[after[left]] = left
        for one in (before[left], left):
            if one >= 0:
                two = after[one]
                low[one] = ranks.get(tokens[row[one]] + tokens[row[two]], none) if two < size else none
                if low[one] != none:
                    heapq.heappush(made, (low[one] << 32) | one)
    out = np.frombuffer(row, dtype=np.int32)
    return out[out >= 0]


def _newer_letters() -> list[str]:
    """Ranges of the letters and digits that only the splitting library knows.

    It follows a newer version of Unicode than the library that defines the
    encoding, for which they are signs.
    """
    import regex
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    letters = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    new = sorted(set(map(ord, regex.sub(r"[^\p{L}\p{N}]+", "", every))).difference(map(ord, bytes(letters.encode_ordinary(every)).decode())))
    starts = [c for c, before in zip(new, [-1, *new]) if c != before + 1]
    ends = [c for c, after in zip(new, [*new[1:], -1]) if c + 1 != after]
    return [f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)]


class _Pieces:
    """Token ids of the pieces met so far, as little-endian 32-bit numbers."""

    def __init__(self, rank_file: bytes) -> None:
        import regex

        self.ranks = _ranks(rank_file)
        self.pairs = PairRanks(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._letters = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._known: dict[str, bytes] = {}
        self._room = _CACHE_BYTES
        ranges = _newer_letters()
        self._new = {chr(c) for a, _, b in ranges for c in range(ord(a), ord(b) + 1)}
        new = f"[{''.join(ranges)}]" if ranges else "(?!)"
        self._split = regex.compile(SPLIT).findall
        known = SPLIT.replace(r"\p{L}+", rf"(?:(?!{new})\p{{L}})+").replace(r"\p{N}+", rf"(?:(?!{new})\p{{N}})+")
        self._split_known = regex.compile(known.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{new})")).findall
        self._word_end = regex.compile(r"(?<=\S)(?=\s)").search

    def _strips(self, text: str) -> Iterator[str]:
        """The text in parts; one ends where blanks begin, as a piece always does there."""
        start = 0
        while len(text) - start > _STRIP and (end := self._word_end(text, start + _STRIP)):
            yield text[start : end.start()]
            start = end.start()
        yield text[start:]

    def _learn(self, pieces: set[str]) -> None:
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self._known[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > _WIDEST_ROW:
                row = self._letters[np.frombuffer(data, dtype=np.uint8)]
                self._known[piece] = merge_long(row, self.pairs, self.ranks, self.tokens).astype("<i4").tobytes()
            else:
                buckets.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        for bits, members in buckets.items():
            for some in itertools.batched(members, _CELLS >> bits):
                sizes = np.array([len(data) for _, data in some])
                matrix = np.full((len(some), sizes.max() + 1), -1, dtype=np.int32)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = self._letters[np.frombuffer(b"".join(d for _, d in some), np.uint8)]
                for (piece, _), found in zip(some, merge_rows(matrix, self.pairs)):
                    self._known[piece] = found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; pieces new to the worker are learned together."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for number, text in enumerate([*texts, None]):
            if text is not None:
                split = self._split_known if not text.isascii() and not self._new.isdisjoint(set(text)) else self._split
            for strip in self._strips(text) if text is not None else [""]:
                if size + len(strip) > _STRIP or text is None:
                    self._remember(set().union(*(pieces for _, pieces in waiting)))
                    for i, pieces in waiting:
                        out[i].append(b"".join(map(self._known.__getitem__, pieces)))
                    waiting, size = [], 0
                if strip:
                    waiting.append((number, split(strip)))
                    size += len(strip)
        return [b"".join(parts) for parts in out]

    def _remember(self, pieces: set[str]) -> None:
        new = pieces.difference(self._known)
        self._room -= sum(map(len, new)) + _ENTRY_BYTES * len(new)
        if self._room < 0:
            self._known.clear()
            new, self._room = pieces, _CACHE_BYTES
        self._learn(new)

    def decode(self, ids: bytes) -> bytes:
        return decoded(ids, self.tokens)


def decoded(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that the token ids stand for."""
    numbers = np.frombuffer(ids, dtype="<u4")
    strips = (numbers[at : at + _STRIP].tolist() for at in range(0, len(numbers), _STRIP))
    return b"".join(b"".join(map(tokens.__getitem__, strip)) for strip in strips)


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@functools.cache
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token, all that decoding needs."""
    return {rank: token for token, rank in _ranks(rank_file).items()}


@functools.cache
def _pieces(rank_file: bytes) -> _Pieces:
    """One for each worker."""
    return _Pieces(rank_file)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS))


@dataclass(frozen=True)
class BytePairCodec:
    """Token ids of whole texts and back, by the ranks of a byte-level BPE vocabulary.

    The rank file is read on the driver and sent along, so executors need no
    copy of it. Names of special tokens are ordinary text.
    """

    rank_file: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairCodec:
        with open(path, "rb") as file:
            return cls(spark.sparkContext.broadcast(file.read()))

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, ids): each text's token ids as little-endian unsigned 32-bit numbers.

        A null or empty text has no ids. Rows with equal or null keys stay apart.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = _pieces(self.rank_file.value)
            for batch in _slices(batches):
                found = pieces.encode([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "ids"])

        ship_package(docs.sparkSession)
        chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, ids binary")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``encoded`` with the bytes that its ``ids`` stand for, as ``decoded``; null ids stand for none."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = _tokens(self.rank_file.value)
            for batch in _slices(batches):
                found = [decoded(ids.as_py() or b"", tokens) for ids in batch.column("ids")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "decoded"])

        ship_package(encoded.sparkSession)
        return encoded.mapInArrow(run, f"{encoded.schema.simpleString()[7:-1]}, decoded binary")
