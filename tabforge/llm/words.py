"""Words of whole texts as NumPy arrays, taken straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on a block of texts at once, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their UTF-8 bytes and text bounds; a null text is empty.

    A slice holds at most ``limit`` bytes of text, or one longer text whole.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield batch.slice(row, end - row), data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word."""
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = word[cuts]
    closes[cuts - 1] = word[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of words: polynomials read off one running sum over the bytes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._up) < len(data) + 1:
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self._down[starts])


def sequence_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = int(mix(np.array([seed], dtype=np.uint64))[0]) | 1
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(factor, len(words)), out=total[1:])
    return mix((total[length:] - total[:n]) * _powers(pow(factor, -1, 1 << 64), n))


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash of each span of words, whatever its length."""
    factor = int(mix(np.array([seed], dtype=np.uint64))[0]) | 1
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(factor, len(words)), out=total[1:])
    down = _powers(pow(factor, -1, 1 << 64), len(words) + 1)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs_within(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each run start, whether the run ends in the text it starts in."""
    n = max(0, total - length + 1)
    text_end = np.repeat(first[1:], np.diff(first))
    return text_end[:n] >= np.arange(n) + length
