"""Removal of word sequences that occur more than once in a corpus.

A window is a fixed number of consecutive words of one text. Two equal windows
share their smallest short run of words, so it is enough to count these
anchors, of which a text has far fewer than windows. Each partition counts its
anchors in a count-min sketch; the merged sketch can only overestimate. A
second pass groups what may be repeated exactly: first whole runs of windows
with one anchor, then the single windows of the runs that this leaves open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.llm.words import WordHasher, mix, runs_within, sequence_hashes, span_hashes, split_words, text_blocks
from tabforge.session import ship_package

_NONE = np.uint64(0)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, span = values, 1
    while span * 2 <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    return pick(out[: len(values) - width + 1], out[width - span :]) if span < width else out


@dataclass(frozen=True)
class RepeatedPassages:
    """Words covered by a ``window``-word sequence that also starts elsewhere.

    Windows are judged on the input: every copy is covered, the first one too.
    Texts shorter than a window, empty and null texts are left alone. The
    sketch has ``depth`` rows of ``2 ** cells_log2`` one-bit-wide results, which
    is all that is broadcast. A corpus with many more anchors than cells sends
    more windows to the second pass; the result is the same.
    """

    window: int = 35
    anchor: int = 8
    depth: int = 2
    cells_log2: int = 26

    def _anchors(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest anchor of each window start, and which starts are windows."""
        short = sequence_hashes(words, self.anchor) | np.uint64(1)
        valid = runs_within(first, self.window, len(words))
        least = _sliding(short, self.window - self.anchor + 1, np.minimum) if len(valid) else short[:0]
        return least, valid

    def _cells(self, anchors: np.ndarray) -> np.ndarray:
        """The sketch cells of anchors, one row for each row of the sketch."""
        shift = np.uint64(64 - self.cells_log2)
        return np.stack([mix(anchors + np.uint64(row * 0x51ED27)) >> shift for row in range(self.depth)]).astype(np.int64)

    def _sketch(self, docs: DataFrame, text_col: str) -> list[np.ndarray]:
        """For each row of the sketch, one bit per cell that was counted twice or more."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, width = WordHasher(), self.window - self.anchor + 1
            for batch in batches:
                for _, data, bounds in text_blocks(batch, text_col):
                    starts, ends, first = split_words(data, bounds)
                    words = hasher(data, starts, ends)
                    least, valid = self._anchors(words, first)
                    if not valid.any():
                        continue
                    short = sequence_hashes(words, self.anchor) | np.uint64(1)
                    padded = np.concatenate([np.full(width - 1, _NONE), np.where(valid, least, _NONE), np.full(width - 1, _NONE)])
                    anchors = short[_sliding(padded, width, np.maximum) == short]
                    cells = self._cells(anchors) + (np.arange(self.depth, dtype=np.int64) << self.cells_log2)[:, None]
                    cells, n = np.unique(cells, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells), pa.array(np.minimum(n, 2).astype(np.int8))], names=["cell", "n"]
                    )

        counted = docs.select(text_col).mapInArrow(run, "cell long, n byte").groupBy("cell").agg(F.sum("n").alias("n"))
        bits = (
            counted.where("n > 1").groupBy(F.expr("cell >> 6").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("bits")).toArrow()
        )
        sketch = np.zeros(self.depth << max(0, self.cells_log2 - 6), dtype=np.int64)
        sketch[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
        return sketch.view(np.uint64)

    def _runs(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """(id, at, n, anchor, low, high): windows in a row with one anchor that may be repeated.

        ``low`` and ``high`` are a 96-bit hash of all words that the run covers.
        """
        sketch = docs.sparkSession.sparkContext.broadcast(self._sketch(docs, text_col))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, bits = WordHasher(), sketch.value
            for batch in batches:
                for rows, data, bounds in text_blocks(batch, text_col):
                    starts, ends, first = split_words(data, bounds)
                    words = hasher(data, starts, ends)
                    least, valid = self._anchors(words, first)
                    if not valid.any():
                        continue
                    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(least)]
                    opens = np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~valid[:-1]])
                    at = np.flatnonzero(opens & valid)
                    stops = np.flatnonzero(valid & np.append(opens[1:] | ~valid[1:], True)) + 1
                    maybe = np.ones(len(at), dtype=bool)
                    for row, cells in enumerate(self._cells(least[at])):
                        cells = cells + (row << self.cells_log2)
                        maybe &= ((bits[cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
                    at, stops = at[maybe], stops[maybe]
                    low, high = (span_hashes(words, at, stops + self.window - 1, seed) for seed in (3, 5))
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column(id_col).cast(pa.int64()).take(pa.array(text[at])),
                            pa.array((at - first[text[at]]).astype(np.int32)),
                            pa.array((stops - at).astype(np.int32)),
                            pa.array(least[at].view(np.int64)),
                            pa.array(low.view(np.int64)),
                            pa.array((high >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        ],
                        names=["id", "at", "n", "anchor", "low", "high"],
                    )

        return docs.select(id_col, text_col).mapInArrow(run, "id long, at int, n int, anchor long, low long, high int")

    def _judged(self, runs: DataFrame) -> DataFrame:
        """(id, runs): the runs of each text that are repeated whole or need a closer look.

        A run that occurs again word for word is settled. A single one can still
        share windows with others of its anchor, so its windows are compared with
        those of every other such run, each distinct one taken once.
        """
        place = F.struct("id", "at")
        same = runs.groupBy("low", "high").agg(F.count("*").alias("times"), F.min(place).alias("first"))
        known = stored(
            runs.join(same, ["low", "high"]).select("id", "at", "n", "anchor", (F.col("times") > 1).alias("whole"), (place == F.col("first")).alias("leads")),
            "runs",
        )
        single = known.where("NOT whole").select("anchor").distinct().withColumn("open", F.lit(True))
        judged = known.join(single, "anchor", "left").select(
            "id", F.struct("at", "n", "whole", (F.col("leads") & F.coalesce("open", F.lit(False))).alias("look")).alias("run")
        )
        return judged.groupBy("id").agg(F.collect_list("run").alias("runs"))

    def _looked_up(self, docs: DataFrame, judged: DataFrame, id_col: str, text_col: str, digest_only: bool) -> DataFrame:
        """One row a text: its result, or its words so far and the windows still to compare."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                for rows, data, bounds in text_blocks(batch, "text"):
                    starts, ends, first = split_words(data, bounds)
                    words = hasher(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
                    out = []
                    for i, (doc, found) in enumerate(zip(rows.column("id").to_pylist(), rows.column("runs").to_pylist())):
                        own, found = words[first[i] : first[i + 1]], found or []
                        body = data[bounds[i] : bounds[i + 1]].tobytes()
                        settled = [(r["at"], r["at"] + r["n"]) for r in found if r["whole"]]
                        look = np.array([k for r in found if r["look"] for k in range(r["at"], r["at"] + r["n"])], dtype=np.int64)
                        low, high = (span_hashes(own, look, look + self.window, seed) for seed in (7, 9)) if len(look) else (look, look)
                        windows = (look.astype(np.int32), low.view(np.int64), (high.astype(np.uint64) >> np.uint64(32)).astype(np.uint32).view(np.int32))
                        if all(r["whole"] for r in found):
                            removed, kept = self._cut(body, len(own), settled, digest_only)
                            out.append((doc, len(own), removed, kept, None, None, *windows))
                        else:
                            out.append((doc, len(own), None, None, body, [x for s in settled for x in s], *windows))
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        names = ["id", "n_words", "n_removed", "kept", "body", "settled", "at", "low", "high"]
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(judged, "id", "left")
        return texts.select("id", "text", "runs").mapInArrow(
            run,
            "id long, n_words long, n_removed long, kept string, body binary, settled array<int>, at array<int>, low array<long>, high array<int>",
        )

    def _cut(self, body: bytes, n_words: int, starts: list[tuple[int, int]], digest_only: bool) -> tuple[int, str]:
        """Number of words covered by windows that start in the given ranges, and the rest."""
        change = np.zeros(n_words + 1, dtype=np.int64)
        for begin, end in starts:
            change[begin] += 1
            change[end + self.window - 1] -= 1
        keep = np.cumsum(change)[:-1] == 0
        left = b" ".join([w for w, k in zip(body.split(), keep.tolist()) if k])
        return int(n_words - keep.sum()), hashlib.sha256(left).hexdigest() if digest_only else left.decode()

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_only: bool = False) -> DataFrame:
        """(id, n_words, n_removed, kept): the words left, joined by single spaces.

        With ``digest_only`` the last column is the SHA-256 of those words.
        """
        ship_package(docs.sparkSession)
        judged = self._judged(stored(self._runs(docs, id_col, text_col), "candidates"))
        found = stored(self._looked_up(docs, judged, id_col, text_col, digest_only), "passages")
        windows = found.where("size(at) > 0").select("id", F.col("body").isNotNull().alias("open"), F.explode(F.arrays_zip("at", "low", "high")).alias("w"))
        windows = windows.select("id", "open", "w.*")
        repeated = windows.groupBy("low", "high").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        covered = (
            windows.where("open").join(repeated, ["low", "high"]).groupBy("id").agg(F.collect_list("at").alias("starts"))
        )

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.to_pylist():
                    settled = row["settled"]
                    starts = [*zip(settled[::2], settled[1::2]), *((k, k + 1) for k in row["starts"] or ())]
                    out.append((row["id"], row["n_words"], *self._cut(row["body"], row["n_words"], starts, digest_only)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                        names=["id", "n_words", "n_removed", "kept"],
                    )

        opened = found.where("body IS NOT NULL").select("id", "n_words", "body", "settled").join(covered, "id", "left")
        done = opened.mapInArrow(finish, "id long, n_words long, n_removed long, kept string")
        return done.unionAll(found.where("body IS NULL").select("id", "n_words", "n_removed", "kept"))
