"""Packing of token sequences into training sequences by bin completion.

How well pieces fit depends on their lengths alone, so the plan is made on the
histogram of lengths, which has at most as many entries as a sequence has
tokens. A plan is a list of patterns (lengths that share a sequence) with the
number of times each is used. Spark then gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.tables import stored
from tabforge.llm.tokenizing import WordEncoder
from tabforge.llm.totals import running_totals
from tabforge.session import ship_package

Pattern = tuple[tuple[int, ...], int]


def _fillings(counts: np.ndarray, gap: int, most: int, steps: int) -> tuple[list[tuple[int, ...]], int]:
    """Undominated ways to fill ``gap`` from the lengths left, least waste first.

    A filling is dominated when one available piece, longer than one or two of
    its pieces, could take their place. A piece as long as the gap dominates all. The second
    result is the number of steps that the search took, at most ``steps``.
    """
    if gap <= 0 or not counts[1 : gap + 1].any():
        return [()], 1
    if counts[gap]:
        return [(gap,)], 1
    found: list[tuple[int, tuple[int, ...]]] = []
    lengths = np.flatnonzero(counts[: gap + 1])[::-1].tolist()
    left, budget = counts, steps

    def longer(size: int, waste: int, used: tuple[int, ...]) -> bool:
        spare = np.flatnonzero(left[size + 1 : size + waste + 1]) + size + 1
        return any(left[n] > used.count(n) for n in spare.tolist())

    def extend(at: int, room: int, used: tuple[int, ...]) -> None:
        nonlocal budget
        for k in range(at, len(lengths)):
            if budget <= 0 or (len(found) >= most and found[most - 1][0] == 0):
                return
            size = lengths[k]
            if size > room or left[size] <= used.count(size):
                continue
            budget -= 1
            taken = (*used, size)
            rest = room - size
            if rest and left[rest] > taken.count(rest) and rest <= size:
                found.append((0, (*taken, rest)))
            elif rest == 0 or lengths[-1] > rest:
                if not any(longer(n, rest, taken) for n in set(taken)) and not (
                    len(taken) > 1 and longer(taken[-1] + taken[-2] - 1, rest + 1, taken)
                ):
                    found.append((rest, taken))
            else:
                extend(k, rest, taken)
        found.sort(key=lambda f: (f[0], len(f[1])))
        del found[4 * most :]

    extend(0, gap, ())
    found.sort(key=lambda f: (f[0], len(f[1])))
    return [f for _, f in found[:most]] or [_best_fit(counts, gap)], steps - budget + 1


def _best_fit(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """The filling that takes the longest piece that fits, again and again."""
    used: list[int] = []
    size = gap
    while gap > 0:
        size = min(size, gap)
        while size and counts[size] <= used.count(size):
            size -= 1
        if not size:
            break
        used.append(size)
        gap -= size
    return tuple(used)


def _times(counts: np.ndarray, pattern: tuple[int, ...]) -> int:
    return min(int(counts[n]) // pattern.count(n) for n in set(pattern))


def _greedy(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best fit on the histogram: the first incumbent."""
    counts, plan = counts.copy(), []
    largest = capacity
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return plan
        counts[largest] -= 1
        pattern = (largest, *_best_fit(counts, capacity - largest))
        counts[largest] += 1
        times = _times(counts, pattern)
        np.subtract.at(counts, list(pattern), times)
        plan.append((pattern, times))


def plan_sequences(counts: np.ndarray, capacity: int, width: int = 4, nodes: int = 20_000) -> list[Pattern]:
    """Patterns that use every piece, in as few sequences as the search finds.

    ``counts[n]`` is the number of pieces of length n. Sequences are completed
    around the largest piece left. A branch ends when its waste shows that it
    can no longer beat the best plan so far, and the search ends when that plan
    meets the lower bound or after about ``nodes`` steps.
    """
    total = int((counts * np.arange(len(counts))).sum())
    if not total:
        return []
    best = _greedy(counts, capacity)
    used = sum(times for _, times in best)
    bound = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    counts, plan, wastes = counts.copy(), [], [0]
    choices: list[Iterator[tuple[int, ...]]] = []
    while used > bound and nodes > 0:
        if len(choices) == len(plan):  # a new level
            largest = int(np.flatnonzero(counts)[-1]) if counts.any() else 0
            if not largest:
                best, used = list(plan), sum(times for _, times in plan)
                choices.append(iter(()))
            else:
                counts[largest] -= 1
                fillings, steps = _fillings(counts, capacity - largest, width, 400)
                choices.append(iter([(largest, *f) for f in fillings]))
                counts[largest] += 1
                nodes -= steps
        pattern = next(choices[-1], None)
        nodes -= 1
        if pattern is None:
            choices.pop()
            if not choices:
                break
            undone, times = plan.pop()
            np.add.at(counts, list(undone), times)
            wastes.pop()
            continue
        times = _times(counts, pattern)
        waste = wastes[-1] + times * (capacity - sum(pattern))
        if waste > (used - 1) * capacity - total:
            continue
        np.subtract.at(counts, list(pattern), times)
        plan.append((pattern, times))
        wastes.append(waste)
    return best


@dataclass(frozen=True)
class Packer:
    """Packs whole texts into sequences of at most ``capacity`` tokens.

    A text is its tokens and an end mark; a null text is empty. Only texts
    longer than a sequence are cut, into full pieces and a last shorter one.
    ``tokenizer`` is the path of a tokenizer file whose tokens never span a blank.
    """

    tokenizer: str
    capacity: int = 4096
    end_id: int = 1

    def pieces(self, docs: DataFrame, id_col: str, text_col: str, keep_ids: bool = False) -> DataFrame:
        """(text_no, id, piece, start, length, ids_crc32[, ids]) of every piece of every text.

        ``text_no`` tells texts apart that share an id.
        """
        encoder = WordEncoder.load(docs.sparkSession, self.tokenizer)
        size, end = 4 * self.capacity, np.uint32(self.end_id).astype("<u4").tobytes()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for no, doc, ids in zip(*[c.to_pylist() for c in batch.columns[:2]], encoder.encode(batch.column(2))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), size)):
                        part = ids[at : at + size]
                        rows.append((no, doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                if rows:
                    columns = list(zip(*rows))
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns[: 6 + keep_ids], kinds)],
                        names=["text_no", "id", "piece", "start", "length", "ids_crc32", "ids"][: 6 + keep_ids],
                    )

        ship_package(docs.sparkSession)
        schema = "text_no long, id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
        return docs.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)

    def pack(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
        """The pieces with their ``sequence_id`` and their ``offset`` in it.

        With ``keep_ids`` the token ids come along, as little-endian 32-bit numbers.
        """
        pieces = stored(self.pieces(docs, id_col, text_col, keep_ids), "pieces")
        counts = np.zeros(self.capacity + 1, dtype=np.int64)
        for length, n in pieces.groupBy("length").count().collect():
            counts[length] = n
        rank, base, slots = np.zeros(self.capacity + 1, dtype=np.int64), 0, []
        for pattern, times in plan_sequences(counts, self.capacity):
            offset = 0
            for length in pattern:
                slots.append((length, rank[length], base, offset))
                rank[length] += times
                offset += length
            base += times
        table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
        key = (table[:, 0] << 48) + table[:, 1]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                length, at = (batch.column(c).to_numpy() for c in ("length", "rank"))
                slot = table[np.searchsorted(key, (length << 48) + at, side="right") - 1]
                rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "rank"]
                yield pa.RecordBatch.from_arrays(
                    [*[c for _, c in rest], pa.array(slot[:, 2] + at - slot[:, 1]), pa.array(slot[:, 3])],
                    names=[*[n for n, _ in rest], "sequence_id", "offset"],
                )

        narrow = pieces.drop("ids")
        ranked = running_totals(narrow.withColumn("one", F.lit(1)), "length", ["text_no", "piece"], "one", "rank").drop("one")
        added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
        placed = ranked.mapInArrow(place, T.StructType([*narrow.schema, *added]))
        return placed.join(pieces.select("text_no", "piece", "ids"), ["text_no", "piece"]) if keep_ids else placed
