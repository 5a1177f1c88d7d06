"""Mixing of sources to target weights, in blocks of words.

The texts of a source are laid end to end and cut into blocks of equal length.
Every output shard draws how many blocks it takes from each source. A source's
draws are numbered through all shards, and a pseudorandom permutation maps
these slots to blocks, so a block comes again only when all others were used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.llm.totals import running_totals
from tabforge.llm.words import mix, split_words, text_blocks
from tabforge.session import ship_package

_SLOTS_AT_ONCE = 1 << 14
_ROWS_AT_ONCE = 500


def source_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; what a source cannot give is shared among the rest.

    No target is above ``most`` times its source's size.
    """
    targets, open_, rest = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, total
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permuted(slot: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to each slot on its own.

    Four Feistel rounds permute the next power of four; results outside the
    range are permuted again until they are inside.
    """
    half = np.uint64(1) + np.ceil(np.log2(np.maximum(2, size)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = slot.astype(np.uint64), np.arange(len(slot))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(31) + np.uint64(turn)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mixture:
    """How sources are mixed; source weights repeat in order of source names, null last.

    ``share`` is the size of the mix relative to the corpus, ``most`` how often
    a source may be used at most. The number of ``shards`` is fixed, so what the
    driver draws depends on the number of sources but not on the corpus.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    most: int = 2
    block: int = 128
    shards: int = 256
    seed: int = 11

    def sizes(self, docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
        """(id, source, size): the number of words of each text; a null text has none."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, bounds in text_blocks(batch, "text"):
                    words = np.diff(split_words(data, bounds)[2]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(words)], names=["id", "source", "size"])

        ship_package(docs.sparkSession)
        columns = [F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")]
        return docs.select(*columns).mapInArrow(run, "id long, source string, size long")

    def sources(self, sized: DataFrame) -> pd.DataFrame:
        """One row a source: its size, target, blocks and slots."""
        found = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
        found = sorted(found, key=lambda r: (r.source is None, r.source or ""))
        sizes = [r.source_size for r in found]
        weights = [self.weights[i % len(self.weights)] for i in range(len(found))]
        targets = source_targets(sizes, weights, self.share * sum(sizes), self.most)
        table = pd.DataFrame({"code": range(len(found)), "source": [r.source for r in found], "source_size": sizes, "target": targets})
        table["blocks"] = -(-table.source_size // self.block)
        rounds = (table.target // table.source_size.clip(lower=1)).astype("int64")
        extra = ((table.target - rounds * table.source_size) / self.block).round().astype("int64")
        table["slots"] = rounds * table.blocks + np.minimum(extra, table.blocks)
        return table

    def draws(self, slots: np.ndarray) -> np.ndarray:
        """Slots of each source in each shard: multinomial draws that add up to ``slots``.

        Each shard draws by what is left of every source. A draw beyond that is
        drawn again among the others, and the last shard takes the rest.
        """
        rng, left = np.random.default_rng(self.seed), slots.astype(np.int64).copy()
        out = np.zeros((self.shards, len(slots)), dtype=np.int64)
        for shard in range(self.shards):
            due = int(left.sum()) // (self.shards - shard)
            while due:
                drawn = np.minimum(rng.multinomial(due, left / left.sum()), left)
                out[shard] += drawn
                left -= drawn
                due -= int(drawn.sum())
        return out

    def slots(self, docs: DataFrame, table: pd.DataFrame) -> DataFrame:
        """(shard, code, block): every block drawn for every shard."""
        spark = docs.sparkSession
        drawn = self.draws(table.slots.to_numpy())
        first = np.cumsum(drawn, axis=0) - drawn
        shard, code = np.nonzero(drawn)
        rows = pd.DataFrame({"shard": shard, "code": code, "first": first[shard, code], "n": drawn[shard, code]})
        rows["blocks"] = table.blocks.to_numpy()[code]
        seed = self.seed

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard, code, slot, blocks = (c.to_numpy() for c in batch.columns)
                key = mix((slot // blocks * 65_537 + code + seed).astype(np.uint64))
                at = permuted(slot % blocks, blocks, key)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(code), pa.array(at)], names=["shard", "code", "block"])

        if rows.empty:
            return spark.createDataFrame([], "shard long, code long, block long")
        wide = spark.createDataFrame(rows.astype("int64")).withColumn("end", F.col("first") + F.col("n"))
        step = F.lit(_SLOTS_AT_ONCE)
        ranges = wide.withColumn("first", F.explode(F.sequence("first", F.col("end") - 1, step.cast("long"))))
        # A given number of partitions keeps Spark from joining rows that are small until they are unfolded.
        ranges = ranges.repartition(8 + int(rows.n.sum()) // (16 * _SLOTS_AT_ONCE), "shard", "code", "first")
        last = F.least("end", F.col("first") + step) - 1
        slots = ranges.select("shard", "code", F.explode(F.sequence("first", last)).alias("slot"), "blocks")
        return slots.mapInArrow(run, "shard long, code long, block long")

    def mix(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
        """The texts with their sources' figures, and the pieces of texts in the mix.

        The first table has (id, size, source, source_size, target), one row a
        text. The second has (shard, id, begin, words): each use of a run of a
        text's words by a shard.
        """
        sized = stored(self.sizes(docs, id_col, text_col, source_col), "sizes")
        table = self.sources(sized)
        known = docs.sparkSession.createDataFrame(
            [(int(r.code), r.source, int(r.source_size), float(r.target)) for r in table.itertuples()],
            "code long, name string, source_size long, target double",
        )
        texts = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        placed = running_totals(sized.where("size > 0"), "source", ["id"], "size", "begin")
        placed = placed.join(known.select("code", "name"), F.col("source").eqNullSafe(F.col("name")))
        span = F.sequence(F.expr(f"begin div {self.block}"), F.expr(f"(begin + size - 1) div {self.block}"))
        parts = placed.select("id", "code", "begin", "size", F.explode(span).alias("block"))
        low = F.greatest("begin", F.col("block") * self.block)
        high = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * self.block)
        parts = parts.select("id", "code", "block", (low - F.col("begin")).alias("begin"), (high - low).alias("words"))
        # Spark cannot foresee how many slots a draw stands for, and would broadcast them.
        used = self.slots(docs, table).hint("merge").join(parts, ["code", "block"]).select("shard", "id", "begin", "words")
        return texts.drop("code"), used


def mixed_documents(docs: DataFrame, mixture: Mixture = Mixture(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", length_col: str | None = "n_chars") -> DataFrame:
    """The mix as rows of ``docs``: each time a text is used, the words used that time.

    A text whose blocks are all drawn comes back whole. Where some blocks are
    not drawn, the runs of words around the gap are rows of their own, so no row
    joins words that were apart. Texts without words stay as they are.
    ``length_col``, if the table has it, is set to the new length.
    """
    _, used = mixture.mix(docs, id_col, text_col, source_col)
    again = used.groupBy("id", "begin", "words").agg(F.count("*").alias("times"))
    runs = again.groupBy("id").agg(F.collect_list(F.struct("begin", "words", "times")).alias("runs"))
    # The text goes beside the other columns, so that no task holds it twice.
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    row = F.struct(*others, F.col(text_col).isNotNull().alias("_has_text")).alias("row")
    joined = docs.select(row, F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(runs, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, _ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, _ROWS_AT_ONCE))
        for part in parts:
            for rows, data, bounds in text_blocks(part, "text"):
                starts, _, first = split_words(data, bounds)
                take, texts = [], []
                for i, found in enumerate(rows.column("runs").to_pylist()):
                    if first[i] == first[i + 1]:
                        take.append(i)
                        texts.append(data[bounds[i] : bounds[i + 1]].tobytes().decode())
                        continue
                    edges = np.append(starts[first[i] : first[i + 1]], bounds[i + 1])
                    edges[0] = bounds[i]
                    for turn in range(1, max((r["times"] for r in found or ()), default=0) + 1):
                        own = sorted((r["begin"], r["begin"] + r["words"]) for r in found if r["times"] >= turn)
                        opens = [b for k, (b, _) in enumerate(own) if not k or own[k - 1][1] != b]
                        ends = [e for k, (_, e) in enumerate(own) if k + 1 == len(own) or own[k + 1][0] != e]
                        take += [i] * len(opens)
                        texts += [data[edges[b] : edges[e]].tobytes().decode() for b, e in zip(opens, ends)]
                chosen = rows.column("row").take(pa.array(take, pa.int64()))
                yield pa.RecordBatch.from_arrays([chosen, pa.array(texts, pa.string())], names=["row", "text"])

    ship_package(docs.sparkSession)
    done = joined.select("row", "text", "runs").mapInArrow(cut, joined.select("row", "text").schema)
    text = F.when(F.col("row._has_text"), F.col("text"))
    new = {text_col: text} | ({length_col: F.char_length(text).cast("long")} if length_col in docs.columns else {})
    return done.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
