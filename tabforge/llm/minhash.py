"""Near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A signature holds b-bit minima of several hash functions over a text's word
shingles. It is cut into chunks; by the pigeonhole principle two signatures
that differ in fewer than ``2 * chunks`` places differ in at most one place of
some chunk. Each chunk is therefore indexed once per place that may be wrong,
which finds every pair below that distance. Links are then confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.tables import stored
from tabforge.llm.words import WordHasher, mix, sequence_hashes, split_words, text_blocks
from tabforge.session import ship_package


@dataclass(frozen=True)
class NearDuplicates:
    """Groups of texts whose shingle sets have at least ``percent`` % in common.

    Words are runs of non-blank characters with A-Z in lower case. A text
    shorter than ``shingle`` words is one shingle; a null text, or one without
    words, has none and is linked with nothing. Texts with equal shingle sets
    form a class that is compared once, so copies are never paired.
    """

    shingle: int = 5
    percent: int = 80
    chunks: int = 8
    chunk_size: int = 4
    block: int = 128

    def _sets(self, batch: pa.RecordBatch, id_col: str, text_col: str, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
        for rows, data, bounds in text_blocks(batch, text_col):
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            starts, ends, first = split_words(data, bounds)
            words = hasher(data, starts, ends)
            runs = sequence_hashes(words, self.shingle)
            for i, doc in enumerate(rows.column(id_col).to_pylist()):
                lo, hi = first[i], first[i + 1]
                if hi - lo >= self.shingle:
                    yield doc, np.unique(runs[lo : hi - self.shingle + 1])
                else:
                    yield doc, sequence_hashes(words[lo:hi], int(hi - lo), seed=2) if hi > lo else runs[:0]

    def signatures(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """(id, n_shingles, set_a, set_b, signature) of every text."""
        places = self.chunks * self.chunk_size
        factors = mix(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                ids, sizes, low, high, signs = [], [], [], [], []
                for doc, found in self._sets(batch, id_col, text_col, hasher):
                    ids.append(doc)
                    sizes.append(len(found))
                    low.append(found.sum(dtype=np.uint64))
                    high.append(mix(found ^ np.uint64(0x5555)).sum(dtype=np.uint64))
                    least = np.full(places, np.iinfo(np.uint64).max)
                    for at in range(0, len(found), 4096):
                        part = found[at : at + 4096, None] * factors
                        np.minimum(least, part.min(axis=0), out=least)
                    signs.append((mix(least) >> np.uint64(33)).astype(np.int32))
                if ids:
                    flat = pa.array(np.concatenate(signs))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids, pa.int64()),
                            pa.array(sizes, pa.int64()),
                            pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                            pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                            pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * places, flat),
                        ],
                        names=["id", "n_shingles", "set_a", "set_b", "signature"],
                    )

        ship_package(docs.sparkSession)
        return docs.select(id_col, text_col).mapInArrow(
            run, "id long, n_shingles long, set_a long, set_b long, signature array<int>"
        )

    def shingle_sets(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """(id, shingles): the full set of every text, as sorted hashes."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                for doc, found in self._sets(batch, id_col, text_col, hasher):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc], pa.int64()), pa.ListArray.from_arrays([0, len(found)], pa.array(found.view(np.int64)))],
                        names=["id", "shingles"],
                    )

        ship_package(docs.sparkSession)
        return docs.select(id_col, text_col).mapInArrow(run, "id long, shingles array<long>")

    def _keys(self, reps: DataFrame) -> DataFrame:
        """(key, id): every chunk with each of its places left out in turn."""
        keys = []
        for chunk in range(self.chunks):
            places = range(chunk * self.chunk_size, (chunk + 1) * self.chunk_size)
            for wrong in places:
                keys.append(F.xxhash64(F.lit(wrong), *[F.col("signature")[p] for p in places if p != wrong]))
        return reps.select("id", F.explode(F.array(*keys)).alias("key"))

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full shingle sets are similar enough."""
        first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(first, "a").join(second, "b").where(
            100 * both >= self.percent * (F.size("x") + F.size("y") - both)
        ).select("a", "b")

    def groups(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, n_shingles, component_id) of every text."""
        signed = stored(self.signatures(docs, id_col, text_col), "signatures")
        same = ["set_a", "set_b", "n_shingles"]
        reps = stored(
            signed.where("n_shingles > 0").groupBy(*same, "signature").agg(F.min("id").alias("id")), "classes"
        )
        keys = self._keys(reps)
        shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(keys.join(shared, "key"), "shared")
        sizes = reps.select("id", "n_shingles")

        # The text that shares most keys stands in the middle of its group:
        # comparing the others with it joins most groups without pairing them.
        weight = shared.groupBy("id").agg(F.sum("n").alias("weight")).join(sizes, "id")
        weighed = shared.select("key", "id").join(weight, "id")
        middle = weighed.groupBy("key").agg(F.max(F.struct("weight", F.negative("id").alias("id"), "n_shingles")).alias("m"))
        middle = stored(middle.select("key", F.negative("m.id").alias("middle"), F.col("m.n_shingles").alias("size")), "middles")
        fits = 100 * F.least("n_shingles", "size") >= self.percent * F.greatest("n_shingles", "size")
        pairs = weighed.join(middle, "key").where(F.col("id") != F.col("middle")).where(fits)
        pairs = stored(pairs.select(F.col("id").alias("a"), F.col("middle").alias("b")).distinct(), "pairs")

        wanted = shared.select("id").distinct()
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        sets = stored(self.shingle_sets(texts.join(wanted, "id", "left_semi"), "id", "text"), "shingles")
        links = stored(self._confirmed(pairs, sets), "confirmed")
        found = connected_components(links, "a", "b")

        links = links.unionAll(self._across(shared, middle.select("key", "middle"), found, sets))
        found = connected_components(links, "a", "b").withColumnRenamed("component_id", "group")
        classes = reps.join(found, "id", "left").select(*same, F.coalesce("group", "id").alias("component_id"))
        return signed.join(classes, same, "left").select(
            "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
        )

    def _compare(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join components among the texts of one tile, found on their full sets."""
        size = rows.shingles.map(len).to_numpy()
        first = np.concatenate([[0], np.cumsum(size)])
        flat = np.concatenate(rows.shingles.to_list())
        order = np.argsort(flat, kind="stable")
        new = np.concatenate([[True], np.diff(flat[order]) != 0])
        run_first, run = np.flatnonzero(new), np.empty(len(flat), dtype=np.int64)
        run[order] = np.cumsum(new) - 1
        run_size = np.diff(np.append(run_first, len(flat)))
        holder = np.repeat(np.arange(len(rows)), size)[order]
        component, ids, links = rows.component.to_numpy().copy(), rows.id.to_numpy(), []
        for text in range(len(rows)):
            if (component == component[text]).all():
                break
            own = run[first[text] : first[text + 1]]
            held = run_size[own]
            at = np.repeat(run_first[own] - np.cumsum(held) + held, held) + np.arange(held.sum())
            both = np.bincount(holder[at], minlength=len(rows))
            near = 100 * both >= self.percent * (size[text] + size - both)
            for other in np.flatnonzero(near):
                if component[other] != component[text]:
                    links.append((ids[text], ids[other]))
                    component[component == component[other]] = component[text]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    def _across(self, shared: DataFrame, middle: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
        """Links between texts that share a key but are not yet in one component.

        Keys with the same middle text hold much the same texts, so these are
        compared together. They are dealt into blocks, and every two blocks
        meet in one tile, which returns only links that join components.
        """
        placed = shared.select("key", "id").join(found, "id", "left").withColumn(
            "component", F.coalesce("component_id", "id")
        )
        open_keys = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        members = placed.join(open_keys.join(middle, "key"), "key").select("middle", "id", "component").distinct()
        members = stored(members, "open")
        blocks = members.groupBy("middle").agg(F.ceil(F.count("*") / self.block).cast("int").alias("blocks"))
        dealt = members.join(blocks, "middle").select(
            "middle", "id", "component", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        )
        tiles = dealt.select("middle", "id", "component", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
        compare = self._compare
        return tiles.join(sets, "id").groupBy("middle", "row", "column").applyInPandas(lambda rows: compare(rows), "a long, b long")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest id."""
    groups = rule.groups(docs, id_col, text_col)
    kept = groups.where("id = component_id").select(F.col("id").alias(id_col))
    return docs.join(kept, id_col, "left_semi")
