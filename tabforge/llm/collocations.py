"""Phrases whose words occur together far more often than apart.

Words that are frequent enough for a phrase get dense numbers. A phrase of two
or three is packed into one number, which an invertible permutation spreads
evenly and splits into a quotient and a remainder. A counting quotient filter
keeps the sorted remainders of each quotient with their counts; nothing is
lost, so the words come back exactly. Each task counts into filters, the
shuffle brings filters of one range of quotients together, and merging adds up.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.ranking import number_rows
from tabforge.llm.tables import stored
from tabforge.llm.words import mix, text_blocks
from tabforge.session import ship_package

_BLOCK_BYTES = 1 << 21
_PHRASES_AT_ONCE = 1_000_000
_MERGED_AT_ONCE = 4_000_000

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SHARDS = "shard long, lang string, words array<string>, counts array<long>, sequence binary"


def _word_sequence(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a block of texts, and their sequence: word numbers from 1, and 0 between pieces."""
    kind = _KIND[data]
    word = kind == _WORD
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = word[cuts]
    starts = np.flatnonzero(opens)
    breaks = np.cumsum(kind == _BREAK)[starts] + np.searchsorted(bounds, starts, side="right")
    letters = np.cumsum(word)
    offsets = np.append(letters[starts] - 1, letters[-1] if len(letters) else 0).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[word]])).dictionary_encode()
    at = np.arange(len(starts)) + np.cumsum(np.diff(breaks, prepend=breaks[:1]) != 0)
    sequence = np.zeros(at[-1] + 1 if len(at) else 0, dtype="<u4")
    sequence[at] = found.indices.to_numpy() + 1
    return found, sequence


def _shards(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Blocks of texts of one language, as numbers into the block's own list of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                chosen = batch.filter(pc.equal(batch.column("lang"), lang))
                for _, data, bounds in text_blocks(chosen, "text", _BLOCK_BYTES):
                    found, sequence = _word_sequence(data, bounds)
                    counts = pa.array(np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary)), pa.int64())
                    whole = pa.array([0, len(counts)], pa.int32())
                    words = pa.ListArray.from_arrays(whole, found.dictionary.cast(pa.string()))
                    columns = [pa.array([uuid.uuid4().int >> 65]), pa.array([lang]), words, pa.ListArray.from_arrays(whole, counts)]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array([sequence.tobytes()])], names=["shard", "lang", "words", "counts", "sequence"]
                    )

    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    return docs.select(lang, F.col(text_col).cast("string").alias("text")).mapInArrow(run, _SHARDS)


@dataclass(frozen=True)
class QuotientFilter:
    """Counts of phrases of up to three words, whose numbers have ``bits`` bits each.

    The quotient has ``bits`` bits and the remainder twice as many. A filter is
    stored in ``2 ** parts`` rows, one for each range of quotients.
    """

    bits: int
    parts: int

    def _turn(self, high: np.ndarray, low: np.ndarray, turns: range) -> tuple[np.ndarray, np.ndarray]:
        small, large = np.uint64((1 << self.bits) - 1), np.uint64((1 << 2 * self.bits) - 1)
        for turn in turns:
            if turn % 2:
                low = low ^ (mix(high + np.uint64(turn * 0x1234567)) & large)
            else:
                high = high ^ (mix(low + np.uint64(turn * 0x1234567)) & small)
        return high, low

    def split(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotient and remainder of each phrase."""
        return self._turn(first, (second << np.uint64(self.bits)) | third, range(1, 5))

    def words(self, quotient: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        high, low = self._turn(quotient, remainder, range(4, 0, -1))
        return high, low >> np.uint64(self.bits), low & np.uint64((1 << self.bits) - 1)

    @staticmethod
    def counted(quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases in order, with the sum of their counts."""
        order = np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        first = np.flatnonzero(new)
        sums = np.diff(first, append=len(order)) if counts is None else np.add.reduceat(counts[order], first) if len(first) else counts
        return quotient[first], remainder[first], sums.astype(np.uint64)

    def rows(self, quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """The parts of a filter: the quotients in use, how many remainders each has, remainders, counts."""
        width = np.uint64(self.bits - self.parts)
        edges = np.searchsorted(quotient >> width, np.arange((1 << self.parts) + 1, dtype=np.uint64))
        rows = []
        for part in np.flatnonzero(np.diff(edges)).tolist():
            some = slice(edges[part], edges[part + 1])
            used, sizes = np.unique(quotient[some] & ((np.uint64(1) << width) - np.uint64(1)), return_counts=True)
            rows.append((part, *map(_packed, (used, sizes.astype(np.uint64), remainder[some], counts[some]))))
        kinds = (pa.int64(), *[pa.binary()] * 4)
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "used", "sizes", "remainders", "counts"])

    def read(self, part: int, used: bytes, sizes: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        quotient = np.repeat(_unpacked(used), _unpacked(sizes).astype(np.int64))
        return quotient | np.uint64(part << (self.bits - self.parts)), _unpacked(remainders), _unpacked(counts)


def _packed(values: np.ndarray) -> bytes:
    """The values in as few bytes each as the largest needs; the first byte tells how many."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    narrow = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(-1, data[0])
    wide = np.zeros((len(narrow), 8), dtype=np.uint8)
    wide[:, : data[0]] = narrow
    return wide.view("<u8").reshape(-1)


@dataclass(frozen=True)
class Collocations:
    """Phrases of two or three words that occur at least ``least`` times, scored within each language.

    Cutting a phrase in two gives a score of 1,000,000 times its count squared
    by the product of the parts' counts, and the lowest score counts. A phrase
    goes if a longer one around it has at least ``within`` percent of its count.
    The ``top`` phrases of each language are returned. A null text has no words,
    and texts without a language belong to ``und``.
    """

    least: int = 10
    within: int = 50
    top: int = 2000

    def phrases(self, shards: DataFrame, words: DataFrame, bits: int, parts: int) -> DataFrame:
        """(w1, w2, w3, a): the frequent phrases as word numbers; w3 is 0 in those of two words."""
        places = shards.select("shard", "lang", F.posexplode("words").alias("at", "word"))
        known = places.join(words, ["lang", "word"]).groupBy("shard").agg(F.collect_list("at").alias("at"), F.collect_list("id").alias("ids"))
        blocks = shards.select("shard", "sequence").join(known, "shard").select("at", "ids", "sequence")
        filters, least = QuotientFilter(bits, parts), self.least

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[tuple[np.ndarray, np.ndarray]] = []
            for batch in batches:
                for at, ids, sequence in zip(*batch.columns):
                    at, ids, sequence = at.values.to_numpy(), ids.values.to_numpy(), np.frombuffer(sequence.as_buffer(), "<u4")
                    number = np.zeros(max(int(at.max()) + 2, int(sequence.max()) + 1), dtype=np.uint64)
                    number[at + 1] = ids
                    w = np.append(number[sequence], np.zeros(2, np.uint64))
                    two = np.flatnonzero((w[:-2] > 0) & (w[1:-1] > 0))
                    three = two[w[two + 2] > 0]
                    waiting.append(filters.split(w[two], w[two + 1], np.zeros(len(two), np.uint64)))
                    waiting.append(filters.split(w[three], w[three + 1], w[three + 2]))
                    if sum(len(q) for q, _ in waiting) > _PHRASES_AT_ONCE:
                        yield filters.rows(*filters.counted(*map(np.concatenate, zip(*waiting))))
                        waiting = []
            if waiting:
                yield filters.rows(*filters.counted(*map(np.concatenate, zip(*waiting))))

        def merged(rows: list[tuple]) -> pa.RecordBatch:
            quotient, remainder, counts = filters.counted(*map(np.concatenate, zip(*[filters.read(*row) for row in rows])))
            often = counts >= least
            found = [*filters.words(quotient[often], remainder[often]), counts[often]]
            return pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in found], names=["w1", "w2", "w3", "a"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    if rows and rows[0][0] != row[0]:
                        yield merged(rows)
                        rows = []
                    rows.append(row)
            if rows:
                yield merged(rows)

        schema = "part long, used binary, sizes binary, remainders binary, counts binary"
        counted = blocks.mapInArrow(count, schema).repartition("part").sortWithinPartitions("part")
        return counted.mapInArrow(merge, "w1 long, w2 long, w3 long, a long")

    def find(self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
        """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

        ``l`` and ``r`` are the counts of the parts at the cut that counts, and
        ``n`` is the number of words of the language.
        """
        shards = stored(_shards(docs, text_col, lang_col), "word-shards")
        counts = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
        counts = stored(counts.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")), "word-counts")
        totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
        words = number_rows(counts.where(F.col("f") >= self.least), [F.col("lang"), F.col("word")], name="id")
        words = stored(words.withColumn("id", F.col("id") + 1), "word-numbers")
        size, occurrences = words.agg(F.count("*"), F.sum("f")).first()
        bits = max(1, size.bit_length())
        parts = min(bits, max(11, (2 * (occurrences or 0) // _MERGED_AT_ONCE).bit_length()))
        phrases = stored(self.phrases(shards, words.drop("f"), bits, parts), "phrases")
        return self._best(self._scored(phrases, words), phrases.count()).join(totals, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )

    def _scored(self, phrases: DataFrame, words: DataFrame) -> DataFrame:
        pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 > 0")
        around = triples.select("w1", "w2", "a").unionAll(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
        alone = pairs.join(stored(around, "longer-phrases"), ["w1", "w2"], "left")
        alone = alone.where(F.coalesce(100 * F.col("longer") < self.within * F.col("a"), F.lit(True)))
        alone = alone.select("w1", "w2", F.lit(0).cast("long").alias("w3"), "a", F.lit(None).cast("long").alias("f12"), F.lit(None).cast("long").alias("f23"))
        longer = triples.join(pairs.withColumnRenamed("a", "f12"), ["w1", "w2"]).join(
            pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"]
        )
        found = longer.select(alone.columns).unionAll(alone)
        for i, how in ((1, "inner"), (2, "inner"), (3, "left")):
            found = found.join(words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"), F.col("lang").alias(f"lang{i}")), f"w{i}", how)

        def cut(left: str, right: str) -> Column:
            wide = [F.col(c).cast("decimal(19,0)") for c in ("a", left, right)]
            score = F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])
            return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

        first, second = cut("f1", "f23"), cut("f12", "f3")
        cut_at = F.when(F.col("w3") == 0, cut("f1", "f2")).when(second["score"] < first["score"], second).otherwise(first)
        return found.select(F.col("lang1").alias("lang"), F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", cut_at.alias("cut")).select("lang", "phrase", "a", "cut.*")

    def _best(self, scored: DataFrame, size: int) -> DataFrame:
        """The first phrases of each language; a language is ranked in parts first."""
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        part = F.pmod(F.xxhash64("phrase"), F.lit(math.isqrt(size // self.top) + 1))
        few = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        few = few.where(F.col("rank") <= self.top).drop("part", "rank")
        ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        return ranked.where(F.col("rank") <= self.top)
