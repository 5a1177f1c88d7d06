"""Toxicity scores from embeddings of character n-grams.

A word is the mean of the vectors of its character n-grams, word ends included,
so a misspelling shares most of its vector with the word it hides. The words
of a span are averaged and go through a linear softmax; embeddings and softmax
are trained together. A text scores as its most toxic span, so that a long
text cannot dilute an insult.

Averaging and the softmax are both linear, so a trained model needs only one
number for each n-gram bucket, and scoring is array arithmetic over code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import ship_package

_SPACES = np.array([32, *range(9, 14)], dtype=np.uint32)
_BLOCK_CHARS = 1 << 20


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about a million characters, or one longer text."""
    at = 0
    while at < len(texts):
        end, size = at + 1, len(texts[at])
        while end < len(texts) and size + len(texts[end]) <= _BLOCK_CHARS:
            size += len(texts[end])
            end += 1
        yield texts[at:end]
        at = end


@dataclass(frozen=True)
class Grams:
    """N-gram buckets of the words of some texts, in the order of the words."""

    bucket: np.ndarray  # of each n-gram
    word_first: np.ndarray  # first n-gram of each word, and their number
    text_first: np.ndarray  # first word of each text, and their number


@dataclass
class ToxicityModel:
    """Span scorer; ``weight`` and ``bias`` are the softmax's log-odds after training."""

    span: int = 6
    shortest: int = 3
    longest: int = 5
    buckets_log2: int = 18
    dims: int = 8
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    bias: float = 0.0

    def _buckets(self, texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """For each n-gram length: buckets by position and which of them lie in a word.

        Texts are joined by two spaces; the other results are the positions of
        the spaces before words, and the first word of each text.
        """
        joined = "  ".join(["", *texts, ""]).lower() if texts else ""
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        space = np.isin(code, _SPACES) if len(code) else np.zeros(0, bool)
        code = np.where(space, np.uint32(32), code).astype(np.uint64)
        before = np.flatnonzero(space[:-1] & ~space[1:])
        ends = np.cumsum([2 + len(t.lower()) for t in texts]) if texts else np.zeros(0, np.int64)
        first = np.searchsorted(before, np.concatenate([[0], ends]))
        inner = np.concatenate([[0], np.cumsum(space)])
        grams, rolled = [], code
        for n in range(2, self.longest + 1):
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + code[n - 1 :]
            if n >= self.shortest:
                spread = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                count = max(0, len(code) - n + 1)
                inside = inner[n - 1 : n - 1 + count] == inner[1 : 1 + count]
                grams.append(((spread >> np.uint64(64 - self.buckets_log2)).astype(np.int32), inside))
        return grams, before, first

    def grams(self, texts: list[str]) -> Grams:
        """The n-grams of every word, for training."""
        buckets, words, firsts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for block in _blocks(texts):
            grams, before, first = self._buckets(block)
            at = np.concatenate([np.flatnonzero(inside) for _, inside in grams])
            order = np.argsort(at, kind="stable")
            buckets.append(np.concatenate([b[inside] for b, inside in grams])[order])
            ends = np.searchsorted(at[order], before[1:]) if len(before) else np.zeros(0, np.int64)
            words.append(words[-1][-1] + np.append(ends, len(at))[: len(before)])
            words = words if len(before) else words[:-1]
            firsts.append(firsts[-1][-1] + first[1:])
        return Grams(np.concatenate(buckets), np.concatenate(words), np.concatenate(firsts))

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The score of each word, and the first word of each text."""
        grams, before, first = self._buckets(texts)
        if not len(before):
            return np.zeros(0), first
        total = np.zeros(len(grams[0][0]) + self.longest, dtype=np.float32)
        count = np.zeros(len(total), dtype=np.int8)
        for bucket, inside in grams:
            total[: len(bucket)] += np.where(inside, self.weight[bucket], np.float32(0))
            count[: len(bucket)] += inside
        sums = np.add.reduceat(total, before, dtype=np.float64)
        return sums / np.maximum(1, np.add.reduceat(count, before, dtype=np.int64)), first

    def best_spans(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and first word of each text's most toxic span; shorter texts are one span."""
        best, at = np.full(len(first) - 1, -np.inf), first[:-1].copy()
        total = np.concatenate([[0.0], np.cumsum(scores)])
        size = np.diff(first)
        short = (size > 0) & (size <= self.span)
        best[short] = (total[first[1:][short]] - total[first[:-1][short]]) / size[short]
        if len(scores) >= self.span:
            spans = (total[self.span :] - total[: -self.span]) / self.span
            for text in np.flatnonzero(size > self.span):
                own = spans[first[text] : first[text + 1] - self.span + 1]
                at[text] += own.argmax()
                best[text] = own.max()
        return best, at

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets 0."""
        best = [np.zeros(0)]
        for block in _blocks(texts):
            best.append(self.best_spans(*self._words(block))[0])
        odds = np.concatenate(best)
        return np.where(np.isneginf(odds), 0.0, 1 / (1 + np.exp(-np.clip(odds + self.bias, -700, 700))))

    def fit(self, texts: list[str], toxic: np.ndarray, steps: int = 1000, rate: float = 0.5, drop: float = 0.5, seed: int = 7) -> ToxicityModel:
        """Train embeddings and softmax together on the most toxic span of each text.

        The first epochs take a random span of each text instead, drawn anew,
        because an untrained model cannot tell which one is toxic. Every step
        leaves out a share ``drop`` of the n-grams, so that no single one of
        them carries a word and misspellings keep most of its score.
        """
        rng = np.random.default_rng(seed)
        grams = self.grams(texts)
        toxic = np.asarray(toxic, dtype=np.int64)
        vectors = rng.normal(0, 0.1, (1 << self.buckets_log2, self.dims)).astype(np.float32)
        softmax, offset = rng.normal(0, 0.1, (self.dims, 2)), np.zeros(2)
        seen = np.full(len(vectors), 1e-3, dtype=np.float32)
        sizes, lengths = np.diff(grams.text_first), np.maximum(1, np.diff(grams.word_first))
        usable = np.flatnonzero(sizes > 0)
        epochs = max(12, -(-64 * steps // max(1, len(usable))))
        for epoch in range(epochs):
            if epoch < epochs // 3:
                at = grams.text_first[:-1] + rng.integers(0, np.maximum(1, sizes - self.span + 1))
            else:
                weight = vectors @ (softmax[:, 1] - softmax[:, 0]).astype(np.float32)
                sums = np.add.reduceat(weight[grams.bucket], grams.word_first[:-1])
                _, at = self.best_spans(sums / lengths, grams.text_first)
            for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 64)):
                words = [np.arange(at[t], min(at[t] + self.span, grams.text_first[t + 1])) for t in batch]
                text = np.repeat(np.arange(len(batch)), [len(w) for w in words])
                share = np.repeat([1 / len(w) for w in words], [len(w) for w in words])
                word = np.concatenate(words)
                n = grams.word_first[word + 1] - grams.word_first[word]
                gram = np.repeat(grams.word_first[word] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                bucket, owner = grams.bucket[gram], np.repeat(text, n)
                part = np.repeat(share / np.maximum(1, n), n)[:, None].astype(np.float32)
                stays = rng.random(len(bucket)) >= drop
                bucket, owner, part = bucket[stays], owner[stays], part[stays] / np.float32(1 - drop)
                hidden = np.zeros((len(batch), self.dims))
                np.add.at(hidden, owner, vectors[bucket] * part)
                odds = hidden @ softmax + offset
                chance = np.exp(odds - odds.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                wrong = chance - np.eye(2)[toxic[batch]]
                pull = (wrong @ softmax.T).astype(np.float32)
                softmax -= rate * hidden.T @ wrong / len(batch) * 4
                offset -= rate * wrong.mean(axis=0)
                push = pull[owner] * part
                np.add.at(seen, bucket, (push**2).mean(axis=1))
                np.add.at(vectors, bucket, -rate * push / np.sqrt(seen[bucket])[:, None])
        self.weight = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        self.bias = float(offset[1] - offset[0])
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 800) -> ToxicityModel:
    """A model trained on a bounded sample of labelled texts.

    At most ``per_class`` toxic and twice as many clean texts are used, chosen
    by a hash of their id. Null labels are passed over; without an example of
    both classes the model scores every text with words 0.5.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    order = F.xxhash64(id_col)
    toxic = known.where("toxic = 1").orderBy(order, id_col).limit(per_class)
    clean = known.where("toxic = 0").orderBy(order, id_col).limit(2 * per_class)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(toxic.unionAll(clean)), id_col).toPandas().sort_values(id_col)
    model = ToxicityModel()
    if sample.toxic.nunique() < 2:
        model.weight = np.zeros(1 << model.buckets_log2, dtype=np.float32)
        return model
    return model.fit(sample.text.tolist(), sample.toxic.to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of every whole text; null and blank texts get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(texts))], names=[*batch.schema.names, score_col])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))
