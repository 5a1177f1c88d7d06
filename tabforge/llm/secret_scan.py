"""Secrets in whole texts: fixed patterns, and a character network for every candidate.

Patterns find secrets that name themselves. Every long token that isn't a plain
word is also a candidate: a small convolutional network reads its characters and
those around it. It learns from labelled findings: keys drawn at random in
several alphabets and the patterns' own findings are secrets; slugs, numbers,
dates, identifiers and paths made of the corpus's words are not.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored
from tabforge.session import ship_package

_ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
_PLAIN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[A-Za-z]{2,12}")
KINDS = ("assign", "access", "hex", "network")
CONTEXT = 20
_STRIP = 128  # characters that the network reads at once
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns, leftmost and non-overlapping within a kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int, bool]]:
    """(start, end, found) of every long token but plain words; found: a pattern has it."""
    out = []
    for m in _CANDIDATE.finditer(text):
        if not _PLAIN.fullmatch(m[0]):
            out.append((m.start(), m.end(), any(a < m.end() and m.start() < b for a, _, b in spans)))
    return out


def written(spans: list[Span]) -> str:
    """Spans as text: kind:start:end by start, then kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _codes(before: str, token: str, after: str) -> np.ndarray:
    """Characters as 0-127, and those of the candidate itself as 128-255."""
    raw = np.frombuffer((before + token + after).encode("ascii", "replace"), dtype=np.uint8).copy()
    raw[len(before) : len(before) + len(token)] += 128
    return raw


def speakable_words(rng: np.random.Generator, n: int) -> list[str]:
    """``n`` words of one to five syllables, for corpora that lend few words."""
    first = "b c d f g h j k l m n p r s t v w z st ch sch tr pl ff br th".split()
    middle, last = "a e i o u au ei ou y ee".split(), ["", "", "", "n", "t", "r", "s", "ng", "ck", "x", "mp"]
    return ["".join(str(rng.choice(part)) for _ in range(rng.integers(1, 6)) for part in (first, middle, last)) for _ in range(n)]


def made_findings(rng: np.random.Generator, words: list[str], n: int) -> list[tuple[str, bool]]:
    """``n`` labelled tokens: random keys, and lookalikes made of words and numbers."""

    def drawn(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice([*alphabet], rng.integers(low, high)))

    def some(low: int, high: int) -> list[str]:
        return [str(w) for w in rng.choice(words, rng.integers(low, high))]

    mixed = _LETTERS + _LETTERS.upper() + _DIGITS
    secrets = [
        lambda: drawn(mixed, 16, 64),
        lambda: drawn(mixed + "+/", 20, 64) + "=" * rng.integers(3),
        lambda: drawn(mixed + "-_", 16, 64),
        lambda: drawn(_LETTERS.upper() + _DIGITS, 16, 40),
        lambda: drawn(_LETTERS + _DIGITS, 16, 40),
        lambda: "_".join([*some(1, 3), drawn(mixed, 16, 40)]),
    ]
    others = [
        lambda: drawn(_DIGITS, 12, 24),
        lambda: "-".join(drawn(_DIGITS, 2, 5) for _ in range(rng.integers(3, 6))),
        lambda: rng.choice(["-", "_", "/"]).join([*some(2, 6), drawn(_DIGITS, 1, 5), *some(1, 3)]).lower(),
        lambda: rng.choice(["-", "_", "/", "="]).join(some(2, 7)),
        lambda: "".join(w.capitalize() for w in some(2, 5)) + drawn(_DIGITS, 1, 3),
        lambda: "-".join([*some(1, 3), drawn(_DIGITS, 4, 5), drawn(_DIGITS, 4, 9)]).upper(),
        lambda: "-".join(drawn(_DIGITS + "abcdef", k, k + 1) for k in (8, 4, 4, 4, 12)),
        lambda: str(rng.choice([*"-=_+/"])) * rng.integers(12, 60),
    ]
    kinds = zip(itertools.cycle(secrets), itertools.cycle(others))
    made = ((kind(), label) for secret, other in kinds for kind, label in ((secret, True), (other, False)))
    return list(itertools.islice(made, n))


@dataclass
class SecretNetwork:
    """One convolution over characters, its maximum and mean over the token, one output."""

    width: int = 5
    filters: int = 16
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = np.inf

    def _heat(self, strips: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The response (strip, place, filter) at each of a strip's first ``sizes`` places."""
        places = strips.shape[1] - self.width + 1
        heat = sum(self.weights["table"][k][strips[:, k : k + places]] for k in range(self.width)) + self.weights["level"]
        return np.maximum(heat, 0) * (np.arange(places) < sizes[:, None])[:, :, None]

    def odds(self, texts: list[np.ndarray]) -> np.ndarray:
        """Calibrated log-odds that each candidate is a secret; long ones are read in strips."""
        most, total = np.zeros((2, len(texts), self.filters))
        strips = ((i, text, at) for i, text in enumerate(texts) for at in range(0, len(text), _STRIP))
        while part := list(itertools.islice(strips, 256)):
            rows = np.zeros((len(part), _STRIP + self.width - 1), dtype=np.uint8)
            for row, (_, text, at) in zip(rows, part):
                piece = text[at : at + len(row)]
                row[: len(piece)] = piece
            heat = self._heat(rows, np.array([min(_STRIP, len(text) - at) for _, text, at in part]))
            owner = [i for i, _, _ in part]
            np.maximum.at(most, owner, heat.max(axis=1))
            np.add.at(total, owner, heat.sum(axis=1))
        mean = total / np.array([len(t) for t in texts]).reshape(-1, 1)
        return self.slope * (np.hstack([most, mean]) @ self.weights["out"] + self.weights["bias"][0]) + self.shift

    def fit(self, texts: list[np.ndarray], secret: np.ndarray, recall: float = 0.98, epochs: int = 12, rate: float = 0.05, seed: int = 5) -> SecretNetwork:
        """Train on three quarters of the findings; calibrate and set the threshold on the rest.

        Findings must fit into one strip. The threshold is the highest that
        keeps ``recall`` of the secrets held out, but never below even odds.
        """
        rng, secret = np.random.default_rng(seed), np.asarray(secret, dtype=np.float64)
        order = rng.permutation(len(texts))
        held, train = order[: len(order) // 4], order[len(order) // 4 :]
        n, sizes = self.filters, np.array([len(t) for t in texts])
        w = self.weights = {
            "table": rng.normal(0, 0.1, (self.width, 256, n)), "level": np.zeros(n), "out": rng.normal(0, 0.3, 2 * n), "bias": np.zeros(1),
        }
        seen = {name: np.full(value.shape, 1e-6) for name, value in w.items()}
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
                rows = np.zeros((len(batch), sizes[batch].max() + self.width - 1), dtype=np.uint8)
                for row, i in zip(rows, batch):
                    row[: sizes[i]] = texts[i]
                heat = self._heat(rows, sizes[batch])
                pooled = np.hstack([heat.max(axis=1), heat.sum(axis=1) / sizes[batch, None]])
                wrong = (1 / (1 + np.exp(-(pooled @ w["out"] + w["bias"]))) - secret[batch]) / len(batch)
                pull = np.repeat((wrong / sizes[batch])[:, None, None] * w["out"][n:], heat.shape[1], axis=1)
                top = heat.argmax(axis=1)[:, None]
                np.put_along_axis(pull, top, np.take_along_axis(pull, top, 1) + (wrong[:, None] * w["out"][:n])[:, None], 1)
                pull *= heat > 0
                cells = [rows[:, k : k + heat.shape[1], None].astype(np.int64) * n + np.arange(n) for k in range(self.width)]
                steps = {
                    "table": np.stack([np.bincount(c.ravel(), pull.ravel(), 256 * n).reshape(256, n) for c in cells]),
                    "level": pull.sum(axis=(0, 1)), "out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True),
                }
                for name, step in steps.items():
                    seen[name] += step**2
                    w[name] -= rate * step / np.sqrt(seen[name])
        raw, slope, shift = self.odds([texts[i] for i in held]), 1.0, 0.0
        for _ in range(200):  # logistic calibration
            wrong = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -50, 50))) - secret[held]
            slope, shift = slope - 0.05 * (wrong * raw).mean(), shift - 0.05 * wrong.mean()
        self.slope, self.shift = max(slope, 1e-3), shift
        self.threshold = max(0.0, float(np.quantile(self.odds([texts[i] for i in held if secret[i]]), 1 - recall, method="lower")))
        return self


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, spans, tokens): pattern findings and candidates with their surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))
        token = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("found", pa.bool_()), ("before", pa.string()), ("token", pa.string()), ("after", pa.string())])
        for batch in batches:
            spans, tokens = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                own = pattern_spans(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
                tokens.append([
                    {"start": a, "end": b, "found": f, "before": text[max(0, a - CONTEXT) : a], "token": text[a:b], "after": text[b : b + CONTEXT]}
                    for a, b, f in candidates(text, own)
                ])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(tokens, pa.list_(token))], names=["id", "spans", "tokens"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run,
        "id long, spans array<struct<start:long,kind:long,end:long>>, "
        "tokens array<struct<start:long,end:long,found:boolean,before:string,token:string,after:string>>",
    )


def train_network(scanned: DataFrame, made: int = 4000, found: int = 500, seed: int = 5) -> SecretNetwork:
    """A network trained on ``made`` made findings and at most ``found`` of the patterns' own.

    The corpus lends the surroundings of up to 2,000 candidates, chosen by a
    hash of their place, and the words in them. Every second made finding stands
    alone, so that the network judges the token and not only its place.
    """
    tokens = scanned.select("id", F.explode("tokens").alias("t")).select("id", "t.*").where(F.length("token") <= _STRIP - 2 * CONTEXT)
    order = F.xxhash64("id", "start")
    known, open_ = (
        tokens.where(F.col("found") == f).orderBy(order, "id", "start").limit(n).collect() for f, n in ((True, found), (False, 2000))
    )
    rng = np.random.default_rng(seed)
    around = [(r.before, r.after) for r in open_] or [("", "")]
    words = speakable_words(rng, 1000) + _WORD.findall(" ".join(part for pair in around for part in pair))
    texts, secret = [_codes(r.before, r.token, r.after) for r in known], [True] * len(known)
    for i, (token, label) in enumerate(made_findings(rng, words, made)):
        before, after = around[rng.integers(len(around))] if i // 2 % 2 else ("", "")
        texts.append(_codes(before, token[: _STRIP - 2 * CONTEXT], after))
        secret.append(label)
    return SecretNetwork().fit(texts, np.array(secret))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_assign, n_access, n_hex, n_network, n_confirmed, base_sha256, spans) of every text.

    Spans are written as kind:start:end in code points, the end exclusive.
    ``base_sha256`` is the hash of the pattern findings alone. The network reads
    every candidate but adds spans only where no pattern has one;
    ``n_confirmed`` counts those of a pattern that it takes for secrets too. A
    null text is empty.
    """
    scanned = stored(_scan(docs, id_col, text_col), "candidates")
    network = train_network(scanned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            tokens = batch.column("tokens").to_pylist()
            every = [(i, t) for i, found in enumerate(tokens) for t in found]
            added: dict[int, list[Span]] = {}
            confirmed = [0] * len(tokens)
            if every:
                odds = network.odds([_codes(t["before"], t["token"], t["after"]) for _, t in every])
                for (i, t), score in zip(every, odds):
                    if score >= network.threshold and t["found"]:
                        confirmed[i] += 1
                    elif score >= network.threshold:
                        added.setdefault(i, []).append((t["start"], 3, t["end"]))
            for i, (doc, found) in enumerate(zip(batch.column("id").to_pylist(), batch.column("spans").to_pylist())):
                base, more = [(s["start"], s["kind"], s["end"]) for s in found], added.get(i, [])
                n = [sum(k == kind for _, k, _ in base) for kind in range(3)]
                rows.append((doc, *n, len(more), confirmed[i], hashlib.sha256(written(base).encode()).hexdigest(), written(base + more)))
            kinds = (*[pa.int64()] * 6, pa.string(), pa.string())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["id", "n_assign", "n_access", "n_hex", "n_network", "n_confirmed", "base_sha256", "spans"]
    return scanned.mapInArrow(run, "id long, n_assign long, n_access long, n_hex long, n_network long, n_confirmed long, base_sha256 string, spans string")
