"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabforge.llm import quality_rules
from tabforge.llm.line_dedup import drop_repeated_lines
from tabforge.llm.minhash import NearDuplicates, drop_near_duplicates
from tabforge.llm.mixing import Mixture, mixed_documents, source_targets
from tabforge.llm.packing import Packer, plan_sequences
from tabforge.llm.secret_scan import find_secrets
from tabforge.llm.substring_dedup import RepeatedPassages
from tabforge.llm.token_counts import allocate, section_tokens
from tabforge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tabforge.llm.vector_dedup import NearVectors

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, id string, row int"


def made_up_texts():
    """Random prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = prose(60), prose(120)
    texts = [None, "", " \n\t ", "One", "one two", "One two", "a b été. x", "na " * 90, "\n".join(["same line"] * 9)]
    texts += [" ".join(prose(40) + passage + prose(30)) for _ in range(4)]
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5 + [" ".join(prose(3000))]
    lines = [" ".join(prose(4)) for _ in range(8)]
    texts += ["\n".join(lines), "\n".join(["new one", *lines[2:7], "", "last"]), "\r\n".join(lines)]
    return dict(enumerate(texts, start=10))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names clash with those used inside."""
    rows = [(i, t, [None, "a", "b"][i % 3], len(t or ""), "x", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def roots(ids, linked):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, nothing, shingle, percent):
    sets = {}
    for i, text in TEXTS.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = roots(sets, linked)
    rule = NearDuplicates(shingle=shingle, percent=percent, block=4)
    got = {r.id: (r.n_shingles, r.component_id) for r in rule.groups(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    kept = drop_near_duplicates(docs, rule=rule)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert rule.groups(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    rule = RepeatedPassages(window=20, anchor=5, cells_log2=12)
    seen = Counter(tuple(w[k : k + 20]) for w in map(words, TEXTS.values()) for k in range(len(w) - 19))
    want = {}
    for i, text in TEXTS.items():
        w = words(text)
        gone = {k + j for k in range(len(w) - 19) if seen[tuple(w[k : k + 20])] > 1 for j in range(20)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in rule.remove(docs).collect()} == want
    digests = {r.id: r.kept for r in rule.remove(docs, digest_only=True).collect()}
    assert digests == {i: hashlib.sha256(w[2].encode()).hexdigest() for i, w in want.items()}
    assert rule.remove(nothing).count() == 0


def test_repeated_lines(docs, nothing):
    seen, want = set(), {}
    for i, text in sorted(TEXTS.items()):
        lines, gone = (text or "").split("\n"), set()
        bare = [line.strip(" \t\n\x0b\x0c\r") for line in lines]
        for k in range(len(lines) - 2):
            window = tuple(bare[k : k + 3])
            if any(window):
                gone |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        want[i] = (text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    out = drop_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.n_removed) for r in out.collect()} == want
    assert out.columns == [*docs.columns, "n_removed"] and drop_repeated_lines(nothing).count() == 0


def test_quality_ledger(docs, nothing):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in TEXTS.items():
        w = words(text)
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        twice = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(twice)), i
        assert bool(got[i].failed & 1) == (len(w) < 10)
    counts = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablations(quality_rules.ledger(docs), "full-1").collect()}
    assert counts["too_few_words"] == (sum(r.failed & 1 for r in got.values()), sum(r.failed == 1 for r in got.values()))
    assert quality_rules.ledger(nothing).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = np.concatenate([base, base[:15] + rng.normal(scale=0.12, size=(15, 16)), base[:3], 5 * base[:3]])
    made = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] + [1.0] * 15), (103, [None] + [1.0] * 15), (104, [])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    want = roots(range(len(rows)), np.argwhere(near).tolist())
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    for block in (10, 4096):
        got = {r.id: (r.n_links, r.component_id) for r in NearVectors(block=block, strip=7).groups(vectors, "vec_id", "embedding").collect()}
        assert got == {i: (int(near[i].sum()), want[i]) for i in want} | {i: (0, i) for i, _ in odd}


def test_source_mix(docs, nothing):
    assert source_targets([100, 100, 0], [3, 1, 2], 300) == [200, 100, 0]
    mixture = Mixture(block=16, shards=3)
    texts, used = mixture.mix(docs)
    taken = {r.id: r.n for r in used.groupBy("id").agg({"words": "sum"}).withColumnRenamed("sum(words)", "n").collect()}
    by = {}
    for r in texts.collect():
        assert r.size == len(words(TEXTS[r.id])) and taken.get(r.id, 0) <= 2 * r.size
        size, target, got = by.get(r.source, (0, r.target, 0))
        by[r.source] = (size + r.size, target, got + taken.get(r.id, 0))
    assert all(abs(target - got) <= 32 for _, target, got in by.values())
    rows = mixed_documents(docs, mixture)
    assert rows.columns == docs.columns
    assert sum(len(words(r.text)) for r in rows.collect()) == sum(taken.values())
    assert all(r.text in TEXTS[r.doc_id] for r in rows.collect() if r.text)
    assert mixed_documents(nothing, mixture).count() == 0


def test_secrets(spark, nothing):
    key = "AKIA" + "Q7" * 9  # made up, like the other credentials here
    texts = [None, f"x {key} y", "Token: 'abc.def=1'", "password=token:abcdefg", "api_key = ab", "f" * 30 + " é " + "0a" * 12]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = [r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("id").collect()]
    assert got == ["", "access:2:24", "assign:0:17", "", "", "hex:0:30,hex:33:57"]
    assert find_secrets(nothing).count() == 0


def test_the_network_finds_secrets_that_no_pattern_names(spark):
    rng = random.Random(8)  # every credential here is made up
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=k)) for k in (20, 24, 32, 40) * 10] + ["live_" + "".join(rng.choices(letters, k=28)) for _ in range(10)]
    plain = [
        "section_12_of_the_manual", "4512463504900732", "2024-03-17-report-final", "state-of-the-art", "/var/log/system/today",
        "Bundesverfassungsgericht", "================", "123e4567-e89b-12d3-a456-426614174000", "INVOICE-2024-000123", "chapter-3-the-long-winter",
    ]
    rows = [(i, f"we saw {token} here, and the morning went on") for i, token in enumerate(keys + plain)]
    rows.append((1000, "x " + "Zm9v" * 2_500_000))
    found = {r.id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    hits = [i for i, key in enumerate(keys) if found[i].spans == f"network:7:{7 + len(key)}"]
    assert len(hits) >= 0.9 * len(keys) and len(found) == len(rows)
    assert [token for i, token in enumerate(plain, start=len(keys)) if found[i].spans] == []


def fewest_bins(sizes, room):
    """The smallest number of bins, over all orders in which bins can be filled."""
    best = {0: (0, room)}  # set of packed items: bins closed, room used in the open one
    for done in range(1, 1 << len(sizes)):
        options = []
        for i, size in enumerate(sizes):
            if done >> i & 1:
                bins, used = best[done ^ 1 << i]
                options.append((bins, used + size) if used + size <= room else (bins + 1, size))
        best[done] = min(options)
    return best[(1 << len(sizes)) - 1][0]


def test_plan_sequences_uses_every_piece_and_finds_the_fewest():
    rng = np.random.default_rng(4)
    for _ in range(40):
        sizes = rng.integers(1, 40, size=10)
        left = np.bincount(sizes, minlength=65)
        plan = plan_sequences(left, 64)
        for pattern, times in plan:
            assert sum(pattern) <= 64
            np.subtract.at(left, list(pattern), times)
        assert not left.any() and sum(t for _, t in plan) == fewest_bins(sizes.tolist(), 64)


def test_packing_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, packer = Tokenizer.from_file(path), Packer(path, capacity=256)
    rows = packer.pack(docs, keep_ids=True).collect()
    for i, text in TEXTS.items():
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and packer.pack(nothing).count() == 0
    twice = packer.pack(docs.unionAll(docs), keep_ids=True)
    assert twice.select("text_no", "piece").distinct().count() == twice.count() == 2 * len(rows)


def test_token_counts_add_up(docs, nothing):
    bounds, ends = np.array([0, 4, 10]), np.array([3, 9, 12])
    assert [allocate(bounds, ends, rule).tolist() for rule in ("first", "last", "most")] == [[2, 1, 0], [1, 1, 1], [1, 1, 1]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    totals = Counter()
    for r in section_tokens(docs, path).collect():
        totals[r.id] += r.n_tokens
        assert r.start <= r.end <= len(TEXTS[r.id] or "")
    assert totals == Counter({i: len(tokenizer.encode(t or "").ids) for i, t in TEXTS.items()})
    assert section_tokens(nothing, path).count() == 0


def test_token_counts_by_line_and_by_given_starts(spark):
    from tabforge.llm.tokenizing import byte_encoding

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoding = byte_encoding(file.read())[0]
    blanks = " " * 1_000_000
    texts = ["one two\n\nthree é 字\n", f"a{blanks}b\nc", "abcdef", None, "\u3000" * 1200 + "\n9"]
    starts = [None, None, [0, 3, 50], [0], []]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").join(
        spark.createDataFrame([*enumerate(starts)], "doc_id long, starts array<int>"), "doc_id"
    )
    got = {}
    for r in section_tokens(docs, path, starts_col="starts").orderBy("id", "section").collect():
        got.setdefault(r.id, []).append((r.start, r.end, r.n_tokens))
    want = Counter()  # tokens by the line of their first byte, one token at a time
    data, at = texts[0].encode(), 0
    for token in encoding.encode_ordinary(texts[0]):
        want[data[:at].count(b"\n")] += 1
        at += len(encoding.decode_single_token_bytes(token))
    assert [n for _, _, n in got[0]] == [want[i] for i in range(3)]
    head = len(encoding.encode_ordinary("a" + " " * 999 + "b\n")) + len(blanks) - 999
    assert [n for _, _, n in got[1]] == [head, 1]
    assert [(a, b) for a, b, _ in got[2]] == [(0, 3), (3, 6), (6, 6)] and got[3] == [(0, 0, 0)]
    assert sum(n for _, _, n in got[4]) == len(encoding.encode_ordinary(texts[4]))


def test_toxicity_learns_and_sees_misspellings(spark, nothing):
    rng = random.Random(1)
    prose = lambda n: [rng.choice(["river", "stone", "garden", "window", "letter", "morning"]) + rng.choice(["", "s", "like"]) for _ in range(n)]
    rows = []
    for i in range(240):
        text = prose(rng.randrange(5, 80))
        if i % 2:
            text[rng.randrange(len(text))] = rng.choice(["grumblefoot", "snarkhead"])  # made-up insults
        rows.append((i, " ".join(text), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [" ".join([*prose(200), word, *prose(200)]) for word in ("snarkhaed", "grumblefo0t", "river")]
    scores = model.score([*new, ""])
    assert scores[0] > 0.3 and scores[1] > 0.3 and scores[2] < 0.3 and scores[3] == 0
    odd = spark.createDataFrame([(1, None, 1), (2, "snarkhead", 1)], "doc_id long, text string, toxicity_label int")
    assert [r.toxicity > 0.3 for r in score_toxicity(odd, model).orderBy("doc_id").collect()] == [False, True]
    assert score_toxicity(nothing, ToxicityModel()).count() == 0
