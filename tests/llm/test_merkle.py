"""The manifest against a plain tree over small made-up rows."""

import hashlib
import random
import zlib

from tabforge.llm.merkle import Manifest, leaves
from tabforge.llm.queries import manifest_check

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a list of digests and, for each, its siblings level by level."""
    proofs, level, places = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            first = at // 16 * 16
            proof.extend(level[first:at] + level[at + 1 : first + 16])
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        places = [at // 16 for at in places]
    return level[0], proofs


def plain(rows):
    """{id: (leaf, subroot, root, proof)} of (id, source, ..., text) rows."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append((row[0], leaf_of(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf in groups[s]]) for s in names}
    root, upper = climb([trees[s][0] for s in names])
    return {
        i: (leaf, trees[s][0], root, proof + above)
        for s, above in zip(names, upper)
        for (i, leaf), proof in zip(groups[s], trees[s][1])
    }


def test_manifest_equals_a_plain_tree(spark):
    draw = random.Random(4)
    sizes = {"a": 300, None: 17, "": 1, "\U0001f642": 16, "\uffee": 2, **{f"s{i}": 1 for i in range(20)}}
    ids = draw.sample([*range(-40_000, 90_000, 7), -(2**63), 2**63 - 1, 2**40, 2**55], sum(sizes.values()) - 2) + [2**62, -(2**62)]
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i, s, draw.choice([None, "", "Text é", "x" * 9])) for i, s in zip(ids, sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    manifest = Manifest.build(leaves(docs, COLUMNS))
    got = {r.id: (r.listed_leaf, r.subroot, r.root, r.proof) for r in manifest.verify(leaves(docs, COLUMNS)).where("verified").collect()}
    assert got == plain(rows)


def test_changed_copied_and_unknown_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (None, "a", "z"), (3, None, None)]
    make = lambda rows: leaves(spark.createDataFrame(rows, "doc_id long, source string, text string"), COLUMNS)
    manifest = Manifest.build(make(rows))
    seen = manifest.verify(make([*rows, (2, "a", "Y"), (9, "a", "y"), (1, "b", "x")])).collect()
    assert sorted((r.id or 0, r.group, r.verified) for r in seen) == [
        (0, "=a", False), (1, "=a", True), (1, "=a", True), (1, "=b", False), (2, "=a", False), (2, "=a", True), (3, "", True), (9, "=a", False)
    ]
    nothing = Manifest.build(make(rows).limit(0))
    assert nothing.root is None and nothing.verify(make(rows)).where("verified").isEmpty()


def test_lowered_texts_are_found(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    want = plain(rows)
    changed = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] and any("A" <= c <= "Z" for c in r[4])}
    got = manifest_check(spark, sf001).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == {i: (*w[:3], sha("".join(w[3]))) for i, w in want.items()}
    assert {r.doc_id for r in got if not r.verified} == changed
