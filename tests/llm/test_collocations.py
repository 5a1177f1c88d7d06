"""Phrases against plain counting; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tabforge.llm.collocations import Collocations, QuotientFilter


def plain(rows, least, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], start=1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    draw = random.Random(8)
    words = ["New", "york", "city", "a", "b", "c", "é", "Été", "x1", "\x1c", "🙂"]
    texts = [(draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(draw.randrange(60)))) for _ in range(400)]
    texts += [("en", "New York City " * 300), ("en", None), (None, ""), ("fr", "one text"), ("de", " ;;, ")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, id int").repartition(3)
    for top in (2000, 7):
        got = Collocations(least=5, top=top).find(docs)
        assert sorted(map(tuple, got.collect())) == plain(texts, 5, top)
    assert Collocations().find(docs.limit(0)).count() == 0


def test_filters_keep_every_phrase():
    draw = np.random.default_rng(2)
    for bits, parts in ((1, 1), (5, 3), (21, 11), (32, 12)):
        words = [draw.integers(0, 1 << bits, 3000, dtype=np.uint64) for _ in range(3)]
        words = [np.append(w, w[:1000]) for w in words]
        filters = QuotientFilter(bits, parts)
        rows = filters.rows(*filters.counted(*filters.split(*words))).to_pylist()
        read = [np.concatenate(c) for c in zip(*[filters.read(*row.values()) for row in rows])]
        got = Counter(dict(zip(zip(*[w.tolist() for w in filters.words(*read[:2])]), read[2].tolist())))
        assert got == Counter(zip(*[w.tolist() for w in words]))
