"""The exact tree against a brute-force search over every threshold; the rows are made up."""

import random

import numpy as np
import pytest

from tabforge.operators import exact_tree
from tabforge.operators.exact_tree import fit_exact_tree


def grow(x, y, max_depth, min_rows, node=1):
    """{node: (rows, mean, feature, threshold)} by trying every split."""
    depth = node.bit_length() - 1
    leaf = {node: (len(y), y.mean(), None, None)}
    if depth == max_depth or len(y) < min_rows or (y == y[0]).all():
        return leaf
    spread = ((y - y.mean()) ** 2).sum()
    found = []
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for low, high in zip(values, values[1:]):
            sides = [y[x[:, feature] <= low], y[x[:, feature] > low]]
            found.append((sum(((s - s.mean()) ** 2).sum() for s in sides), feature, low + (high - low) / 2))
    if not found:
        return leaf
    least = min(found)[0]
    _, feature, threshold = min((f for f in found if f[0] <= least + 1e-9 * spread), key=lambda f: f[1:])
    left = x[:, feature] <= threshold
    return (
        {node: (len(y), y.mean(), feature, threshold)}
        | grow(x[left], y[left], max_depth, min_rows, 2 * node)
        | grow(x[~left], y[~left], max_depth, min_rows, 2 * node + 1)
    )


@pytest.mark.parametrize("codes", [100_000, 7])
def test_tree_equals_brute_force(spark, monkeypatch, codes):
    monkeypatch.setattr(exact_tree, "CODES_PER_RANGE", codes)
    draw = random.Random(6)
    x = np.array([[draw.gauss(0, 3), draw.randrange(4), draw.choice([0.0, 1.5]), 7.0] for _ in range(300)])
    x[:, 2] = x[:, 1] > 1  # ties with the feature before it
    y = np.round(x[:, 0] * 2 + x[:, 1] ** 2 + np.array([draw.gauss(0, 1) for _ in x]), 1)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, `c.d` double, e double, y double")
    tree = fit_exact_tree(df.repartition(5), df.columns[:4], "y", max_depth=4)
    want = grow(x, y, 4, 10)
    got = {i: (n.n_rows, pytest.approx(n.mean_target), n.feature, n.threshold) for i, n in tree.nodes.items()}
    assert want == got
    if codes > 7:
        scored = df.select("y", tree.prediction().alias("p"), tree.prediction(1).alias("p1"), tree.prediction(0).alias("p0")).toPandas()
        assert (scored.groupby("p").y.mean() - scored.groupby("p").p.first()).abs().max() < 1e-9
        assert scored.p1.nunique() == 2 and scored.p0.iloc[0] == pytest.approx(y.mean())


def test_tables_that_cannot_be_split(spark):
    same = spark.createDataFrame([(1.0, float(i)) for i in range(20)], "x double, y double")
    assert [(r.node_id, r.n_rows, r.feature) for r in fit_exact_tree(same, ["x"], "y").rules(spark).collect()] == [(1, 20, None)]
    assert fit_exact_tree(same.limit(0), ["x"], "y").nodes == {}
    with pytest.raises(ValueError):
        fit_exact_tree(same.selectExpr("x", "nullif(y, 3D) AS y"), ["x"], "y")


def test_single_values_are_counted_only_where_the_best_split_may_lie(spark):
    draw = random.Random(8)
    rows = [(1, 40.0 * (i >= 2500) - 20 + draw.gauss(0, 1), [i, draw.randrange(5000)]) for i in range(5000)]
    mean = sum(r[1] for r in rows) / 5000
    cells = spark.createDataFrame([(1, 2e6, y - mean, f, code, code // 10) for _, y, codes in rows for f, code in enumerate(codes)], "node int, spread double, y double, feature int, code long, range long")
    kept = {(r.feature, r.range) for r in exact_tree._hopeful_ranges(cells).collect()}
    assert (0, 249) in kept and len(kept) < 20
