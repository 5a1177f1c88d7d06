"""Models of single groups against least squares on the rows themselves."""

import numpy as np
import pytest

from tabforge.operators.group_models import group_models


def held_out_rmse(x, y, fold, train_x, train_y, train_fold):
    """Least squares with an intercept on the other folds; dependent columns change no prediction here."""
    errors = []
    for f in range(3):
        a = np.column_stack([np.ones((train_fold != f).sum()), train_x[train_fold != f]])
        beta = np.linalg.lstsq(a, train_y[train_fold != f], rcond=None)[0]
        errors.append(y[fold == f] - np.column_stack([np.ones((fold == f).sum()), x[fold == f]]) @ beta)
    return np.sqrt(np.mean(np.concatenate(errors) ** 2))


def test_errors_equal_those_of_fits_on_rows(spark):
    rng = np.random.default_rng(5)
    site = np.repeat([0, 1, 2, 3], [300, 60, 50, 9])
    fold = np.arange(len(site)) % 3
    a, b = rng.normal(size=(2, len(site)))
    constant_at_1 = np.where(site == 1, 0.1, rng.normal(size=len(site)))
    y = 200 + a * np.where(site == 1, 9.0, 2.0) + b + rng.normal(size=len(site))
    x = np.column_stack([a, b, constant_at_1])
    rows = [(int(s), int(f), *map(float, r)) for s, f, *r in zip(site, fold, *x.T, y)]
    df = spark.createDataFrame(rows, "site long, fold int, a double, b double, c double, target double")
    found, shared = group_models(df, "site", ["a", "b", "c"], "target", "fold", 3)
    got = {r.site: r for r in found.collect()}
    with_site = np.column_stack([site, x])
    for s in range(4):
        own = site == s
        assert got[s].n_rows == own.sum()
        assert got[s].shared_rmse == pytest.approx(held_out_rmse(with_site[own], y[own], fold[own], with_site, y, fold), rel=1e-8)
        if s < 3:
            assert got[s].own_rmse == pytest.approx(held_out_rmse(x[own], y[own], fold[own], x[own], y[own], fold[own]), rel=1e-8)
    assert got[1].chosen == "own" and got[1].model[3] == 0 and got[1].model[1] == pytest.approx(9, abs=0.6)
    assert (got[3].own_rmse, got[3].model, got[3].chosen) == (None, None, "shared")
    everything = np.linalg.lstsq(np.column_stack([np.ones(len(site)), with_site]), y, rcond=None)[0]
    assert shared == pytest.approx(everything.tolist(), rel=1e-7)
