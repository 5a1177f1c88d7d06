"""Moments by fold; rows are made up for the test."""

import numpy as np
import pytest

from tabforge.operators.training import fold_moments


def test_moments_of_many_columns_and_of_missing_values(spark):
    size = 120
    values = np.random.default_rng(3).normal(1e6, 2.0, (90, size))
    rows = [(i % 2, *map(float, v)) for i, v in enumerate(values)]
    rows[0] = (0, None, *rows[0][2:])
    cols = [f"x{i}" for i in range(size)]
    found = fold_moments(spark.createDataFrame(rows, "f int, " + ", ".join(f"{c} double" for c in cols)), cols, "f")
    assert sorted(found) == [0, 1]
    for f, (n, mean, moments) in found.items():
        own = values[f::2]
        full = slice(1, None) if f == 0 else slice(None)
        assert n == 45
        assert mean[full] == pytest.approx(own.mean(axis=0)[full], rel=1e-12)
        assert np.allclose(moments[full, full], np.cov(own.T, ddof=0)[full, full] * n, atol=1e-6)
    known = values[2::2]
    assert found[0][1][0] == pytest.approx(known[:, 0].mean(), rel=1e-12)
    assert found[0][2][0, :3] == pytest.approx(np.cov(known[:, :3].T, ddof=0)[0] * 45, abs=1e-6)
