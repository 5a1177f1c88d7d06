"""Profiles, group effects and holdout reports against values worked out another way."""

import math

import numpy as np
import pytest

from helpers import same_rows
from tabforge.operators.cleaning import column_roles
from tabforge.operators.group_effects import group_effects
from tabforge.operators.metrics import METRIC_NAMES, holdout_report, results_documents
from tabforge.operators.profile import profile_schema, profile_table
from tabforge.streaming.jobs import stream_profile_table

NAN = float("nan")
SCHEMA = "row_id long, reading double, note string"
ROWS = [(1, 2.0, None), (1, 2.0, None), (2, NAN, "a"), (2, NAN, "a"), (3, 4.0, "a"), (4, None, "a")]


def test_report_of_a_small_table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    std = math.sqrt(4 / 3)
    assert same_rows(profile_table(df).collect(), [
        (0, "row_id", "bigint", 0, 0.0, 6, 13 / 6, math.sqrt(41 / 30), 1.0, 1.25, 2.0, 2.75, 4.0, 6, 3, 2),
        (1, "reading", "double", 3, 50.0, 3, 8 / 3, std, 2.0, 2.0, 2.0, 3.0, 4.0, 6, 3, 2),
        (2, "note", "string", 2, 33.33, *[None] * 8, 6, 3, 2),
    ])
    assert [tuple(r) for r in profile_schema(df).collect()] == [(0, "row_id", "bigint"), (1, "reading", "double"), (2, "note", "string")]


def test_report_follows_arriving_rows(spark, tmp_path):
    """Rows arrive in three batches, with a restart before each; copies cross batches."""
    folder, held = tmp_path / "observations.parquet", []
    rng = np.random.default_rng(7)
    more = [(int(i), float(v), "ü" * int(i % 3)) for i, v in enumerate(rng.normal(size=3000))]
    spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(str(folder))
    for part in (ROWS, [ROWS[2], ROWS[4], (9, -0.0, None), (9, 0.0, None)], more + more[:50]):
        held += part
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        got = stream_profile_table(spark, str(tmp_path)).orderBy("position").collect()
        want = profile_table(spark.createDataFrame(held, SCHEMA)).orderBy("position").collect()
        quartiles = ["q25", "q50", "q75"]
        exact = [c for c in want[0].asDict() if c not in quartiles]
        assert same_rows([[r[c] for c in exact] for r in got], [[r[c] for c in exact] for r in want])
        for i, name in enumerate(["row_id", "reading"]):
            values = sorted(r[i] for r in held if r[i] is not None and r[i] == r[i])
            for c, p in zip(quartiles, (0.25, 0.5, 0.75)):
                low, high = np.searchsorted(values, got[i][c], "left"), np.searchsorted(values, got[i][c], "right") - 1
                place, error = p * (len(values) - 1), max(1, 0.001 * len(values))
                assert low <= high and low - error <= place <= high + error
    again = stream_profile_table(spark, str(tmp_path)).orderBy("position").collect()
    assert again == got


def test_effects_equal_a_fit_with_a_column_for_each_group(spark):
    rng = np.random.default_rng(3)
    site = np.concatenate([np.zeros(200), rng.integers(1, 12, 150), [12]]).astype(int)
    x = rng.normal(size=(len(site), 2)) + site[:, None] / 5
    columns = [x[:, 0], site * 2.0 + 1, x[:, 1], x[:, 0] - 3 * x[:, 1]]
    y = 1e3 + x @ [2.0, -1.0] + np.sin(site) + rng.normal(size=len(site))
    rows = [(f"s{s}", *map(float, r)) for s, *r in zip(site, *columns, y)]
    df = spark.createDataFrame(rows, "site string, a double, by_site double, b double, mixed double, target double")
    got = {r.site: r for r in group_effects(df, "site", ["a", "by_site", "b", "mixed"], "target").collect()}

    dummies = (site[:, None] == np.arange(13)).astype(float)
    fit = np.linalg.lstsq(np.hstack([dummies, x]), y, rcond=None)[0][:13]
    effect = fit - (dummies @ fit).mean()
    for s in range(13):
        r = got[f"s{s}"]
        assert r.n_rows == (site == s).sum()
        assert r.raw_difference == pytest.approx(y[site == s].mean() - y.mean(), abs=1e-8)
        assert r.effect == pytest.approx(effect[s], abs=1e-7)


def test_effects_of_no_rows(spark):
    assert group_effects(spark.createDataFrame([], "site string, a double, target double"), "site", ["a"], "target").isEmpty()


@pytest.fixture
def summary(spark):
    names = ["LinearRegression", "DecisionTree", "RandomForest"]
    rows = [(1, n, *[float(i)] * len(METRIC_NAMES)) for n, i in zip(names, (0.5, 0.7, 0.7))]
    return spark.createDataFrame(rows, ["run_id", "model_name", *METRIC_NAMES])


def test_holdout_rows_do_not_choose_the_model(spark, summary):
    tested = [("LinearRegression", a, a) for a in (1.0, 2.0, 4.0)] + [("DecisionTree", a, a + 1) for a in (1.0, 2.0, 4.0)]
    tested += [("DecisionTree", None, 3.0), ("LinearRegression", NAN, 3.0)]
    df = spark.createDataFrame(tested, "model_name string, actual double, predicted double")
    assert same_rows(holdout_report(summary, df).collect(), [
        ("LinearRegression", 0.5, 0.5, 3, 1.0, 0.0, 0.0, False),
        ("DecisionTree", 0.7, 0.7, 3, 0.3571, 1.0, 1.0, True),
        ("RandomForest", 0.7, 0.7, 0, None, None, None, False),
    ])


def test_results_document_names_the_best_model(summary):
    [doc] = results_documents(summary).collect()
    assert (doc.run_id, doc.best_model) == (1, "DecisionTree")
    assert {k: v.train_rmse for k, v in doc.results.items()} == {"LinearRegression": 0.5, "DecisionTree": 0.7, "RandomForest": 0.7}


def test_roles_follow_types_and_names(spark):
    df = spark.createDataFrame([], "row_id long, day date, reading double, note string, target double")
    roles = {r.column_name: r.role for r in column_roles(df, "target", ["row_id"]).collect()}
    assert roles == {"row_id": "id", "day": "other", "reading": "numeric", "note": "categorical", "target": "target"}
