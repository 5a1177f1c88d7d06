"""One deep fit must score as separate fits of every depth would; rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from tabforge.operators.metrics import prediction_metrics
from tabforge.operators.training import Trainer, decision_tree, linear_regression, random_forest
from tabforge.operators.tuning import CV_METRICS, tune


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    table = [(i, draw.random(), float(draw.randrange(4)), draw.gauss(0, 1)) for i in range(600)]
    table = [(i, a, b, c, 5 * (a > 0.4) * b + a * a + 0.1 * c) for i, a, b, c in table]
    return spark.createDataFrame(table, "id long, a double, b double, c double, y double").repartition(3)


def test_a_cut_off_tree_scores_like_a_shallow_one(rows):
    grid = [linear_regression(), decision_tree(2), decision_tree(7), random_forest(5, 2), random_forest(5, 4)]
    trainer = lambda models=None: Trainer("y", ["id"], k=2, models=models)
    tuned = tune(rows, grid, trainer())
    got = tuned.summary.orderBy("candidate").collect()
    assert [(r.candidate, r.model_name, r.max_depth) for r in got] == [(i + 1, s.name, s.params.get("maxDepth")) for i, s in enumerate(grid)]
    shallow = [0, 1, 3]
    alone = {r.model_name: r for r in trainer([grid[i] for i in shallow]).fit(rows, full_fits=False).summary.collect()}
    for i in shallow:
        assert [got[i][m] for m in CV_METRICS] == pytest.approx([alone[grid[i].name][m] for m in CV_METRICS], abs=1.1e-4)
    best = max(got, key=lambda r: (r.cv_r2_mean, -r.candidate))
    assert [r.candidate for r in got if r.is_best] == [best.candidate]
    scored = tuned.best.predict(rows).select(F.lit(0).alias("g"), F.col("y").alias("actual"), F.col("prediction").alias("predicted"))
    assert prediction_metrics(scored, ["g"]).first().r2 > best.cv_r2_mean - 0.05


def test_equal_candidates_share_the_best_place_by_order(rows):
    tuned = tune(rows, [decision_tree(3), decision_tree(3)], Trainer("y", ["id"], k=2))
    assert [r.is_best for r in tuned.summary.orderBy("candidate").collect()] == [True, False]
