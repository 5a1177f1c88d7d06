"""CSV round trips, batch functions, training laws and streaming restarts."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabforge.operators.training import Trainer, decision_tree, linear_regression, random_forest
from tabforge.streaming import jobs as streaming

# Made-up CSV lines for the parser: quoting, missing tokens, a blank line and a short record.
SAMPLE_LINES = [
    ("f1", 1, "i,x,flag,day,s"),
    ("f1", 2, '1,1.5,True,2024-01-01,"a ""q"", b"'),
    ("f1", 3, ""),
    ("f1", 4, "2,NA,False,2024-01-02,None"),
    ("f1", 5, "3,,True,2024-01-03,1d"),
    ("f2", 1, "s,i,x"),
    ("f2", 2, " keep blanks ,7"),
]


def _synthetic(spark, n=600):
    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3.0 + 2.0 * x1 - 1.0 * x2 + rng.normal(scale=0.1, size=n)
    pdf = pd.DataFrame({"row_id": np.arange(n), "x1": x1, "x2": x2, "target": y})
    return spark.createDataFrame(pdf), pdf


def test_linear_fits_equal_least_squares(spark):
    df, pdf = _synthetic(spark)
    trainer = Trainer(target="target", id_cols=["row_id"], models=[linear_regression()])
    result = trainer.fit(df)
    model = result.models["LinearRegression"]
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    beta = np.linalg.lstsq(X, pdf.target, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients], beta, rtol=1e-9)
    folds = result.fold_predictions.where(F.col("fold").isNotNull()).groupBy("fold").count().collect()
    assert sum(r["count"] for r in folds) == len(pdf) and len(folds) == 5


def test_tree_laws(spark):
    df, pdf = _synthetic(spark, 400)
    trainer = Trainer(
        target="target",
        id_cols=["row_id"],
        models=[decision_tree(), random_forest(n_trees=5, max_depth=4)],
    )
    result = trainer.fit(df)
    full = result.fold_predictions.where(F.col("fold").isNull())
    tree = full.where(F.col("model_name") == "DecisionTree").toPandas()
    assert tree.predicted.nunique() <= 256
    assert tree.predicted.between(pdf.target.min(), pdf.target.max()).all()
    imp = result.models["DecisionTree"].importances()
    assert abs(sum(imp) - 1.0) < 1e-9 and imp[0] > imp[1]
    r2 = {r.model_name: r.train_r2 for r in result.summary.collect()}
    assert r2["DecisionTree"] > 0 and r2["RandomForest"] > 0


def test_streaming_restart_does_not_repeat(spark, sf001):
    first = streaming.stream_deduplicate(spark, sf001).count()
    again = streaming.stream_deduplicate(spark, sf001).count()
    batch = spark.read.parquet(f"{sf001}/observations.parquet").dropDuplicates().count()
    assert first == again == batch
    counts = {r.column_name: r for r in streaming.stream_missing_counts(spark, sf001).collect()}
    assert counts["row_id"].n_rows == spark.read.parquet(f"{sf001}/observations.parquet").count()
