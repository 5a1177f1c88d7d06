"""Training, evaluation and scoring jobs.

The labelled table is cleaned by the fitted preprocessor, then the three
model families are cross-validated on hashed folds (k = 5, seed 42) and fitted
on all rows. Report jobs over the ``predictions`` table (metrics, summaries,
best model, leaderboard, residuals) are grouped aggregates over that table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import metrics
from tabforge.operators.cleaning import drop_empty_rows
from tabforge.operators.exact_tree import fit_exact_tree
from tabforge.operators.features import engineer_features
from tabforge.operators.folds import exact_folds, hashed_folds
from tabforge.operators.group_effects import group_effects
from tabforge.operators.group_models import group_models
from tabforge.operators.linear_candidates import md5_fold
from tabforge.operators.preprocess import Preprocessor
from tabforge.operators.training import (
    FittedModel,
    Trainer,
    TrainResult,
    cv_metrics,
    decision_tree as tree_spec,
    feature_columns,
    fit_full,
    importance_table,
    test_predictions,
    linear_regression as linear_spec,
    random_forest as forest_spec,
)
from tabforge.operators.tuning import tune
from tabforge.plans.tables import ID_COLS, TARGET, new_observations, observations, predictions
from tabforge.session import output_path, settled, written_table

log = logging.getLogger(__name__)

PRED_KEYS = ["run_id", "model_name", "fold", "row_id"]


def clean_observations(spark: SparkSession, tables_dir: str) -> tuple[Preprocessor, DataFrame]:
    pre = Preprocessor(target=TARGET, id_cols=ID_COLS, drop_threshold=0.5)
    return pre, pre.fit_transform(observations(spark, tables_dir))


def train_observations(
    spark: SparkSession, tables_dir: str, row_features: str | None = None, full_fits: bool = True
) -> tuple[Preprocessor, Trainer, TrainResult]:
    """Clean and train on the labelled table.

    ``row_features`` is None (no row features), ``"with_target"`` (row
    statistics over every numeric column, target included) or
    ``"without_target"`` (target left out, so unlabelled rows can be scored).
    """
    df = observations(spark, tables_dir)
    if row_features == "with_target":
        df = engineer_features(df, ID_COLS)
    elif row_features == "without_target":
        df = engineer_features(df, ID_COLS, exclude=[TARGET])
    pre = Preprocessor(target=TARGET, id_cols=ID_COLS, drop_threshold=0.5)
    cleaned = pre.fit_transform(df)
    trainer = Trainer(target=TARGET, id_cols=ID_COLS, fold_keys=["row_id"], k=5, seed=42)
    result = trainer.fit(cleaned, full_fits)
    return pre, trainer, result


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled rows with a hashed fold (k = 5, seed 42)."""
    rows = observations(spark, tables_dir).dropDuplicates()
    return hashed_folds(rows, ["row_id"], 5, 42).select("row_id", "loaded_at", "fold")


def kfold_assign_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled rows dealt into 5 folds of exact sizes, seed 42."""
    rows = observations(spark, tables_dir).dropDuplicates()
    return exact_folds(rows, 5, 42).select("row_id", "loaded_at", "fold")


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients on the cleaned labelled table: intercept, then one per feature."""
    _, cleaned = clean_observations(spark, tables_dir)
    model, _ = fit_full(cleaned, linear_spec(), TARGET, ID_COLS)
    rows = [("intercept", model.intercept)] + list(zip(model.features, model.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def site_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each site reads above or below the others, readings and categories accounted for."""
    pre, cleaned = clean_observations(spark, tables_dir)
    features = [c for c in feature_columns(cleaned, TARGET, ID_COLS) if c != "site"]
    names = pre.state.vocabulary_table().where("column_name = 'site'").select("value", "code")
    effects = group_effects(cleaned, "site", features, TARGET).withColumnRenamed("site", "code")
    return effects.join(names, "code").select(F.col("value").alias("site"), "n_rows", "raw_difference", "effect")


def site_models_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A model for each site where it predicts held-out rows better than the shared one.

    Stores the shared model and each chosen site model (intercept, then one slope a feature), fitted on all their rows.
    """
    pre, cleaned = clean_observations(spark, tables_dir)
    features = [c for c in feature_columns(cleaned, TARGET, ID_COLS) if c != "site"]
    folded = cleaned.withColumn("fold", md5_fold("row_id", 5, 42))
    found, shared = group_models(folded, "site", features, TARGET, "fold", 5)
    names = pre.state.vocabulary_table().where("column_name = 'site'").select(F.col("value").alias("name"), F.col("code").alias("site"))
    named = found.join(names, "site").drop("site").withColumnRenamed("name", "site")
    root = output_dir or output_path(spark, "site_models_job")
    FittedModel("LinearRegression", "linear", ["site", *features], shared[0], shared[1:]).save(f"{root}/shared")
    named.where("chosen = 'own'").select("site", "model").write.mode("overwrite").parquet(f"{root}/own")
    return named.select("site", "n_rows", "shared_rmse", "own_rmse", "chosen")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row predictions of a depth-8 regression tree."""
    _, cleaned = clean_observations(spark, tables_dir)
    model, data = fit_full(cleaned, tree_spec(), TARGET, ID_COLS)
    return model.predict(data).select("row_id", "loaded_at", F.col("prediction").cast("double"))


def decision_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nodes of a depth-8 regression tree with exact thresholds, as rules to read or apply elsewhere."""
    _, cleaned = clean_observations(spark, tables_dir)
    return fit_exact_tree(cleaned, feature_columns(cleaned, TARGET, ID_COLS), TARGET).rules(spark)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row predictions of a 100-tree forest of depth 10."""
    _, cleaned = clean_observations(spark, tables_dir)
    model, data = fit_full(cleaned, forest_spec(), TARGET, ID_COLS)
    return model.predict(data).select("row_id", "loaded_at", F.col("prediction").cast("double"))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out R², MAE and RMSE per model and fold."""
    _, _, result = train_observations(spark, tables_dir, full_fits=False)
    return cv_metrics(result)


def tune_models_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cross-validated metrics of trees and forests of several depths; the best candidate is stored, fitted on all rows."""
    _, cleaned = clean_observations(spark, tables_dir)
    grid = [linear_spec(), *[tree_spec(max_depth=d) for d in (4, 8, 12)], *[forest_spec(max_depth=d) for d in (5, 10)]]
    result = tune(cleaned, grid, Trainer(target=TARGET, id_cols=ID_COLS, fold_keys=["row_id"], k=5, seed=42))
    result.best.save(f"{output_dir or output_path(spark, 'tune_models_job')}/model")
    return result.summary


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated and training metrics per model, 4 decimals."""
    _, _, result = train_observations(spark, tables_dir)
    return result.summary.drop("run_id")


def fold_predictions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every cleaned row's held-out and full-fit predictions; appended as a new run."""
    _, _, result = train_observations(spark, tables_dir)
    rows = result.fold_predictions.select("model_name", "fold", "row_id", "loaded_at", "actual", "predicted")
    path = output_dir or output_path(spark, "fold_predictions")
    earlier = written_table(spark, path)
    last = earlier.agg(F.max("run_id")).first()[0] if earlier is not None else None
    run = rows.select(
        F.lit((last or 0) + 1).cast("bigint").alias("run_id"), "model_name", "fold", "row_id", "actual", "predicted",
        F.current_timestamp().alias("scored_at"),
    )
    run.write.mode("append").parquet(path)
    return rows


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows cleaned with the fitted state and scored by the best model."""
    pre, trainer, result = train_observations(spark, tables_dir)
    cleaned_new = pre.transform(new_observations(spark, tables_dir))
    scored = trainer.predict(cleaned_new)
    return scored.select("row_id", F.lit(result.best_name).alias("model_name"), F.col("prediction").cast("double"))


def holdout_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and choose on the labelled table, then test every model on newly labelled rows.

    The best model is the one with the highest cross-validated R²; test rows take no part in the choice.
    """
    pre, _, result = train_observations(spark, tables_dir)
    return metrics.holdout_report(result.summary, test_predictions(result, pre.transform(new_observations(spark, tables_dir)), TARGET))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best model's features ranked by importance, as the whole job trains it."""
    _, _, result = train_observations(spark, tables_dir, row_features="with_target")
    return importance_table(result)


def score_new_rows_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit cleaning and models (row features without target), then score new rows.

    Writes the scores (overwriting) and keeps the fitted state and best model
    below the output folder for later runs.
    """
    pre, trainer, result = train_observations(spark, tables_dir, row_features="without_target")
    new = drop_empty_rows(new_observations(spark, tables_dir), ["row_id", "site", "observed_at", "loaded_at"])
    new = engineer_features(new, ID_COLS, exclude=[TARGET])
    scored = trainer.predict(pre.transform(new)).select(
        "row_id", F.lit(result.best_name).alias("model_name"), F.col("prediction").cast("double")
    )
    root = output_dir or output_path(spark, "score_new_rows_job")
    pre.state.to_table(spark).write.mode("overwrite").parquet(f"{root}/state")
    result.best.save(f"{root}/model")
    scored.write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(spark, tables_dir)


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² per run, model and fold of the stored predictions."""
    m = metrics.prediction_metrics(_predictions(spark, tables_dir), ["run_id", "model_name", "fold"])
    return m.select("run_id", "model_name", "fold", "n", "r2")


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per run, model and fold."""
    m = metrics.prediction_metrics(_predictions(spark, tables_dir), ["run_id", "model_name", "fold"])
    return m.select("run_id", "model_name", "fold", "n", "mae")


def metric_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error per run, model and fold."""
    m = metrics.prediction_metrics(_predictions(spark, tables_dir), ["run_id", "model_name", "fold"])
    return m.select("run_id", "model_name", "fold", "n", "rmse")


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², MAE and RMSE together per run, model and fold, in one pass."""
    return metrics.prediction_metrics(_predictions(spark, tables_dir), ["run_id", "model_name", "fold"])


def evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven reported metrics per evaluation run and model."""
    return metrics.evaluation_summary(_predictions(spark, tables_dir))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation run, the model with the highest rounded mean CV R²."""
    return metrics.choose_best(metrics.evaluation_summary(_predictions(spark, tables_dir)), ["run_id"])


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluation run and model: order, CV metrics and the best flag."""
    return metrics.leaderboard(metrics.evaluation_summary(_predictions(spark, tables_dir)), ["run_id"])


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored predictions with actual minus predicted."""
    return metrics.residuals(_predictions(spark, tables_dir), PRED_KEYS)


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-fit pairs with the perfect-fit line's bounds per run and model."""
    full = _predictions(spark, tables_dir).where(F.col("fold").isNull())
    return metrics.actual_vs_predicted(full, ["run_id", "model_name"], ["row_id"])


def results_json_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per evaluation run, the results document; written as one JSON document per run."""
    docs = settled(metrics.results_documents(metrics.evaluation_summary(_predictions(spark, tables_dir))), "results")
    path = output_dir or output_path(spark, "results_json")
    docs.write.mode("overwrite").partitionBy("run_id").option("ignoreNullFields", "false").json(path)
    return docs


def error_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error and bias of every run and model, for each site and category of the scored rows."""
    held_out = _predictions(spark, tables_dir).where(F.col("fold").isNotNull())
    columns = ["site", "category_a", "category_b"]
    return metrics.segment_metrics(held_out, observations(spark, tables_dir), "row_id", "loaded_at", columns, ["run_id", "model_name"])
