"""Cleaning jobs: fit the preprocessing state, apply it, store it, reuse it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators.drift import drift_report
from tabforge.operators.preprocess import PreprocessModel, Preprocessor
from tabforge.plans.tables import ID_COLS, TARGET, new_observations, observations, preprocess_state
from tabforge.session import output_path


def fit_observations(spark: SparkSession, tables_dir: str) -> tuple[Preprocessor, DataFrame]:
    pre = Preprocessor(target=TARGET, id_cols=ID_COLS, drop_threshold=0.5)
    cleaned = pre.fit_transform(observations(spark, tables_dir))
    return pre, cleaned


def preprocess_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table cleaned into model-ready rows, one per distinct row."""
    _, cleaned = fit_observations(spark, tables_dir)
    return cleaned


def preprocess_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows cleaned with the state fitted on the labelled table."""
    pre, _ = fit_observations(spark, tables_dir)
    return pre.transform(new_observations(spark, tables_dir))


def preprocess_state_fit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit on the labelled table, write the state table (overwriting) and return it."""
    pre, _ = fit_observations(spark, tables_dir)
    path = output_dir or output_path(spark, "preprocess_state")
    pre.state.to_table(spark).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_new_rows_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how many new rows are missing, outside the capping fences or unseen.

    The state is fitted on the labelled table; the report covers every new
    row, so it shows what the model will meet before the rows are scored.
    """
    pre, _ = fit_observations(spark, tables_dir)
    return drift_report(pre.model, new_observations(spark, tables_dir))


def vocabulary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted category codes as (column_name, value, code) rows."""
    pre, _ = fit_observations(spark, tables_dir)
    return pre.state.vocabulary_table()


def apply_state_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean new rows with the stored state table; write them, overwriting."""
    model = PreprocessModel.from_table(preprocess_state(spark, tables_dir))
    cleaned = model.transform(new_observations(spark, tables_dir))
    path = output_dir or output_path(spark, "apply_state_job")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
