"""Whole jobs: CSV ingestion, cleaning, profiling, training and reporting.

Each job reads its input tables from a folder and writes its outputs below
an output folder (by default inside the session's shared checkpoint
folder), always overwriting, so a rerun after a stop leaves one copy.
"""

from __future__ import annotations

import json
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import present
from tabforge.operators import metrics, profile
from tabforge.operators.cleaning import latest_labelled
from tabforge.operators.features import engineer_features
from tabforge.operators.histograms import histogram_columns, histograms
from tabforge.operators.preprocess import Preprocessor
from tabforge.operators.training import Trainer, TrainResult
from tabforge.plans.tables import CSV_ID_COLS, ID_COLS, TARGET, csv_lines, new_observations, observations
from tabforge.session import output_path, settled
from tabforge.sources.csv import checked_lines, read_csv, scan_lines, type_report, write_csv

log = logging.getLogger(__name__)

MEASUREMENT_COLUMNS = [
    "feature_1",
    "feature_2",
    "feature_3",
    "feature_4",
    "feature_5",
    "category_a",
    "category_b",
    "target",
]


# The columns that landed CSV files may hold.
LANDED_SCHEMA = (
    T.StructType().add("row_id", T.LongType())
    .add("feature_1", T.DoubleType()).add("feature_2", T.DoubleType()).add("feature_3", T.DoubleType())
    .add("feature_4", T.DoubleType()).add("feature_5", T.DoubleType())
    .add("category_a", T.StringType()).add("category_b", T.StringType()).add("target", T.DoubleType())
    .add("flag", T.BooleanType()).add("day", T.StringType()).add("note", T.StringType())
)


def _landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    try:
        return csv_lines(spark, tables_dir)
    except AnalysisException as err:
        raise FileNotFoundError(f"{tables_dir}/csv_lines.parquet") from err


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed CSV files as one typed table, one row per record."""
    return scan_lines(_landed_lines(spark, tables_dir))


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column over all landed files: type, files, records and missing values."""
    return type_report(_landed_lines(spark, tables_dir))


def csv_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled table as CSV (overwriting) and return it read back."""
    df = observations(spark, tables_dir)
    path = output_dir or output_path(spark, "csv_sink")
    write_csv(df, path)
    written = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)) else f.dataType)
            for f in df.schema.fields
        ]
    )
    return read_csv(spark, path, written, multi_line=True).drop("file_name", "line_no")


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = csv_scan(spark, tables_dir)
    keep = ["file_name", "line_no", "row_id", *MEASUREMENT_COLUMNS]
    return scanned.select(*[c for c in keep if c in scanned.columns])


def clean_csv_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the landed measurement records with a fresh fit; write CSV and the state."""
    pre = Preprocessor(target=TARGET, id_cols=CSV_ID_COLS, drop_threshold=0.5)
    cleaned = pre.fit_transform(_measurements(spark, tables_dir))
    root = output_dir or output_path(spark, "clean_csv_job")
    write_csv(cleaned, f"{root}/cleaned")
    pre.state.to_table(spark).write.mode("overwrite").parquet(f"{root}/state")
    return cleaned


def profile_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing values and summary statistics of every landed CSV column."""
    scanned = csv_scan(spark, tables_dir).drop("file_name", "line_no")
    report = profile.profile_table(scanned)
    return report.select(
        "column_name",
        "data_type",
        "n_rows",
        "n_missing",
        "missing_percent",
        "n_values",
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
        "n_duplicates",
    )


def processed_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of the cleaned labelled table, as the whole job draws them."""
    pre = Preprocessor(target=TARGET, id_cols=ID_COLS, drop_threshold=0.5)
    cleaned = pre.fit_transform(observations(spark, tables_dir))
    return histograms(cleaned, histogram_columns(cleaned, ID_COLS))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histograms of the first six numeric columns of the labelled table."""
    df = observations(spark, tables_dir)
    return histograms(df, histogram_columns(df, ID_COLS))


def _report(result: TrainResult) -> DataFrame:
    best = metrics.choose_best(result.summary, ["run_id"]).select("run_id", "best_model_name")
    return result.summary.join(best, "run_id").select(
        "model_name",
        *metrics.METRIC_NAMES,
        (F.col("model_name") == F.coalesce(F.col("best_model_name"), F.lit(""))).alias("is_best"),
    )


def run_pipeline(
    df: DataFrame,
    output_dir: str,
    target: str = TARGET,
    id_cols: list[str] | None = None,
    drop_threshold: float = 0.5,
    models=None,
) -> tuple[DataFrame, TrainResult]:
    """Profile, featurise, clean, cross-validate, choose and report.

    Writes below ``output_dir`` (all overwriting): ``profile`` (the profile
    report), ``cleaned`` (CSV of the model-ready rows), ``histograms``,
    ``results.json`` (best model and every model's seven metrics) and
    ``diagnostics`` (the best model's predictions and residuals on the
    cleaned rows). Rows without a target are cleaned and predicted, but take no
    part in training. Returns one row per model with its metrics and best flag.
    """
    spark = df.sparkSession
    ids = list(id_cols or [])
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is not in the input")
    report = profile.profile_table(df)
    report.write.mode("overwrite").parquet(f"{output_dir}/profile")
    featured = engineer_features(df, ids)
    pre = Preprocessor(target=target, id_cols=ids, drop_threshold=drop_threshold)
    cleaned = pre.fit_transform(featured).persist()
    write_csv(cleaned, f"{output_dir}/cleaned")
    histograms(cleaned, histogram_columns(cleaned, ids)).write.mode("overwrite").parquet(f"{output_dir}/histograms")
    trainer = Trainer(target=target, id_cols=ids, fold_keys=ids[:1], k=5, seed=42, models=models)
    result = trainer.fit(cleaned.where(present(target, cleaned.schema[target].dataType)))
    doc = metrics.results_documents(result.summary).collect()[0]
    payload = {
        "best_model": doc["best_model"],
        "results": {name: m.asDict() for name, m in doc["results"].items()},
    }
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{output_dir}/results.json"
    )
    keys = [c for c in ids if c in cleaned.columns]
    diag = result.best.predict(cleaned).select(
        *keys,
        F.col(target).alias("actual"),
        F.col("prediction").alias("predicted"),
        (F.col(target) - F.col("prediction")).alias("residual"),
    )
    diag.write.mode("overwrite").parquet(f"{output_dir}/diagnostics")
    return _report(result), result


def end_to_end_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job on the labelled table; one row per model with its metrics."""
    out, _ = run_pipeline(
        observations(spark, tables_dir), output_dir or output_path(spark, "end_to_end_table"), TARGET, ID_COLS
    )
    return out


def end_to_end_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None, target: str = TARGET) -> DataFrame:
    """The whole job on the landed CSV files; one row per model with its metrics."""
    scanned = csv_scan(spark, tables_dir)
    if target not in scanned.columns:
        raise ValueError(f"target column {target!r} is in none of the landed files")
    out, _ = run_pipeline(scanned, output_dir or output_path(spark, "end_to_end_csv"), target, CSV_ID_COLS)
    return out


def csv_quarantine_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check landed CSV records against the declared columns.

    Writes below the output folder (overwriting): ``records``, the good ones
    as a typed table, and ``quarantine``, the bad ones with reason and text.
    """
    checked = settled(checked_lines(_landed_lines(spark, tables_dir), LANDED_SCHEMA, TARGET), "csv-checked")
    root = output_dir or output_path(spark, "csv_quarantine_job")
    checked.where("reason IS NULL").select("file_name", "line_no", "record.*").write.mode("overwrite").parquet(f"{root}/records")
    checked.where("reason IS NOT NULL").drop("record").write.mode("overwrite").parquet(f"{root}/quarantine")
    return checked.drop("record")


def refresh_training_table_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The next training table: the latest labelled measurement of every key, new rows included (overwriting)."""
    path = output_dir or output_path(spark, "refresh_training_table_job")
    rows = latest_labelled([observations(spark, tables_dir), new_observations(spark, tables_dir)], "row_id", "loaded_at", TARGET)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
