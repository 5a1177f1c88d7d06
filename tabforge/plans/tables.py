"""Names and roles of the measurement tables the jobs read.

``observations`` holds labelled measurement rows, ``new_observations`` rows
to score, ``predictions`` scores of earlier model runs, ``csv_lines`` CSV
files as they land (one row per line) and ``preprocess_state`` a stored
fitted cleaning state. All are Parquet tables in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TARGET = "target"
ID_COLS = ["row_id", "observed_at", "loaded_at"]
NUMERIC_FEATURES = ["feature_1", "feature_2", "feature_3", "feature_4", "feature_5", "sparse_reading"]
TEXT_COLUMNS = ["site", "note", "category_a", "category_b"]
CSV_ID_COLS = ["row_id", "file_name", "line_no"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "observations")


def new_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "new_observations")


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "predictions")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "csv_lines")


def preprocess_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "preprocess_state")
