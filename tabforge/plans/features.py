"""Row-feature, batch-function and synthetic-target jobs on the labelled table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import q
from tabforge.functions.random import numbered_copies, standard_normal
from tabforge.functions.rowstats import with_row_stats
from tabforge.operators.features import (
    chunk_dedup_with_stats,
    engineer_features as engineer,
    engineer_features_batch,
    engineered_schema,
    map_batches as run_batches,
)
from tabforge.operators.linear_candidates import linear_candidates
from tabforge.plans.tables import ID_COLS, observations

ROW_COLUMNS = ["feature_1", "feature_2", "feature_3", "feature_4", "feature_5", "sparse_reading", "target"]


def row_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, the mean of its non-missing measurements (target included)."""
    df = with_row_stats(observations(spark, tables_dir), ROW_COLUMNS)
    return df.select("row_id", "loaded_at", "feature_mean")


def row_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, the sample standard deviation of its non-missing measurements."""
    df = with_row_stats(observations(spark, tables_dir), ROW_COLUMNS)
    return df.select("row_id", "loaded_at", "feature_std")


def row_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, the largest minus the smallest non-missing measurement."""
    df = with_row_stats(observations(spark, tables_dir), ROW_COLUMNS)
    return df.select("row_id", "loaded_at", "feature_range")


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with something in them, plus row mean, std and range."""
    return engineer(observations(spark, tables_dir), ID_COLS)


def map_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row-feature function applied batch by batch through Arrow."""
    df = observations(spark, tables_dir)
    fn = partial(engineer_features_batch, id_cols=ID_COLS)
    return run_batches(df, fn, engineered_schema(df.schema))


def map_batches_cross_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A chunk-level function (dedup within the chunk, chunk statistics) per Arrow batch.

    The chunks are the Arrow batches of the scan's own tasks, so the number
    of tasks grows with the table instead of being fixed.
    """
    df = observations(spark, tables_dir)
    schema = T.StructType(
        df.schema.fields
        + [T.StructField("chunk_rows", T.LongType()), T.StructField("chunk_target_mean", T.DoubleType())]
    )
    return run_batches(df, chunk_dedup_with_stats, schema)


# Weights of the synthetic target, its noise std and seed.
TARGET_WEIGHTS = {"feature_1": 2.5, "feature_2": 1.8, "feature_3": -0.5, "feature_4": 0.3}
NOISE_STD = 10.0
SEED = 42


def add_linear_target(
    df: DataFrame, weights: dict[str, float], noise_std: float, seed: int, name: str = "synthetic_target"
) -> DataFrame:
    """Σ weight·value plus seeded Gaussian noise; null when a weighted value is missing.

    The noise is a hash-seeded normal of the row's values and the number of
    its copy, so it does not depend on partitioning and copies draw apart.
    """
    total = None
    for c, w in weights.items():
        v = F.nanvl(q(c).cast("double"), F.lit(None).cast("double"))
        term = F.lit(float(w)) * v
        total = term if total is None else total + term
    noise = F.lit(float(noise_std)) * standard_normal(seed, "noise", [*[q(c) for c in df.columns], F.col("_copy")])
    return numbered_copies(df, "_copy").withColumn(name, total + noise).drop("_copy")


def linear_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with a seeded synthetic linear target."""
    rows = observations(spark, tables_dir).select("row_id", "loaded_at", *TARGET_WEIGHTS)
    df = add_linear_target(rows, TARGET_WEIGHTS, NOISE_STD, SEED)
    return df.select("row_id", "loaded_at", "synthetic_target")


def linear_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-feature least-squares candidates cross-validated on MD5-hashed folds."""
    rows = observations(spark, tables_dir).dropDuplicates()
    return linear_candidates(rows, [f"feature_{i}" for i in range(1, 6)], "target", "row_id", k=5, seed=42)
