"""Profiling and cleaning jobs over the labelled measurement table.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; see the operators for how each statistic is computed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import cleaning, profile
from tabforge.operators.preprocess import Preprocessor
from tabforge.operators.profile import categorical_summary as _categorical_summary
from tabforge.plans.tables import ID_COLS, NUMERIC_FEATURES, TARGET, TEXT_COLUMNS, new_observations, observations

log = logging.getLogger(__name__)


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the labelled table."""
    return profile.profile_shape(observations(spark, tables_dir))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the labelled table in order, with Spark type names."""
    return profile.profile_schema(observations(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-or-NaN count of every column."""
    return profile.missing_counts(observations(spark, tables_dir))


def missing_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share of every column, in percent, 2 decimals half to even."""
    return profile.missing_percent(observations(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of numeric columns."""
    return profile.numeric_summary(observations(spark, tables_dir))


def numeric_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As numeric_summary, with quartiles from a bounded-memory sketch."""
    return profile.numeric_summary(observations(spark, tables_dir), approximate=True)


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency of text columns."""
    return _categorical_summary(observations(spark, tables_dir), TEXT_COLUMNS)


def categorical_unique_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As categorical_summary, with a HyperLogLog distinct count."""
    return _categorical_summary(observations(spark, tables_dir), TEXT_COLUMNS, approximate=True)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column."""
    return profile.duplicate_count(observations(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile report, one row per column."""
    return profile.profile_table(observations(spark, tables_dir))


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the labelled table; logs how many were removed."""
    rows, removed = cleaning.deduplicate_with_count(observations(spark, tables_dir))
    log.info("deduplicate: %d rows removed", removed)
    return rows


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 1.5·IQR fences and outlier counts of the numeric features."""
    return profile.outlier_counts(observations(spark, tables_dir), NUMERIC_FEATURES)


def outlier_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences from approximate quartiles, exact counts for those fences."""
    return profile.outlier_counts(observations(spark, tables_dir), NUMERIC_FEATURES, approximate=True)


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows with at least one measurement present."""
    return cleaning.drop_empty_rows(new_observations(spark, tables_dir), ["row_id", "site", "observed_at", "loaded_at"])


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each column of the labelled table, from its schema."""
    return cleaning.column_roles(observations(spark, tables_dir), TARGET, ID_COLS)


def split_features_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id, the numeric feature values as an array, and the label."""
    out, _ = cleaning.split_features_target(observations(spark, tables_dir), TARGET, ID_COLS, keep=["row_id"])
    return out


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing rate of every column and whether it is dropped at threshold 0.5."""
    _, report, _ = cleaning.drop_sparse_columns(observations(spark, tables_dir), 0.5, TARGET)
    return report


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank feature_2, feature_4 and category_a at rate 0.05, seed 42."""
    return cleaning.inject_nulls(observations(spark, tables_dir), ["feature_2", "feature_4", "category_a"], 0.05, 42)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows followed by new rows, aligned by column name."""
    return cleaning.union_all(observations(spark, tables_dir), new_observations(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty labelled rows drawn without replacement, seed 42."""
    return cleaning.sample_rows(observations(spark, tables_dir), 50, 42)


def conflicting_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the labelled table that carry more than one target."""
    return cleaning.conflicting_targets(observations(spark, tables_dir), "row_id", TARGET, "loaded_at")


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations(spark, tables_dir).select("row_id", "loaded_at", *NUMERIC_FEATURES)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features with gaps filled by each column's exact median."""
    from tabforge.operators.imputation import impute_median as run

    return run(_feature_table(spark, tables_dir), NUMERIC_FEATURES)


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features with gaps filled by an approximate median."""
    from tabforge.operators.imputation import impute_median as run

    return run(_feature_table(spark, tables_dir), NUMERIC_FEATURES, approximate=True)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns with gaps filled by each column's most frequent value."""
    from tabforge.operators.imputation import impute_mode as run

    df = observations(spark, tables_dir).select("row_id", "loaded_at", *TEXT_COLUMNS)
    return run(df, TEXT_COLUMNS)


def winsorize_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features capped at their exact 1.5·IQR fences."""
    from tabforge.operators.imputation import winsorize_iqr as run

    return run(_feature_table(spark, tables_dir), NUMERIC_FEATURES)


def winsorize_iqr_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features capped at fences from approximate quartiles."""
    from tabforge.operators.imputation import winsorize_iqr as run

    return run(_feature_table(spark, tables_dir), NUMERIC_FEATURES, approximate=True)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features centred and divided by their population std."""
    from tabforge.operators.imputation import standard_scale as run

    return run(_feature_table(spark, tables_dir), NUMERIC_FEATURES)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns replaced by 0-based ranks of their sorted distinct values."""
    from tabforge.operators.imputation import label_encode as run

    df = observations(spark, tables_dir).select("row_id", "loaded_at", *TEXT_COLUMNS)
    return run(df, TEXT_COLUMNS)


def label_encode_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows' text encoded with vocabularies fitted on labelled rows; unseen is −1."""
    from tabforge.operators.imputation import label_encode_fit_apply

    train = observations(spark, tables_dir)
    new = new_observations(spark, tables_dir).select("row_id", *TEXT_COLUMNS)
    return label_encode_fit_apply(train, new, TEXT_COLUMNS)


def preprocessor() -> Preprocessor:
    return Preprocessor(target=TARGET, id_cols=ID_COLS, drop_threshold=0.5)
