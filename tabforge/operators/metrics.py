"""Regression metrics and model reports from prediction tables.

A prediction table has ``actual`` and ``predicted`` per row plus grouping
keys (run, model, fold). Every metric is a grouped aggregate with map-side
partial aggregation: a fit holding a third of all rows still reduces to one
partial row per task. R² uses ``var_pop``, whose merge is numerically
stable, instead of raw sums of squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import settled

# Built-in models in their tie-breaking order.
MODEL_ORDER = ["LinearRegression", "DecisionTree", "RandomForest"]
METRIC_NAMES = ["cv_r2_mean", "cv_r2_std", "cv_mae_mean", "cv_rmse_mean", "train_r2", "train_mae", "train_rmse"]


def valid_predictions(df: DataFrame) -> DataFrame:
    """Rows whose actual and predicted are both present (neither null nor NaN)."""
    a, p = F.col("actual"), F.col("predicted")
    return df.where(a.isNotNull() & ~F.isnan(a) & p.isNotNull() & ~F.isnan(p))


def r2_expr(n: Column, sse: Column, var_pop: Column) -> Column:
    """1 − SSE/SST; 1 or 0 for a constant target by whether SSE is 0; null below 2 rows."""
    sst = var_pop * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def prediction_metrics(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., n, r2, mae, rmse) over valid rows; groups without one are left out."""
    err = F.col("actual") - F.col("predicted")
    agg = valid_predictions(df).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop("actual").alias("_var"),
    )
    return agg.select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        r2_expr(F.col("n"), F.col("_sse"), F.col("_var")).alias("r2"),
        (F.col("_sae") / F.col("n")).alias("mae"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
    )


def segment_metrics(scored: DataFrame, attributes: DataFrame, key: str, version: str, columns: list[str], group_cols: list[str]) -> DataFrame:
    """(group..., column_name, value, n, mean_residual, r2, mae, rmse) for every value of each column.

    A scored row takes the attributes of the latest ``version`` of its key, so
    it counts once for each column. Keys without attributes have the value null.
    """
    latest = attributes.groupBy(key).agg(F.max_by(F.struct(*columns), version).alias("_latest"))
    found = valid_predictions(scored).join(latest, key, "left")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_latest.{c}").alias("value")) for c in columns]
    rows = found.select(*group_cols, "actual", "predicted", F.inline(F.array(*cells)))
    err = F.col("actual") - F.col("predicted")
    groups = [*group_cols, "column_name", "value"]
    sums = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_residual"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop("actual").alias("_var"),
    )
    r2 = r2_expr(F.col("n"), F.col("_mse") * F.col("n"), F.col("_var"))
    return sums.select(*groups, "n", "mean_residual", r2.alias("r2"), "mae", F.sqrt("_mse").alias("rmse"))


def summarize_folds(fold_metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """The seven reported metrics per group from per-fold and full-fit metric rows.

    Fold rows have a fold; the full-fit row has none. Fold means are
    unweighted, RMSE is rooted per fold, the R² spread is the population std,
    and every value is rounded half to even to 4 decimals.
    """
    has_fold = F.col("fold").isNotNull()
    agg = fold_metrics.groupBy(*group_cols).agg(
        F.avg(F.when(has_fold, F.col("r2"))).alias("cv_r2_mean"),
        F.stddev_pop(F.when(has_fold, F.col("r2"))).alias("cv_r2_std"),
        F.avg(F.when(has_fold, F.col("mae"))).alias("cv_mae_mean"),
        F.avg(F.when(has_fold, F.col("rmse"))).alias("cv_rmse_mean"),
        F.max(F.when(~has_fold, F.col("r2"))).alias("train_r2"),
        F.max(F.when(~has_fold, F.col("mae"))).alias("train_mae"),
        F.max(F.when(~has_fold, F.col("rmse"))).alias("train_rmse"),
    )
    return agg.select(*group_cols, *[F.bround(F.col(m), 4).alias(m) for m in METRIC_NAMES])


def evaluation_summary(predictions: DataFrame) -> DataFrame:
    """Per evaluation run (a run with fold rows) and model: the seven metrics."""
    per_fold = prediction_metrics(predictions, ["run_id", "model_name", "fold"])
    runs = predictions.where(F.col("fold").isNotNull()).select("run_id").distinct()
    return summarize_folds(per_fold.join(runs, "run_id", "left_semi"), ["run_id", "model_name"])


def model_order(name: Column) -> Column:
    """1, 2, 3 for the built-in models, 4 for any other (then ordered by name)."""
    expr = F.lit(len(MODEL_ORDER) + 1)
    for i, m in reversed(list(enumerate(MODEL_ORDER, start=1))):
        expr = F.when(name == m, F.lit(i)).otherwise(expr)
    return expr


def choose_best(summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: the model with the greatest rounded cv_r2_mean.

    Ties go to the earlier built-in model, then the smaller name. Models with
    a null cv_r2_mean are chosen only when all are null, and then the name is null.
    """
    key = F.struct(
        F.col("cv_r2_mean").isNull().alias("k0"),
        (-F.col("cv_r2_mean")).alias("k1"),
        model_order(F.col("model_name")).alias("k2"),
        F.col("model_name").alias("k3"),
        F.col("cv_r2_mean").alias("r2"),
    )
    best = summary.groupBy(*group_cols).agg(F.min(key).alias("_b"))
    return best.select(
        *group_cols,
        F.when(~F.col("_b.k0"), F.col("_b.k3")).alias("best_model_name"),
        F.col("_b.r2").alias("cv_r2_mean"),
    )


def leaderboard(summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and model: order, cross-validated metrics and the best flag."""
    best = choose_best(summary, group_cols).select(*group_cols, "best_model_name")
    base = model_order(F.col("model_name"))
    w = Window.partitionBy(*group_cols, base).orderBy("model_name") if group_cols else Window.partitionBy(base).orderBy("model_name")
    order = F.when(base <= len(MODEL_ORDER), base).otherwise(base - 1 + F.row_number().over(w))
    return summary.join(best, group_cols, "left").select(
        *group_cols,
        "model_name",
        order.cast("int").alias("model_order"),
        F.col("cv_r2_mean").alias("cv_r2"),
        F.col("cv_mae_mean").alias("cv_mae"),
        F.col("cv_rmse_mean").alias("cv_rmse"),
        F.coalesce(F.col("model_name") == F.col("best_model_name"), F.lit(False)).alias("is_best"),
    )


def holdout_report(summary: DataFrame, tested: DataFrame) -> DataFrame:
    """Per model of one run: cross-validated and training R² beside the metrics of its test rows, 4 decimals."""
    test = prediction_metrics(tested, ["model_name"])
    best = choose_best(summary, ["run_id"]).select("run_id", "best_model_name")
    return summary.join(best, "run_id").join(test, "model_name", "left").select(
        "model_name",
        "cv_r2_mean",
        "train_r2",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_test"),
        *[F.bround(m, 4).alias(f"test_{m}") for m in ("r2", "mae", "rmse")],
        F.coalesce(F.col("model_name") == F.col("best_model_name"), F.lit(False)).alias("is_best"),
    )


def results_documents(summary: DataFrame) -> DataFrame:
    """Per run: best model name and a map of model name to its seven metrics."""
    best = choose_best(summary, ["run_id"]).select("run_id", F.col("best_model_name").alias("best_model"))
    docs = summary.groupBy("run_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("model_name"), F.struct(*[F.col(m) for m in METRIC_NAMES])))
        ).alias("results")
    )
    return best.join(docs, "run_id").select("run_id", "best_model", "results")


def residuals(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Valid predictions with their residual, actual minus predicted."""
    return valid_predictions(df).select(
        *key_cols, "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual")
    )


def actual_vs_predicted(df: DataFrame, group_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Valid full-fit pairs with the bounds of the perfect-fit line per group.

    The bounds are a grouped aggregate joined back (one row per group),
    rather than a window that would put a whole fit in one task. They are
    written first: Spark then knows their size, and can split a hot group when
    it does not broadcast them.
    """
    rows = valid_predictions(df)
    bounds = rows.groupBy(*group_cols).agg(
        F.least(F.min("actual"), F.min("predicted")).alias("line_min"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("line_max"),
    )
    return rows.join(settled(bounds, "bounds"), group_cols).select(
        *group_cols, *key_cols, "actual", "predicted", "line_min", "line_max"
    )
