"""A least-squares model for each group, kept where it beats the model that all groups share.

Fits and their held-out errors both follow from the row count, means and
co-moments of each (group, fold), so no row is read again to be scored and no group
is ever gathered: it comes down to one row a fold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.operators.group_effects import slopes
from tabforge.operators.training import fold_moments, merged_moments
from tabforge.session import settled, ship_package


def fit(parts: list[tuple]) -> np.ndarray | None:
    """Intercept and slopes over all ``parts`` (n, means, co-moments), target last; None without rows.

    Constant features and combinations of earlier ones get the slope 0.
    """
    if not parts:
        return None
    n, mean, m = merged_moments(parts)
    beta = slopes(m, m.diagonal() + n * mean**2)
    return np.array([mean[-1] - beta @ mean[:-1], *beta])


def squared_error(part: tuple, model: np.ndarray | None) -> float:
    """The sum of a model's squared errors over the rows that ``part`` sums up."""
    if model is None:
        return float("nan")
    n, mean, m = part
    weights = np.append(-model[1:], 1.0)
    return n * (weights @ mean - model[0]) ** 2 + max(weights @ m @ weights, 0.0)


def group_models(df: DataFrame, group: str, features: list[str], target: str, fold: str, k: int, min_rows: int = 50) -> tuple[DataFrame, list[float]]:
    """Per group: errors of the shared and its own model, and which to use; and the shared model.

    Returns (group, n_rows, shared_rmse, own_rmse, chosen, model) and the shared
    intercept and slopes. Errors are those of rows in each of the ``k`` folds under
    fits on the other folds. ``group`` holds numeric codes and is the shared model's
    first feature. ``model`` is a group's own model, fitted on all its rows; it is
    null below ``min_rows`` rows. No value may be missing.
    """
    size = len(features) + 1
    cols = [f"x{i}" for i in range(size)]
    rows = df.select(
        q(group).cast("double").alias("group"), q(fold).alias("fold"), *[q(c).cast("double").alias(x) for c, x in zip([*features, target], cols)]
    )
    parts = fold_moments(rows, ["group", *cols], "fold")
    shared = [fit([p for g, p in parts.items() if g != f]) for f in range(k)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    upper = np.triu_indices(size)
    sums = rows.groupBy("group", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in cols]).alias("means"),
        F.array(*[F.covar_pop(cols[i], cols[j]) for i, j in pairs]).alias("moments"),
    )

    def judge(folds: pd.DataFrame) -> pd.DataFrame:
        code, own = folds.group.iloc[0], {}
        for f, n, means, moments in zip(folds.fold, folds.n, folds.means, folds.moments):
            m = np.zeros((size, size))
            m[upper] = moments
            own[f] = (n, np.array(means), (m + np.triu(m, 1).T) * n)
        n_rows = int(folds.n.sum())

        def rmse(model_for) -> float | None:
            error = sum(squared_error(part, model_for(f)) for f, part in own.items())
            return None if np.isnan(error) else float(np.sqrt(error / n_rows))

        def at_group(f: int) -> np.ndarray | None:
            """The shared model with the group's code worked into its intercept."""
            m = shared[f]
            return None if m is None else np.array([m[0] + m[1] * code, *m[2:]])

        enough = n_rows >= min_rows
        shared_rmse = rmse(at_group)
        own_rmse = rmse(lambda f: fit([p for g, p in own.items() if g != f])) if enough else None
        better = own_rmse is not None and shared_rmse is not None and own_rmse < shared_rmse
        model = fit(list(own.values())).tolist() if enough else None
        return pd.DataFrame([[code, n_rows, shared_rmse, own_rmse, "own" if better else "shared", model]])

    ship_package(df.sparkSession)
    judged = sums.groupBy("group").applyInPandas(
        lambda folds: judge(folds), "code double, n_rows long, shared_rmse double, own_rmse double, chosen string, model array<double>"
    )
    everything = fit(list(parts.values()))
    found = judged.withColumn("code", F.col("code").cast(df.schema[group].dataType)).withColumnRenamed("code", group)
    return settled(found, "group-models"), [] if everything is None else everything.tolist()
