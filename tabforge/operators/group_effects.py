"""Group effects by least squares with a 0/1 column for every group.

With one column for each group, the slopes of the other features depend only on
how they vary within groups. So one aggregate by group gives all that the fit
needs, however many groups there are: its slopes follow from the summed
co-moments, and each group's coefficient from its own means.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.session import settled

# A feature whose spread, after groups and earlier features are accounted for, is
# below this share of its whole spread is a linear combination of them.
DEPENDENT = 1e-9


def slopes(within: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Least-squares slopes from co-moments whose last row and column are the target's.

    Features that depend on earlier ones get the slope 0, as if left out.
    """
    kept: list[int] = []
    for j in range(len(within) - 1):
        left = within[j, j]
        if kept:
            left -= within[j, kept] @ np.linalg.solve(within[np.ix_(kept, kept)], within[kept, j])
        if left > DEPENDENT * spread[j]:
            kept.append(j)
    out = np.zeros(len(within) - 1)
    if kept:
        out[kept] = np.linalg.solve(within[np.ix_(kept, kept)], within[kept, -1])
    return out


def group_effects(df: DataFrame, group: str, features: list[str], target: str) -> DataFrame:
    """(group, n_rows, raw_difference, effect) of every group.

    ``raw_difference`` is the group's mean target minus that of all rows;
    ``effect`` is its coefficient minus the mean coefficient over all rows, so
    effects weighted by rows add up to 0. No value may be missing.
    """
    size = len(features) + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = df.select(q(group).alias("group"), *[q(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, target])])
    groups = settled(
        rows.groupBy("group").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs],
        ),
        "group-moments",
    )
    sums = groups.agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col("n") * F.col(f"m{i}")).alias(f"m{i}") for i in range(size)],
        *[F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    n = sums["n"] or 1
    means = [(sums[f"m{i}"] or 0.0) / n for i in range(size)]
    between = groups.agg(*[F.sum(F.col("n") * (F.col(f"m{i}") - means[i]) ** 2).alias(f"b{i}") for i in range(size)]).first()
    within = np.zeros((size, size))
    for i, j in pairs:
        within[i, j] = within[j, i] = sums[f"c{i}_{j}"] or 0.0
    beta = slopes(within, within.diagonal() + np.array([b or 0.0 for b in between]))
    raw = F.col(f"m{size - 1}") - means[-1]
    effect = raw
    for i, b in enumerate(beta.tolist()):
        effect = effect - F.lit(b) * (F.col(f"m{i}") - means[i])
    return groups.select(F.col("group").alias(group), F.col("n").alias("n_rows"), raw.alias("raw_difference"), effect.alias("effect"))
