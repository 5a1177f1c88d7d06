"""Cross-validation of one-feature least-squares lines, target = a + b·x.

Each candidate uses only rows where both its feature and the target are
present. One grouped aggregate gives, per (candidate, fold), the count,
means and co-moments; the fit for "all folds but f" merges those small rows
on the driver. Held-out rows are scored with a join to the (candidate,
fold) coefficient table, whose size is candidates × folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import as_double_or_null, q
from tabforge.operators.metrics import prediction_metrics


def md5_fold(key: str, k: int, seed: int):
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned integer, modulo k."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), q(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")


def linear_candidates(
    rows: DataFrame, features: list[str], target: str, key: str, k: int = 5, seed: int = 42
) -> DataFrame:
    """Per candidate feature: rounded fold means of R², MAE and RMSE, R² spread and the best flag."""
    spark = rows.sparkSession
    y = as_double_or_null(target, rows.schema[target].dataType)
    long = rows.select(
        md5_fold(key, k, seed).alias("fold"),
        y.alias("y"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("candidate"), as_double_or_null(f, rows.schema[f].dataType).alias("x"))
                    for f in features
                ]
            )
        ),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("candidate", "fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
    ).collect()
    parts: dict[str, dict[int, tuple]] = {}
    for r in moments:
        parts.setdefault(r["candidate"], {})[r["fold"]] = (r["n"], r["mx"], r["my"], r["vx"] * r["n"], r["cxy"] * r["n"])
    coefs = []
    for cand, by_fold in parts.items():
        for f in range(k):
            rest = [p for g, p in by_fold.items() if g != f]
            n = sum(p[0] for p in rest)
            if n == 0:
                continue
            mx = sum(p[0] * p[1] for p in rest) / n
            my = sum(p[0] * p[2] for p in rest) / n
            sxx = sum(p[3] + p[0] * (p[1] - mx) ** 2 for p in rest)
            sxy = sum(p[4] + p[0] * (p[1] - mx) * (p[2] - my) for p in rest)
            b = sxy / sxx if sxx else 0.0
            coefs.append((cand, f, my - b * mx, b))
    table = spark.createDataFrame(coefs, "candidate string, fold int, a double, b double")
    scored = long.join(F.broadcast(table), ["candidate", "fold"]).select(
        "candidate", "fold", F.col("y").alias("actual"), (F.col("a") + F.col("b") * F.col("x")).alias("predicted")
    )
    per_fold = prediction_metrics(scored, ["candidate", "fold"])
    summary = per_fold.groupBy("candidate").agg(
        F.bround(F.avg("r2"), 4).alias("cv_r2_mean"),
        F.bround(F.stddev_pop("r2"), 4).alias("cv_r2_std"),
        F.bround(F.avg("mae"), 4).alias("cv_mae_mean"),
        F.bround(F.avg("rmse"), 4).alias("cv_rmse_mean"),
    )
    order = {f: i for i, f in enumerate(features)}
    ranked = summary.collect()
    best = min(
        (r for r in ranked if r["cv_r2_mean"] is not None),
        key=lambda r: (-r["cv_r2_mean"], order[r["candidate"]]),
        default=None,
    )
    best_name = best["candidate"] if best else None
    return summary.withColumn("is_best", F.col("candidate") == F.lit(best_name))

