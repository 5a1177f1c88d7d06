"""Cross-validated training and scoring of regression models.

Three model families are built in, in their tie-breaking order:

* ``LinearRegression``: ordinary least squares with an intercept. All fits of
  a cross-validation come from one aggregate pass that returns, per fold, the
  row count, the means and the co-moment matrix of the features and label.
  The fit for "all folds but k" merges those small matrices on the driver and
  solves the normal equations there; the data is read once for all six fits.
* ``DecisionTree`` and ``RandomForest``: trees over binned features; the
  trees of all folds and of the fit on all rows grow together in a few
  passes over the rows (``operators.forest``).

Folds hash a seed and the row key, so membership does not depend on
partitioning. Before tree training the rows are hash-partitioned on the key
into a number of partitions set by their count and sorted within them, so
partition-seeded bootstraps give the same forest for any input layout.
Every fit's predictions are collected into one table laid out like the
``predictions`` table; metrics, summaries and the best model all derive
from it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import is_numeric_type, q
from tabforge.operators.folds import hashed_folds
from tabforge.operators.forest import BinnedRows, Forest
from tabforge.operators.metrics import (
    MODEL_ORDER,
    choose_best,
    prediction_metrics,
    summarize_folds,
)
from tabforge.session import settled

log = logging.getLogger(__name__)

# Rows per training partition. The count follows the data size (not the input
# layout), which keeps training deterministic.
ROWS_PER_TRAINING_PARTITION = 100_000


@dataclass
class ModelSpec:
    """A model family and its fixed parameters."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)


def linear_regression() -> ModelSpec:
    return ModelSpec("LinearRegression", "linear")


def decision_tree(max_depth: int = 8, min_rows_to_split: int = 10, seed: int = 42, max_bins: int = 32) -> ModelSpec:
    """Squared-error tree. Each child's rows are bounded rather than the
    parent's, so a child minimum of ceil(min_rows_to_split / 2) guarantees no
    node below ``min_rows_to_split`` rows is split."""
    return ModelSpec(
        "DecisionTree",
        "tree",
        {
            "maxDepth": max_depth,
            "minInstancesPerNode": -(-min_rows_to_split // 2),
            "seed": seed,
            "maxBins": max_bins,
        },
    )


def random_forest(
    n_trees: int = 100, max_depth: int = 10, min_rows_to_split: int = 5, seed: int = 42, max_bins: int = 32
) -> ModelSpec:
    """Bootstrapped trees, every feature tried at each split."""
    return ModelSpec(
        "RandomForest",
        "forest",
        {
            "numTrees": n_trees,
            "maxDepth": max_depth,
            "minInstancesPerNode": -(-min_rows_to_split // 2),
            "seed": seed,
            "maxBins": max_bins,
            "bootstrap": True,
        },
    )


def default_models() -> list[ModelSpec]:
    return [linear_regression(), decision_tree(), random_forest()]


@dataclass
class FittedModel:
    name: str
    kind: str
    features: list[str]
    intercept: float | None = None
    coefficients: list[float] | None = None
    forest: Forest | None = None

    def prediction(self) -> Column:
        """The model as one column expression."""
        if self.forest is not None:
            return self.forest.score(_active_spark(), self.features)
        expr = F.lit(self.intercept)
        for c, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * q(c).cast("double")
        return expr

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add ``output``."""
        return df.withColumn(output, self.prediction())

    def importances(self) -> list[float]:
        if self.forest is not None:
            return [float(x) for x in self.forest.importances(len(self.features))]
        return [abs(float(b)) for b in self.coefficients]

    def save(self, path: str) -> None:
        """Store the model below ``path`` (overwriting)."""
        spark = _active_spark()
        meta = spark.createDataFrame(
            [(self.name, self.kind, self.features, self.intercept, self.coefficients)],
            "name string, kind string, features array<string>, intercept double, coefficients array<double>",
        )
        meta.write.mode("overwrite").parquet(f"{path}/meta")
        if self.forest is not None:
            self.forest.to_table(spark).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        spark = _active_spark()
        r = spark.read.parquet(f"{path}/meta").collect()[0]
        forest = None if r["kind"] == "linear" else Forest.from_table(spark.read.parquet(f"{path}/trees"))
        return cls(r["name"], r["kind"], list(r["features"]), r["intercept"], r["coefficients"], forest)


def _active_spark():
    from pyspark.sql import SparkSession

    return SparkSession.active()


def feature_columns(df: DataFrame, target: str, id_cols: list[str] | tuple) -> list[str]:
    """Every column other than ids and the target, in table order; all must be numeric."""
    skip = set(id_cols) | {target}
    feats = [f for f in df.schema.fields if f.name not in skip]
    bad = [f.name for f in feats if not is_numeric_type(f.dataType) and f.dataType.simpleString() != "boolean"]
    if bad:
        raise ValueError(f"non-numeric feature columns: {', '.join(bad)}")
    return [f.name for f in feats]


def fold_moments(df: DataFrame, cols: list[str], group: str) -> dict:
    """Per group value: (n, mean vector, co-moment matrix) of ``cols``; a missing value leaves its row out of its own moments only.

    Tasks multiply matrices of rows, and only products summed by group are shuffled.
    """
    size = len(cols)
    # Values are counted from near their means, so that no digits are lost in large sums.
    near = df.limit(1_000).agg(*[F.avg(c) for c in cols]).first()
    start = np.array([m if m is not None and np.isfinite(m) else 0.0 for m in near])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            groups, *values = batch.columns
            known = np.column_stack([v.is_valid().to_numpy(zero_copy_only=False) for v in values]).astype(float)
            rows = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]) - start
            rows = np.hstack([known, np.where(known > 0, rows, 0.0)])
            groups = groups.to_numpy(zero_copy_only=False)
            for g in np.unique(groups).tolist():
                own = rows[groups == g]
                n, sums = found.get(g, (0, 0.0))
                found[g] = n + len(own), sums + own.T @ own
        for g, (n, sums) in found.items():
            cells = np.append(sums.ravel(), n)
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(cells), pa.int64()), pa.array(range(len(cells)), pa.int64()), pa.array(cells)], names=["group", "cell", "value"])

    rows = df.select(F.col(group).cast("long"), *[F.col(c).cast("double") for c in cols])
    summed = rows.mapInArrow(products, "group long, cell long, value double").groupBy("group", "cell").agg(F.sum("value").alias("value"))
    cells: dict[int, np.ndarray] = {}
    for r in summed.collect():
        cells.setdefault(r.group, np.zeros(4 * size**2 + 1))[r.cell] = r.value
    out = {}
    for g, found in cells.items():
        n, sums = int(found[-1]), found[:-1].reshape(2 * size, 2 * size)
        both, first, pairs = sums[:size, :size], sums[size:, :size], sums[size:, size:]
        with np.errstate(invalid="ignore"):
            out[g] = (n, start + first.diagonal() / both.diagonal(), (pairs - first * first.T / both) * (n / both))
    return out


def merged_moments(parts: list[tuple]) -> tuple:
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    m = sum(p[2] for p in parts)
    for pn, pmean, _ in parts:
        d = pmean - mean
        m = m + pn * np.outer(d, d)
    return n, mean, m


def _solve(n: int, mean: np.ndarray, m: np.ndarray) -> tuple[float, np.ndarray]:
    """Least squares with intercept from the merged moments (last column = label)."""
    mxx, mxy = m[:-1, :-1], m[:-1, -1]
    beta = np.linalg.lstsq(mxx, mxy, rcond=None)[0]
    intercept = mean[-1] - float(beta @ mean[:-1])
    return float(intercept), beta


def fit_linear_folds(data: DataFrame, features: list[str], label: str, k: int) -> dict:
    """Least-squares fits for every 'all folds but f' and for all rows, from one pass.

    Returns {fold or None: (intercept, coefficients)}.
    """
    cols = [*features, label]
    vals = data.select(*[q(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)], F.col("_fold"))
    names = [f"x{i}" for i in range(len(cols))]
    parts = fold_moments(vals, names, "_fold")
    fits = {None: _solve(*merged_moments(list(parts.values())))}
    for f in range(k):
        rest = [p for g, p in parts.items() if g != f]
        fits[f] = _solve(*merged_moments(rest))
    return fits


def fit_folds(
    data: DataFrame, features: list[str], spec: ModelSpec, target: str, k: int, folds: list[int | None], binned: BinnedRows | None = None
) -> dict[int | None, FittedModel]:
    """For each of ``folds`` the fit on all other rows of ``data`` (None: on all rows), which lie in ``k`` folds.

    Trees take ``binned`` rows if given, so that several models share them.
    """
    if spec.kind == "linear":
        fits = fit_linear_folds(data, features, target, k)
        return {f: FittedModel(spec.name, "linear", features, fits[f][0], [float(b) for b in fits[f][1]]) for f in folds}
    if spec.kind not in ("tree", "forest"):
        raise ValueError(f"unknown model kind {spec.kind!r}")
    p = spec.params
    rows = binned or BinnedRows(data, features, target, p["maxBins"])
    forests = rows.grow(folds, p.get("numTrees", 1), p["maxDepth"], p["minInstancesPerNode"], p["seed"], p.get("bootstrap", False))
    if binned is None:
        rows.release()
    return {f: FittedModel(spec.name, spec.kind, features, forest=forest) for f, forest in forests.items()}


@dataclass
class TrainResult:
    """Full fits, every fit's predictions and the per-model summary."""

    models: dict[str, FittedModel]
    fold_predictions: DataFrame
    summary: DataFrame
    best_name: str | None
    features: list[str]

    @property
    def best(self) -> FittedModel:
        if self.best_name is None:
            raise RuntimeError("no model could be chosen")
        return self.models[self.best_name]


class Trainer:
    """Cross-validates model families on a cleaned table and keeps the full fits."""

    def __init__(
        self,
        target: str = "target",
        id_cols: list[str] | tuple = (),
        fold_keys: list[str] | None = None,
        k: int = 5,
        seed: int = 42,
        models: list[ModelSpec] | None = None,
        partitions: int | None = None,
    ):
        if k < 2:
            raise ValueError("cross-validation needs at least 2 folds")
        self.target = target
        self.id_cols = list(id_cols)
        self.fold_keys = fold_keys or self.id_cols[:1]
        self.k = k
        self.seed = seed
        self.models = models or default_models()
        self.partitions = partitions
        self.result: TrainResult | None = None

    def _partitions(self, df: DataFrame) -> int:
        if self.partitions:
            return self.partitions
        n = df.count()
        return max(2, -(-n // ROWS_PER_TRAINING_PARTITION))

    def prepare(self, cleaned: DataFrame) -> tuple[DataFrame, list[str]]:
        if self.target not in cleaned.columns:
            raise ValueError(f"target column {self.target!r} is not in the table")
        features = feature_columns(cleaned, self.target, self.id_cols)
        keys = [c for c in self.id_cols if c in cleaned.columns]
        data = hashed_folds(cleaned, self.fold_keys, self.k, self.seed, "_fold")
        data = data.select(
            *[q(c) for c in keys],
            *[q(c).cast("double").alias(c) for c in features],
            q(self.target).cast("double").alias(self.target),
            "_fold",
        )
        data = data.repartition(self._partitions(cleaned), *[q(c) for c in keys]).sortWithinPartitions(
            *[q(c) for c in keys]
        )
        return data.persist(), features

    def fit(self, cleaned: DataFrame, full_fits: bool = True) -> TrainResult:
        """Fit every model on each fold's complement and, with ``full_fits``, on all rows.

        Without them the result has fold predictions and metrics, but no models.
        """
        data, features = self.prepare(cleaned)
        keys = [c for c in self.id_cols if c in cleaned.columns]
        bad = data.where(F.col(self.target).isNull() | F.isnan(self.target)).limit(1).count()
        if bad:
            raise ValueError(f"target column {self.target!r} has missing values; training needs every target")
        models: dict[str, FittedModel] = {}
        pieces = []
        binned: dict[int, BinnedRows] = {}
        base_cols = [*[q(c) for c in keys], F.col(self.target).alias("actual")]
        folds = [*range(self.k), *([None] if full_fits else [])]
        for spec in self.models:
            bins = spec.params.get("maxBins")
            if bins and bins not in binned:
                binned[bins] = BinnedRows(data, features, self.target, bins)
            for f, model in fit_folds(data, features, spec, self.target, self.k, folds, binned.get(bins)).items():
                rows = data if f is None else data.where(F.col("_fold") == f)
                pieces.append(self._rows(rows, spec.name, f, base_cols, model.prediction()))
                if f is None:
                    models[spec.name] = model
            log.info("trained %s", spec.name)
        for rows in binned.values():
            rows.release()
        preds = pieces[0]
        for p in pieces[1:]:
            preds = preds.unionByName(p)
        preds = settled(preds, "fold_predictions")
        data.unpersist()
        per_fold = prediction_metrics(preds.withColumn("run_id", F.lit(0)), ["run_id", "model_name", "fold"])
        summary = settled(summarize_folds(per_fold, ["run_id", "model_name"]), "summary")
        best = choose_best(summary, ["run_id"]).collect()[0]["best_model_name"]
        self.result = TrainResult(models, preds, summary, best, features)
        return self.result

    @staticmethod
    def _rows(df: DataFrame, name: str, fold, base_cols, prediction: Column) -> DataFrame:
        fold_col = F.lit(None).cast("int") if fold is None else F.lit(fold + 1).cast("int")
        return df.select(
            F.lit(name).alias("model_name"), fold_col.alias("fold"), *base_cols, prediction.cast("double").alias("predicted")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score already-cleaned rows with the best full fit; the target may be absent."""
        if self.result is None:
            raise RuntimeError("the trainer must be fitted before predict")
        return self.result.best.predict(df)


def fit_full(
    cleaned: DataFrame, spec: ModelSpec, target: str, id_cols: list[str] | tuple, partitions: int | None = None
) -> tuple[FittedModel, DataFrame]:
    """One fit on all rows; returns the model and the rows it was trained on."""
    trainer = Trainer(target, id_cols, k=2, models=[spec], partitions=partitions)
    data, features = trainer.prepare(cleaned)
    return fit_rows(data, features, spec, target, trainer.k), data


def fit_rows(data: DataFrame, features: list[str], spec: ModelSpec, target: str, k: int) -> FittedModel:
    """One fit on all of a trainer's prepared rows, which lie in ``k`` folds."""
    return fit_folds(data, features, spec, target, k, [None])[None]


def order_summary(summary: DataFrame) -> DataFrame:
    """Summary rows in model order (built-ins first)."""
    from tabforge.operators.metrics import model_order

    return summary.orderBy(model_order(F.col("model_name")), "model_name")


def cv_metrics(result: TrainResult) -> DataFrame:
    """Per model and 0-based fold: n, r2, mae and rmse of the held-out rows."""
    held = result.fold_predictions.where(F.col("fold").isNotNull())
    m = prediction_metrics(held, ["model_name", "fold"])
    return m.select("model_name", (F.col("fold") - 1).cast("int").alias("fold"), "n", "r2", "mae", "rmse")


def test_predictions(result: TrainResult, cleaned: DataFrame, target: str) -> DataFrame:
    """(model_name, actual, predicted) of every trained model for cleaned rows that no fit has seen."""
    scored = [
        model.predict(cleaned).select(
            F.lit(name).alias("model_name"), q(target).cast("double").alias("actual"), F.col("prediction").alias("predicted")
        )
        for name, model in result.models.items()
    ]
    return reduce(DataFrame.unionByName, scored)


def importance_table(result: TrainResult | None) -> DataFrame:
    """The best model's features ranked by importance (rank 1 largest, ties to lower position); none before training."""
    spark = _active_spark()
    schema = "position int, feature_name string, importance double, rank int"
    if result is None or result.best_name is None:
        return spark.createDataFrame([], schema)
    imp = result.best.importances()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(i, f, imp[i], rank[i]) for i, f in enumerate(result.features)], schema
    )


__all__ = [
    "MODEL_ORDER",
    "ModelSpec",
    "FittedModel",
    "Trainer",
    "TrainResult",
    "default_models",
    "linear_regression",
    "decision_tree",
    "random_forest",
    "cv_metrics",
    "importance_table",
    "order_summary",
    "test_predictions",
]
