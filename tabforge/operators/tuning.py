"""Cross-validated choice among model settings, with one fit for all depths of a tree.

A split depends only on the rows of its node, so a tree grown to depth 12 holds
every shallower tree with the same other settings: cut it off at depth 4 and
its nodes there predict what a tree of depth 4 would. The same is true of
a forest that tries every feature at each split. Candidates that differ in
depth alone therefore share one fit a fold, and one walk through the deepest
trees scores held-out rows at every depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.operators.forest import BinnedRows, Forest
from tabforge.operators.metrics import prediction_metrics, summarize_folds
from tabforge.operators.training import FittedModel, ModelSpec, Trainer, fit_folds

CV_METRICS = ["cv_r2_mean", "cv_r2_std", "cv_mae_mean", "cv_rmse_mean"]


def predict_at_depths(df: DataFrame, features: list[str], forest: Forest, depths: list[int], keep: list[str]) -> DataFrame:
    """(keep..., depth, predicted): every row once for each depth."""
    scored = df.select(*map(q, keep), forest.scores(df.sparkSession, features, depths).alias("_scores"))
    cells = [F.struct(F.lit(d).alias("depth"), F.col("_scores")[i].alias("predicted")) for i, d in enumerate(depths)]
    return scored.select(*map(q, keep), F.inline(F.array(*cells)))


@dataclass
class TuneResult:
    """One row a candidate (numbered from 1), and the best one fitted on all rows."""

    summary: DataFrame
    best: FittedModel
    features: list[str]


def tune(cleaned: DataFrame, candidates: list[ModelSpec], trainer: Trainer) -> TuneResult:
    """Cross-validate every candidate on the trainer's folds and fit the best on all rows.

    The summary has candidate, model_name, max_depth (null for linear models),
    the cross-validated metrics rounded to 4 decimals, and is_best, which marks
    the highest rounded mean R², ties going to the earlier candidate.
    """
    data, features = trainer.prepare(cleaned)
    target, pieces = trainer.target, []
    groups: dict[str, list[int]] = {}
    binned: dict[int, BinnedRows] = {}  # shared by all candidates with as many bins
    for i, spec in enumerate(candidates):
        groups.setdefault(repr((spec.kind, sorted((spec.params | {"maxDepth": None}).items()))), []).append(i)
    for members in groups.values():
        spec = max((candidates[i] for i in members), key=lambda s: s.params.get("maxDepth", 0))
        depths = sorted({candidates[i].params.get("maxDepth") for i in members}) if spec.kind != "linear" else []
        numbers = [F.struct(F.lit(i + 1).alias("candidate"), F.lit(candidates[i].params.get("maxDepth")).cast("int").alias("_at")) for i in members]
        bins = spec.params.get("maxBins")
        if bins and bins not in binned:
            binned[bins] = BinnedRows(data, features, target, bins)
        for fold, model in fit_folds(data, features, spec, target, trainer.k, list(range(trainer.k)), binned.get(bins)).items():
            rows = data.where(F.col("_fold") == fold)
            if depths:
                scored = predict_at_depths(rows, features, model.forest, depths, [target, "_fold"])
            else:
                scored = rows.select(q(target), "_fold", F.lit(None).cast("int").alias("depth"), model.prediction().alias("predicted"))
            scored = scored.select("*", F.inline(F.array(*numbers))).where(F.col("depth").eqNullSafe(F.col("_at")))
            pieces.append(scored.select("candidate", "_fold", q(target).alias("actual"), "predicted"))
    scored = pieces[0]
    for piece in pieces[1:]:
        scored = scored.unionByName(piece)
    per_fold = prediction_metrics(scored.withColumnRenamed("_fold", "fold"), ["candidate", "fold"])
    found = {r["candidate"]: r for r in summarize_folds(per_fold, ["candidate"]).collect()}
    r2 = [found[i + 1]["cv_r2_mean"] if i + 1 in found else None for i in range(len(candidates))]
    best = max(range(len(candidates)), key=lambda i: (r2[i] is not None, r2[i] or 0.0, -i))
    rows = [
        (i + 1, spec.name, spec.params.get("maxDepth"), *[found[i + 1][m] if i + 1 in found else None for m in CV_METRICS], i == best)
        for i, spec in enumerate(candidates)
    ]
    schema = "candidate int, model_name string, max_depth int, " + ", ".join(f"{m} double" for m in CV_METRICS) + ", is_best boolean"
    chosen = candidates[best]
    model = fit_folds(data, features, chosen, target, trainer.k, [None], binned.get(chosen.params.get("maxBins")))[None]
    for held in binned.values():
        held.release()
    data.unpersist()
    return TuneResult(cleaned.sparkSession.createDataFrame(rows, schema), model, features)
