"""Edge cases of the operators on small tables built here, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.functions.ranking import dense_codes, number_rows
from tabforge.operators import cleaning, profile
from tabforge.operators.folds import exact_folds, hashed_folds
from tabforge.operators.imputation import impute_median, impute_mode, label_encode_fit_apply, winsorize_iqr
from tabforge.operators.metrics import choose_best, prediction_metrics
from tabforge.operators.preprocess import PreprocessModel, Preprocessor
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles, kth_values
from tabforge.plans.features import add_linear_target


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_numeric_summary_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile.numeric_summary(df).collect()[0]
    assert (r.n_values, r.mean, r.q25, r.q50, r.q75) == (4, 2.5, 1.75, 2.5, 3.25)
    assert close(r.std, 1.290994)


def test_duplicates_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    assert profile.duplicate_count(df).collect()[0].n_duplicates == 1
    assert cleaning.deduplicate(df).count() == 2
    rows, removed = cleaning.deduplicate_with_count(df)
    assert removed == 1 and rows.count() == 2


def test_drop_sparse_columns_is_strict_and_spares_target(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 1.0), (2.0, None, None), (None, None, None), (None, None, None)], "half double, most double, target double"
    )
    _, report, dropped = cleaning.drop_sparse_columns(df, 0.5, "target")
    assert dropped == ["most"]


def test_median_of_integers_is_a_double(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    assert [r.x for r in impute_median(df, ["x"]).collect()][-1] == 2.5


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r.s for r in impute_mode(df, ["s"]).collect()][-1] == "a"


def test_capping_keeps_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (100.0,), (None,)], "x double")
    assert [r.x for r in winsorize_iqr(df, ["x"]).collect()] == [5.0, 5.0, 5.0, 5.0, 5.0, None]


def test_label_encoding_by_code_point_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("B",)], "s string")
    new = spark.createDataFrame([("a",), ("z",), (None,)], "s string")
    assert [r.s for r in label_encode_fit_apply(train, new, ["s"]).collect()] == [1, -1, None]


def test_preprocess_fit_and_transform(spark):
    rows = [(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 3.0, 30.0), (4, 4.0, 40.0), (5, 100.0, 50.0), (6, None, 60.0)]
    df = spark.createDataFrame(rows, "id bigint, x double, target double")
    pre = Preprocessor(target="target", id_cols=["id"])
    out = {r.id: r.x for r in pre.fit_transform(df).collect()}
    st = pre.state
    assert st.medians["x"] == 3.0
    assert close(st.means["x"], 3.166667) and close(st.scales["x"], 1.572330)
    assert close(out[5], 1.801996)
    new = spark.createDataFrame([(7, 100.0, None), (8, 100.0, None)], "id bigint, x double, target double")
    got = [r.x for r in pre.transform(new).collect()]
    assert len(got) == 2 and all(close(v, 61.585877) for v in got)


def test_preprocess_merges_rows_differing_only_in_sparse_column(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (1.0, 2.0, 5.0), (2.0, None, 6.0), (3.0, None, 7.0), (4.0, None, 8.0)],
                               "x double, sparse double, target double")
    out = Preprocessor(target="target").fit_transform(df)
    assert "sparse" not in out.columns and out.count() == 4


def test_preprocess_errors(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, target double")
    with pytest.raises(ValueError, match="x"):
        Preprocessor(target="target", drop_threshold=1.0).fit_transform(df)
    with pytest.raises(ValueError, match="target"):
        Preprocessor(target="missing_target").fit_transform(df)
    with pytest.raises(RuntimeError):
        Preprocessor(target="target").transform(df)


def test_state_table_round_trip(spark):
    df = spark.createDataFrame(
        [(1, "b", 1.0, 1.0), (2, "a", 2.0, 2.0), (3, "B", None, 3.0), (4, None, 4.0, 4.0)],
        "id bigint, s string, x double, target double",
    )
    pre = Preprocessor(target="target", id_cols=["id"])
    pre.fit_transform(df)
    table = pre.state.to_table(spark)
    vocab = {r.column_name: r.vocabulary for r in table.collect()}
    assert vocab["s"] == ["B", "a", "b"]
    new = spark.createDataFrame([(9, "a", None, None), (10, "zz", 3.0, None)], "id bigint, s string, x double, target double")
    a = sorted(pre.transform(new).collect())
    b = sorted(PreprocessModel.from_table(table).transform(new).collect())
    assert a == b


def test_exact_folds_have_exact_sizes(spark):
    df = spark.range(12).withColumnRenamed("id", "row_id")
    sizes = {r.fold: r["count"] for r in exact_folds(df, 5, 42).groupBy("fold").count().collect()}
    assert sorted(sizes.values(), reverse=True) == [3, 3, 2, 2, 2] and sizes[0] == 3 and sizes[1] == 3
    with pytest.raises(ValueError):
        exact_folds(df, 1, 42)
    with pytest.raises(ValueError):
        exact_folds(df, 13, 42)


def test_hashed_folds_ignore_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.fold for r in hashed_folds(df, ["row_id"], 5, 42).collect()}
    b = {r.row_id: r.fold for r in hashed_folds(df.repartition(7), ["row_id"], 5, 42).collect()}
    assert a == b
    sizes = np.bincount(list(a.values()))
    assert all(0.15 * 2000 <= s <= 0.25 * 2000 for s in sizes)


def test_metrics_and_guards(spark):
    rows = [("m", 1, 1.0, 2.0), ("m", 1, 2.0, 3.0), ("m", 1, 3.0, 4.0), ("m", 1, 4.0, 5.0),
            ("c", 1, 1.0, 1.0), ("c", 1, 1.0, 1.0), ("d", 1, 1.0, 1.0), ("d", 1, 1.0, 2.0),
            ("e", 1, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "model_name string, fold int, actual double, predicted double")
    got = {r.model_name: r for r in prediction_metrics(df, ["model_name", "fold"]).collect()}
    assert close(got["m"].r2, 0.2) and got["m"].mae == 1.0 and got["m"].rmse == 1.0
    assert got["c"].r2 == 1.0 and got["d"].r2 == 0.0 and "e" not in got


def test_best_model_ties_after_rounding(spark):
    summary = spark.createDataFrame(
        [(1, "LinearRegression", 0.9), (1, "RandomForest", 0.9), (2, "DecisionTree", None)],
        "run_id bigint, model_name string, cv_r2_mean double",
    )
    best = {r.run_id: r.best_model_name for r in choose_best(summary, ["run_id"]).collect()}
    assert best == {1: "LinearRegression", 2: None}


def test_split_features_requires_target(spark):
    df = spark.createDataFrame([(1, 1.0)], "row_id bigint, x double")
    with pytest.raises(ValueError, match="target"):
        cleaning.split_features_target(df, "target", ["row_id"])


def test_bracketed_quantiles_equal_exact(spark):
    rng = np.random.default_rng(7)
    vals = [float(v) for v in np.round(rng.normal(size=5000), 2)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    exact = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    forced = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], bracket_limit=10)["x"]
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    assert forced == pytest.approx(exact) and exact == pytest.approx(list(np.quantile(clean, [0.25, 0.5, 0.75])))
    kth = kth_values(df, ["x"], {"x": len(clean)}, [("x", 0), ("x", 4999)], bracket_limit=50)
    assert kth[("x", 0)] == clean.min() and kth[("x", 4999)] == clean.max()


def test_ranks_in_one_bracket_share_a_sketch(spark, monkeypatch):
    sketched = []
    run = F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda *args: sketched.append(args) or run(*args))
    values = np.random.default_rng(4).normal(size=(400, 2))
    df = spark.createDataFrame([tuple(map(float, v)) for v in values], "x double, y double")
    found = exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75], bracket_limit=399)
    assert len(sketched) == 2  # one a column, for six ranks each
    for i, c in enumerate("xy"):
        assert found[c] == pytest.approx(list(np.quantile(values[:, i], [0.25, 0.5, 0.75])))


def test_approximate_quantiles_of_short_columns_are_exact(spark):
    vals = [3.0, 1.0, 10.0, 7.0, None, float("nan"), 8.5]
    df = spark.createDataFrame([(v, None) for v in vals], "x double, empty double")
    want = list(np.quantile([v for v in vals if v is not None and v == v], [0.25, 0.5, 0.9]))
    got = approx_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.9])
    assert got["x"] == pytest.approx(want) and got["empty"] == [None] * 3
    assert exact_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.9])["x"] == pytest.approx(want)


def test_bracketed_ranks_across_a_hot_value(spark):
    # One value holds a third of the rows; ranks at both edges of its run and
    # next to it must still come out exactly.
    rng = np.random.default_rng(11)
    vals = np.concatenate([np.round(rng.normal(size=4000), 3), np.full(2000, 0.5)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(6)
    ordered = np.sort(vals)
    first = int(np.searchsorted(ordered, 0.5, "left"))
    last = int(np.searchsorted(ordered, 0.5, "right")) - 1
    ranks = sorted({0, first - 1, first, first + 1, last - 1, last, last + 1, len(vals) - 1})
    got = kth_values(df, ["x"], {"x": len(vals)}, [("x", k) for k in ranks], bracket_limit=20)
    assert {k: got[("x", k)] for k in ranks} == {k: float(ordered[k]) for k in ranks}
    forced = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], bracket_limit=10)["x"]
    assert forced == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_distributed_codes_match_sorted_order(spark):
    words = [f"w{i % 37:03d}" for i in range(500)] + ["Zeta", " lead", "ä"]
    df = spark.createDataFrame([("c", w) for w in words], "column_name string, value string").repartition(6)
    codes = {r.value: r.code for r in dense_codes(df, "column_name", "value").collect()}
    expected = {w: i for i, w in enumerate(sorted(set(words)))}
    assert codes == expected
    numbered = number_rows(spark.range(1000).repartition(4), [F.col("id")], None, "r").collect()
    assert all(r.r == r.id for r in numbered)


def test_conflicting_targets_and_reattach(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 2.0), (2, 3.0), (2, 5.0)], "row_id bigint, target double")
    rows = df.drop("target")
    restored, conflicts = cleaning.reattach_target(rows, df, ["row_id"], "target")
    assert sorted(restored.collect()) == [(1, 1.0), (1, 1.0)]
    assert sorted(conflicts.collect()) == [(2, 2.0), (2, 3.0), (2, 5.0)]


def test_copies_draw_apart_on_any_partitioning(spark):
    # Made-up rows: 100 pairs of copies, and one row with very many copies.
    pairs = spark.range(200).select((F.col("id") % 100).alias("k"), F.lit(1.0).alias("x"))
    drawn = cleaning.sample_rows(pairs, 50, 1)
    assert drawn.count() == 50 and drawn.distinct().count() < 50 and drawn.groupBy("k").count().where("count = 1").count() > 0
    assert sorted(drawn.collect()) == sorted(cleaning.sample_rows(pairs.repartition(7), 50, 1).collect())
    same = spark.range(250_001).select(F.lit(7).alias("k"), F.lit(1.0).alias("x"))
    blanked = cleaning.inject_nulls(same, ["x"], 0.05, 3).agg(F.count("*"), F.count("x")).first()
    assert blanked[0] == 250_001 and abs(blanked[1] / blanked[0] - 0.95) < 0.002
    noisy = add_linear_target(same, {"x": 2.0}, 10.0, 3).agg(F.count("*"), F.avg("synthetic_target"), F.std("synthetic_target")).first()
    assert noisy[0] == 250_001 and abs(noisy[1] - 2.0) < 0.1 and abs(noisy[2] - 10.0) < 0.1
    assert cleaning.sample_rows(pairs.limit(0), 5).count() == 0


def test_drift_report_counts_against_fitted_state(spark):
    from tabforge.operators.drift import drift_report

    train = spark.createDataFrame(
        [(i, float(x) if x is not None else None, s, float(i)) for i, (x, s) in enumerate(
            [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "c"), (6, "a"), (7, "b"), (8, "c"), (None, None)]
        )],
        "id long, x double, s string, target double",
    )
    pre = Preprocessor(target="target", id_cols=["id"], drop_threshold=0.5)
    pre.fit_transform(train)
    fresh = spark.createDataFrame(
        [(10, -2.0, "a"), (11, 11.0, "d"), (12, 10.5, None), (13, float("nan"), "e"), (14, None, "b"), (15, 5.0, "A")],
        "id long, x double, s string",
    )
    got = {r.column_name: r for r in drift_report(pre.model, fresh).collect()}

    filled = np.array([1, 2, 3, 4, 5, 6, 7, 8, np.median([1, 2, 3, 4, 5, 6, 7, 8])], dtype=float)
    q1, q3 = np.percentile(filled, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    xs = [-2.0, 11.0, 10.5, float("nan"), None, 5.0]
    present = [v for v in xs if v is not None and not math.isnan(v)]
    x = got["x"]
    assert (x.n_rows, x.n_missing) == (6, 2)
    assert close(x.lower_fence, lo) and close(x.upper_fence, hi)
    assert (x.n_below, x.n_above) == (sum(v < lo for v in present), sum(v > hi for v in present))
    assert close(x.outside_share, 2 / 6) and x.n_unseen is None
    s = got["s"]
    assert (s.n_missing, s.n_unseen, s.n_below) == (1, 3, None)
    assert close(s.unseen_share, 0.5)

    stored = PreprocessModel.from_table(pre.state.to_table(spark))
    again = {r.column_name: r for r in drift_report(stored, fresh).collect()}
    assert again["x"].lower_fence is None and again["x"].n_below is None and again["x"].n_missing == 2
    assert again["s"].n_unseen == 3
