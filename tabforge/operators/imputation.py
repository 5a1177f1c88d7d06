"""Single fitted cleaning steps, each fitted on all rows (repeats counted) and
applied as one projection.

These are the building blocks of ``Preprocessor`` offered on their own:
median and mode imputation, 1.5·IQR capping, standard scaling and label
encoding. Fitting is a fixed number of aggregates whatever the width;
applying adds no shuffle except the vocabulary join for large vocabularies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import as_double_or_null, q
from tabforge.operators.preprocess import PreprocessState, _encode
from tabforge.operators.profile import long_values, most_frequent, outlier_fences
from tabforge.functions.ranking import dense_codes
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else q(c) for c in df.columns])


def fit_medians(df: DataFrame, cols: list[str], approximate: bool = False) -> dict[str, float]:
    quant = approx_quantiles(df, cols, [0.5]) if approximate else exact_quantiles(df, cols, [0.5])
    out = {}
    for c in cols:
        m = quant[c][0]
        if m is None:
            raise ValueError(f"numeric feature {c!r} has no value to fill with")
        out[c] = m
    return out


def impute_median(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """Fill null or NaN with each column's median (exact, or rank-approximate)."""
    medians = fit_medians(df, cols, approximate)
    return _replace(
        df, {c: F.coalesce(as_double_or_null(c, df.schema[c].dataType), F.lit(medians[c])) for c in cols}
    )


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str]:
    counts = long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    tops = {r["column_name"]: r["top"] for r in most_frequent(counts).collect()}
    for c in cols:
        if tops.get(c) is None:
            raise ValueError(f"categorical feature {c!r} has no value to fill with")
    return tops


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's most frequent value, ties to the smallest."""
    modes = fit_modes(df, cols)
    return _replace(df, {c: F.coalesce(q(c), F.lit(modes[c])) for c in cols})


def winsorize_iqr(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """Cap values at the column's 1.5·IQR fences; missing values stay null."""
    fences = outlier_fences(df, cols, approximate)
    exprs = {}
    for c in cols:
        v = as_double_or_null(c, df.schema[c].dataType)
        _, _, lo, hi = fences[c]
        if lo is None:
            exprs[c] = v
        else:
            exprs[c] = F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)
    return _replace(df, exprs)


def fit_scaling(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    vals = [as_double_or_null(c, df.schema[c].dataType) for c in cols]
    row = df.agg(
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)],
        *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(vals)],
    ).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        s = row[f"s{i}"]
        out[c] = (row[f"m{i}"] or 0.0, 1.0 if s is None or s == 0 else s)
    return out


def standard_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x − mean) / population std, 1 for a constant column; missing stays null."""
    fit = fit_scaling(df, cols)
    return _replace(
        df,
        {c: (as_double_or_null(c, df.schema[c].dataType) - F.lit(fit[c][0])) / F.lit(fit[c][1]) for c in cols},
    )


def fit_vocabulary(df: DataFrame, cols: list[str]) -> PreprocessState:
    """Sorted distinct non-null values per column, as a distributed code table."""
    counts = long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    sizes = {r["column_name"]: int(r["n"]) for r in counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    st = PreprocessState(target="", columns=list(cols), roles={c: "categorical" for c in cols})
    st.vocab_sizes = {c: sizes.get(c, 0) for c in cols}
    st.vocabulary = dense_codes(counts, "column_name", "value").select(
        "column_name", "value", F.col("code").cast("bigint").alias("code")
    ).persist()
    st.load_inline_vocab()
    return st


def label_encode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each value's 0-based rank among the column's sorted distinct values; null stays null."""
    st = fit_vocabulary(df, cols)
    return _encode(df, st, unseen=None).select(*df.columns)


def label_encode_fit_apply(train: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """Encode ``new`` with vocabularies of ``train``; unseen values become −1."""
    st = fit_vocabulary(train, cols)
    return _encode(new, st, unseen=-1).select(*new.columns)
