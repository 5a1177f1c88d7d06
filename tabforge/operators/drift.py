"""How far new rows stray from what the cleaning state was fitted on.

Before new rows are scored, each feature is checked against the fitted
state: the share of values missing (they will be filled), the share of
numeric values outside the capping fences (transform does not cap, so they
reach the model unclipped) and the share of text values missing from the
vocabulary (they become code −1). The report is one aggregate pass over the
new rows; large vocabularies are joined the same way ``transform`` joins
them, so no column's values are gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.operators.preprocess import PreprocessModel, _encode, _numeric_value

REPORT_SCHEMA = (
    "column_name string, role string, n_rows bigint, n_missing bigint, missing_share double, "
    "lower_fence double, upper_fence double, n_below bigint, n_above bigint, outside_share double, "
    "n_unseen bigint, unseen_share double"
)


def drift_report(model: PreprocessModel, df: DataFrame) -> DataFrame:
    """One row per fitted feature column of ``df``, in table order.

    Numeric columns report fences and counts strictly below and above them
    (null when the state has no fences, as after loading it from a table);
    text columns report values that are present but not in the vocabulary.
    Shares are over all rows and null for an empty input.
    """
    st = model.state
    feats = [c for c in st.columns if st.roles[c] in ("numeric", "categorical")]
    absent = [c for c in feats if c not in df.columns]
    if absent:
        raise ValueError(f"feature columns absent from the input: {', '.join(absent)}")
    num = [c for c in feats if st.roles[c] == "numeric"]
    cat = [c for c in feats if st.roles[c] == "categorical"]

    raw = df.select(
        *[_numeric_value(df, c).alias(f"_n{i}") for i, c in enumerate(num)],
        *[q(c).cast("string").alias(c) for c in cat],
    )
    coded = _encode(raw, st, unseen=-1)

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    parts = []
    for i, c in enumerate(num):
        v = F.col(f"_n{i}")
        lo, hi = st.fences.get(c, (None, None))
        aggs.append(F.count_if(v.isNull()).alias(f"miss_n{i}"))
        if lo is None:
            below = above = F.lit(None).cast("bigint")
        else:
            aggs.append(F.count_if(v < F.lit(lo)).alias(f"below_n{i}"))
            aggs.append(F.count_if(v > F.lit(hi)).alias(f"above_n{i}"))
            below, above = F.col(f"below_n{i}"), F.col(f"above_n{i}")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("numeric").alias("role"),
                F.col(f"miss_n{i}").alias("n_missing"),
                F.lit(lo).cast("double").alias("lower_fence"),
                F.lit(hi).cast("double").alias("upper_fence"),
                below.alias("n_below"),
                above.alias("n_above"),
                F.lit(None).cast("bigint").alias("n_unseen"),
                F.lit(st.columns.index(c)).alias("position"),
            )
        )
    for i, c in enumerate(cat):
        code = q(c)
        aggs.append(F.count_if(code.isNull()).alias(f"miss_c{i}"))
        aggs.append(F.count_if(code == F.lit(-1)).alias(f"unseen_c{i}"))
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("categorical").alias("role"),
                F.col(f"miss_c{i}").alias("n_missing"),
                F.lit(None).cast("double").alias("lower_fence"),
                F.lit(None).cast("double").alias("upper_fence"),
                F.lit(None).cast("bigint").alias("n_below"),
                F.lit(None).cast("bigint").alias("n_above"),
                F.col(f"unseen_c{i}").alias("n_unseen"),
                F.lit(st.columns.index(c)).alias("position"),
            )
        )
    if not parts:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    totals = coded.agg(*aggs)
    rows = totals.select("n_rows", F.inline(F.array(*parts)))

    def share(col: str):
        return F.try_divide(F.col(col).cast("double"), F.col("n_rows").cast("double"))

    return rows.orderBy("position").select(
        "column_name",
        "role",
        "n_rows",
        "n_missing",
        share("n_missing").alias("missing_share"),
        "lower_fence",
        "upper_fence",
        "n_below",
        "n_above",
        share_of_sum("n_below", "n_above", "n_rows").alias("outside_share"),
        "n_unseen",
        share("n_unseen").alias("unseen_share"),
    )


def share_of_sum(a: str, b: str, total: str):
    """(a + b) / total as a double; null when either count is null or total is 0."""
    return F.try_divide((F.col(a) + F.col(b)).cast("double"), F.col(total).cast("double"))
