"""Table profiling: shape, schema, missing values, summaries and duplicates.

Every statistic is a whole-table aggregate with partial aggregation, so a
hot key or value never lands in one task. Per-column results are reshaped
from one wide aggregate row, so the number of jobs does not grow with the
table's width.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import as_double_or_null, is_numeric_type, is_string_type, missing, q
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles

log = logging.getLogger(__name__)

NUMERIC_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("q25", T.DoubleType()),
        T.StructField("q50", T.DoubleType()),
        T.StructField("q75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (repeats included) and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def profile_schema(df: DataFrame) -> DataFrame:
    """Columns in table order with their Spark SQL type names."""
    schema = "position int, column_name string, data_type string"
    return df.sparkSession.createDataFrame(schema_rows(df), schema)


def _per_column(df: DataFrame, exprs: dict[str, list]) -> DataFrame:
    """Reshape one wide aggregate into one row per column.

    ``exprs`` maps each column name to a list of aggregate expressions whose
    aliases become the output fields.
    """
    structs = [F.struct(F.lit(name).alias("column_name"), *aggs) for name, aggs in exprs.items()]
    return df.agg(F.array(*structs).alias("cols")).select(F.inline("cols"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column, the rows whose value is null (or NaN for floating columns)."""
    exprs = {
        f.name: [F.count_if(missing(f.name, f.dataType)).cast("bigint").alias("n_missing")]
        for f in df.schema.fields
    }
    return _per_column(df, exprs)


def missing_percent(df: DataFrame) -> DataFrame:
    """Per column, 100·missing/rows rounded half to even to 2 decimals."""
    exprs = {
        f.name: [
            F.bround(
                F.try_divide(F.count_if(missing(f.name, f.dataType)) * F.lit(100.0), F.count(F.lit(1))), 2
            ).alias("missing_percent")
        ]
        for f in df.schema.fields
    }
    return _per_column(df, exprs)


def _moment_aggs(df: DataFrame, cols: list[str]) -> dict:
    """count, mean, sample std, min and max per numeric column, in one job."""
    aggs = []
    for i, c in enumerate(cols):
        v = as_double_or_null(c, df.schema[c].dataType)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        n = int(row[f"n{i}"])
        std = row[f"std{i}"]
        if n < 2 or std is None or (isinstance(std, float) and std != std):
            std = None
        out[c] = {"n": n, "mean": row[f"mean{i}"], "std": std, "min": row[f"min{i}"], "max": row[f"max{i}"]}
    return out


def numeric_stats(df: DataFrame, cols: list[str], approximate: bool = False) -> dict[str, dict]:
    """Moments and quartiles of numeric columns, exact or with approximate quartiles."""
    moments = _moment_aggs(df, cols)
    if approximate:
        quart = approx_quantiles(df, cols, [0.25, 0.5, 0.75], {c: moments[c]["n"] for c in cols})
    else:
        quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75], counts={c: moments[c]["n"] for c in cols})
    for c in cols:
        qs = quart.get(c, [None, None, None])
        moments[c].update({"q25": qs[0], "q50": qs[1], "q75": qs[2]})
    return moments


def numeric_summary(df: DataFrame, approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column."""
    cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    stats = numeric_stats(df, cols, approximate) if cols else {}
    rows = [
        (c, s["n"], s["mean"], s["std"], s["min"], s["q25"], s["q50"], s["q75"], s["max"])
        for c, s in stats.items()
    ]
    return df.sparkSession.createDataFrame(rows, NUMERIC_SUMMARY_SCHEMA)


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) for every non-null value of the given string columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, count) with map-side partial counting."""
    return long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def most_frequent(counts: DataFrame) -> DataFrame:
    """Per column: values, distinct values, the top value (ties to the smallest) and its count.

    Strings compare as UTF-8 bytes, which orders them by Unicode code point.
    """
    return counts.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("n_values"),
        F.count(F.lit(1)).cast("bigint").alias("n_unique"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("top_s"),
    ).select(
        "column_name",
        "n_values",
        "n_unique",
        F.col("top_s.value").alias("top"),
        (-F.col("top_s.neg")).cast("bigint").alias("freq"),
    )


def _all_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")


def categorical_summary(df: DataFrame, cols: list[str] | None = None, approximate: bool = False) -> DataFrame:
    """Per string column: non-null count, distinct count, most frequent value and its count.

    With ``approximate`` the distinct count comes from a HyperLogLog sketch
    (``n_unique_approx``), which keeps memory flat for huge vocabularies;
    the top value and its frequency stay exact.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if is_string_type(f.dataType)]
    if not cols:
        schema = "column_name string, n_values bigint, n_unique bigint, top string, freq bigint"
        return df.sparkSession.createDataFrame([], schema)
    names = _all_columns(df, cols)
    counts = value_counts(df, cols)
    top = most_frequent(counts)
    if approximate:
        hll = long_values(df, cols).groupBy("column_name").agg(
            F.approx_count_distinct("value", 0.02).cast("bigint").alias("n_unique_approx")
        )
        top = top.drop("n_unique").join(hll, "column_name", "left")
        unique_col = F.coalesce(F.col("n_unique_approx"), F.lit(0)).cast("bigint").alias("n_unique_approx")
    else:
        unique_col = F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique")
    return (
        names.join(top, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
            unique_col,
            "top",
            "freq",
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies (null equals null, NaN equals NaN)."""
    return df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows that repeat an earlier row in every column."""
    return duplicate_groups(df).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_duplicates")
    )


def profile_report(
    spark: SparkSession, schema: T.StructType, n_rows: int, n_missing: list[int], stats: dict[str, dict], n_duplicates: int
) -> DataFrame:
    """The report of ``profile_table`` from statistics already taken; ``stats`` has those of numeric columns."""
    out = []
    for i, f in enumerate(schema.fields):
        pct = None if n_rows == 0 else 100.0 * n_missing[i] / n_rows
        s = stats.get(f.name)
        nums = [s[k] for k in ("n", "mean", "std", "min", "q25", "q50", "q75", "max")] if s else [None] * 8
        out.append((i, f.name, f.dataType.simpleString(), n_missing[i], pct, *nums, n_rows, len(schema.fields), n_duplicates))
    report = (
        "position int, column_name string, data_type string, n_missing bigint, missing_percent double, "
        "n_values bigint, mean double, std double, min double, q25 double, q50 double, q75 double, "
        "max double, n_rows bigint, n_columns int, n_duplicates bigint"
    )
    return spark.createDataFrame(out, report).withColumn("missing_percent", F.bround(F.col("missing_percent"), 2))


def profile_table(df: DataFrame) -> DataFrame:
    """One report row per column: schema, missing values, numeric summary and table totals."""
    fields = df.schema.fields
    num_cols = [f.name for f in fields if is_numeric_type(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs).collect()[0]
    n_rows = int(row["n_rows"])
    stats = numeric_stats(df, num_cols) if num_cols else {}
    n_dup = int(duplicate_count(df).collect()[0]["n_duplicates"])
    log.info("profile: shape (%d, %d), %d duplicate rows", n_rows, len(fields), n_dup)
    return profile_report(df.sparkSession, df.schema, n_rows, [int(row[f"m{i}"]) for i in range(len(fields))], stats, n_dup)


def outlier_fences(df: DataFrame, cols: list[str], approximate: bool = False) -> dict[str, tuple]:
    """(q1, q3, lower, upper) per column, from exact or approximate quartiles."""
    if approximate:
        quart = approx_quantiles(df, cols, [0.25, 0.75])
    else:
        quart = exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = quart.get(c, [None, None])
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def outlier_counts(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """Per column: 1.5·IQR fences and the values strictly outside them."""
    fences = outlier_fences(df, cols, approximate)
    aggs = []
    for i, c in enumerate(cols):
        _, _, lo, hi = fences[c]
        v = as_double_or_null(c, df.schema[c].dataType)
        if lo is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o{i}"))
        else:
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).cast("bigint").alias(f"o{i}"))
    row = df.agg(*aggs).collect()[0] if aggs else {}
    rows = [(c, *fences[c], int(row[f"o{i}"])) for i, c in enumerate(cols)]
    schema = "column_name string, q1 double, q3 double, lower double, upper double, n_outliers bigint"
    return df.sparkSession.createDataFrame(rows, schema)
