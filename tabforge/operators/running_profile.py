"""The profile report of a table that is still arriving.

One streaming aggregate keeps everything: an entry for each column, with its
counts, moments and a quantile sketch, and an entry for each distinct row, which
is what an exact duplicate count needs. Only entries that a batch touches are
read, updated and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import as_double_or_null, is_numeric_type, missing, q
from tabforge.operators.profile import profile_report

# One part in so many of a column's values is the largest error of a quartile's rank.
QUANTILE_ACCURACY = 10_000
# The position of entries that stand for a whole row instead of a column.
WHOLE_ROW = -1


def running_statistics(rows: DataFrame) -> DataFrame:
    """Statistics by (position, row) of a stream: ``position`` counts columns, ``row`` is null for them.

    ``first_at`` and ``last_at`` are the times of the first and latest batch that
    held the entry, so a row is new to a batch when they are equal.
    """
    whole = F.struct(*[q(c) for c in rows.columns])
    no_row = F.lit(None).cast(rows.select(whole.alias("row")).schema["row"].dataType)
    no_value = F.lit(None).cast("double")

    def entry(position: int, row, absent, value):
        return F.struct(F.lit(position).alias("position"), row.alias("row"), absent.alias("absent"), value.alias("value"))

    entries = [
        entry(i, no_row, missing(f.name, f.dataType), as_double_or_null(f.name, f.dataType) if is_numeric_type(f.dataType) else no_value)
        for i, f in enumerate(rows.schema.fields)
    ]
    entries.append(entry(WHOLE_ROW, whole, F.lit(False), no_value))
    return rows.select(F.current_timestamp().alias("at"), F.inline(F.array(*entries))).groupBy("position", "row").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("absent").alias("n_missing"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("quartiles"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def updated_report(changed: DataFrame, schema: T.StructType, distinct_before: int) -> tuple[DataFrame, int]:
    """The report after a batch, and the number of distinct rows so far.

    ``changed`` holds the entries of ``running_statistics`` that the batch
    touched; every column is among them. It is read once.
    """
    columns = changed.groupBy("position").agg(
        F.count_if(F.col("first_at") == F.col("last_at")).alias("n_new"),
        F.any_value(F.struct("n_rows", "n_missing", "n", "mean", "std", "min", "max", "quartiles")).alias("s"),
    )
    found = {r["position"]: r for r in columns.collect()}
    distinct = distinct_before + found[WHOLE_ROW]["n_new"]
    stats = {}
    for i, f in enumerate(schema.fields):
        if is_numeric_type(f.dataType):
            s = found[i]["s"].asDict()
            stats[f.name] = s | dict(zip(("q25", "q50", "q75"), s["quartiles"] or [None] * 3))
    n_rows = found[0]["s"]["n_rows"]
    n_missing = [found[i]["s"]["n_missing"] for i in range(len(schema.fields))]
    return profile_report(changed.sparkSession, schema, n_rows, n_missing, stats, n_rows - distinct), distinct
