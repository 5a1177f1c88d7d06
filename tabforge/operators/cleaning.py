"""Row and column cleaning operators that need no fitted state.

All of them are projections, filters or single aggregates, so they keep the
input's partitioning or shuffle once with map-side combining.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import as_double_or_null, is_numeric_type, is_string_type, missing, present, q
from tabforge.functions.random import hash_order, numbered_copies, uniform
from tabforge.session import settled

log = logging.getLogger(__name__)


def column_roles(df: DataFrame, target: str | None, id_cols: list[str] | tuple = ()) -> DataFrame:
    """Each column's role from the schema alone: id, target, numeric, categorical or other."""
    ids = set(id_cols)
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name in ids:
            role = "id"
        elif f.name == target:
            role = "target"
        elif is_numeric_type(f.dataType):
            role = "numeric"
        elif is_string_type(f.dataType):
            role = "categorical"
        else:
            role = "other"
        rows.append((f.name, i, role))
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, role string")


def drop_empty_rows(df: DataFrame, ignore: list[str] | tuple = ()) -> DataFrame:
    """Remove rows whose every column outside ``ignore`` is null or NaN."""
    skip = set(ignore)
    checked = [f for f in df.schema.fields if f.name not in skip]
    if not checked:
        return df
    any_present = reduce(lambda a, b: a | b, [present(f.name, f.dataType) for f in checked])
    return df.where(any_present)


def missing_rates(df: DataFrame) -> dict[str, float | None]:
    """Share of null or NaN values per column, repeated rows counted, in one job."""
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    ).collect()[0]
    n = row["_n"]
    return {f.name: (None if n == 0 else row[f"m{i}"] / n) for i, f in enumerate(fields)}


def sparse_columns(
    rates: dict[str, float | None], threshold: float = 0.5, protect: list[str] | tuple = ()
) -> list[str]:
    """Columns whose missing rate is strictly above the threshold, never the protected ones."""
    keep = set(protect)
    return [c for c, r in rates.items() if r is not None and r > threshold and c not in keep]


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.5, target: str | None = None, protect: list[str] | tuple = ()
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Remove sparse columns; returns (table, report of rates, dropped names)."""
    rates = missing_rates(df)
    guard = [target, *protect] if target else list(protect)
    dropped = sparse_columns(rates, threshold, guard)
    report = df.sparkSession.createDataFrame(
        [(c, rates[c], c in dropped) for c in df.columns], "column_name string, missing_rate double, dropped boolean"
    )
    if dropped:
        log.info("dropping sparse columns: %s", ", ".join(dropped))
    return df.drop(*dropped), report, dropped


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct; null equals null and NaN equals NaN."""
    return df.dropDuplicates()


def deduplicate_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Whole-row distinct plus the number of rows removed, from one shuffle.

    Copies are counted per distinct row with map-side combining, so a row
    repeated a billion times costs one row per map task in the shuffle.
    """
    groups = settled(df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies")), "distinct-rows")
    removed = int(groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).collect()[0][0])
    log.info("deduplicate: removed %d repeated rows", removed)
    return groups.drop("_copies"), removed


def inject_nulls(df: DataFrame, cols: list[str], rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Blank each chosen column independently with probability ``rate``.

    The draw hashes the seed, the column name, the whole row and the number of
    its copy, so it is repeatable on any partitioning and copies draw apart.
    """
    row_key = [*[q(c) for c in df.columns], F.col("_copy")]
    chosen = set(cols)
    out = []
    for f in df.schema.fields:
        if f.name in chosen:
            u = uniform(seed, "blank:" + f.name, row_key)
            out.append(F.when(u >= F.lit(rate), q(f.name)).alias(f.name))
        else:
            out.append(q(f.name))
    return numbered_copies(df, "_copy").select(*out)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping repeats; absent columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sample_rows(df: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (or all), without replacement, by a seeded hash order.

    The plan is a distributed top-n: each task keeps its n smallest hash keys
    and one task merges at most n per partition. Copies of a row have keys of
    their own, so every set of n rows is equally likely.
    """
    rows = [q(c) for c in df.columns]
    keyed = numbered_copies(df, "_copy").withColumn("_key", hash_order(seed, [*rows, F.col("_copy")]))
    return keyed.orderBy("_key", *rows).limit(n).select(*rows)


def conflicting_targets(df: DataFrame, key: str, target: str, loaded_col: str) -> DataFrame:
    """Per conflicting key: rows, distinct targets, their range and the load-time span."""
    per_value = df.groupBy(key, target).agg(
        F.count(F.lit(1)).alias("_n"), F.min(loaded_col).alias("_first"), F.max(loaded_col).alias("_last")
    )
    return (
        per_value.groupBy(key)
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_targets"),
            F.min(target).alias("min_target"),
            F.max(target).alias("max_target"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        )
        .where(F.col("n_targets") > 1)
    )


def reattach_target(
    rows: DataFrame, labels: DataFrame, key_cols: list[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Join the target back onto transformed rows by key.

    ``labels`` holds (key, target) pairs. Keys with two or more distinct
    targets cannot be restored: their rows are left out and the second result
    lists each such key with its distinct targets, one pair a row. If ``rows``
    still has the target column it is returned unchanged.
    """
    pairs = labels.select(*key_cols, target).distinct()
    per_key = pairs.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"), F.first(target).alias(target))
    conflicts = pairs.join(per_key.where("_n > 1").select(*key_cols), key_cols, "left_semi")
    if target in rows.columns:
        return rows, conflicts
    return rows.join(per_key.where("_n = 1").drop("_n"), key_cols, "inner"), conflicts


def split_features_target(
    df: DataFrame,
    target: str,
    id_cols: list[str] | tuple = (),
    keep: list[str] | tuple = (),
    require_target: bool = True,
) -> tuple[DataFrame, list[str]]:
    """(keep..., features array<double>, label) with numeric non-id, non-target features.

    A missing target is an error when training; in scoring mode it is ignored
    and no label is produced.
    """
    if target not in df.columns and require_target:
        raise ValueError(f"target column {target!r} is not in the table")
    ids = set(id_cols)
    feats = [
        f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in ids and f.name != target
    ]
    cols = [q(c) for c in keep]
    cols.append(F.array(*[as_double_or_null(c, df.schema[c].dataType) for c in feats]).alias("features"))
    if target in df.columns:
        cols.append(q(target).cast("double").alias("label"))
    return df.select(*cols), feats


def latest_labelled(tables: list[DataFrame], key: str, version: str, target: str) -> DataFrame:
    """One row per key of all tables: the labelled row of the latest version, unchanged.

    Of equal versions, the row of the later table wins. Rows without a target
    never replace others. Keys are reduced before the shuffle, so a key with
    many versions is never gathered.
    """
    columns = tables[0].columns
    rows = None
    for order, table in enumerate(tables):
        labelled = table.where(F.col(target).isNotNull() & ~F.isnan(target)).select(*columns, F.lit(order).alias("_order"))
        rows = labelled if rows is None else rows.unionByName(labelled)
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), F.struct(version, "_order")).alias("_row"))
    return latest.select("_row.*")
