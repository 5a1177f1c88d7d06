"""Seeded k-fold assignment that does not depend on partitioning or row order.

``hashed_folds`` derives the fold from a hash of the seed and the row key,
so rows sharing a key share a fold and folds come out roughly equal.
``exact_folds`` ranks rows in a seeded hash order with the distributed
ranking of ``functions.ranking`` and deals them out round-robin, which gives
folds of exact sizes (the first n mod k folds one row larger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.functions.random import hash_order
from tabforge.functions.ranking import number_rows


def fold_of(keys: list, k: int, seed: int):
    """The fold column expression: pmod of a seeded 64-bit hash of the keys."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("fold"), *keys), F.lit(k)).cast("int")


def hashed_folds(df: DataFrame, key_cols: list[str], k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Add a fold in 0..k−1 that depends only on the seed and the key columns."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return df.withColumn(name, fold_of([q(c) for c in key_cols], k, seed))


def exact_folds(df: DataFrame, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Add a fold so that fold sizes are exact: ⌊n/k⌋ + 1 for the first n mod k folds.

    Rows are ranked by a seeded hash of all their values (ties broken by the
    values themselves), which shuffles them reproducibly on any layout.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    n = df.count()
    if k > n:
        raise ValueError(f"k = {k} exceeds the {n} rows")
    cols = [q(c) for c in df.columns]
    keyed = df.withColumn("_h", hash_order(seed, cols))
    ranked = number_rows(keyed, [F.col("_h"), *cols], None, "_r")
    return ranked.withColumn(name, F.pmod(F.col("_r"), F.lit(k)).cast("int")).drop("_h", "_r")
