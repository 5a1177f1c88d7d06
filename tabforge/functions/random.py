"""Seeded random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so draws here are hashes
of the seed, a stream name and the row's own values: the same row gets the
same draw on any cluster, in any file order and on any rerun. Copies of a row
are numbered first, so that each has a draw of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import q

_TWO_53 = float(2**53)
# Copies of one row that a task writes out at a time.
COPIES_PER_STEP = 100_000


def numbered_copies(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column that numbers the copies of each distinct row from 0.

    Copies are counted with map-side combining and written out again in steps
    that are spread over the tasks, so a row repeated very often burdens none.
    """
    step = F.lit(COPIES_PER_STEP)
    rows = [q(c) for c in df.columns]
    counted = df.groupBy(*rows).agg(F.count(F.lit(1)).alias("_copies"))
    steps = counted.withColumn("_step", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / step))))
    spread = steps.repartition(F.xxhash64(*rows), F.col("_step"))
    last = F.least(F.col("_copies"), (F.col("_step") + 1) * step) - 1
    return spread.select(*rows, F.explode(F.sequence(F.col("_step") * step, last)).alias(name))


def uniform(seed: int, stream: str, keys: list[Column]) -> Column:
    """A uniform double in [0, 1) from the seed, a stream name and key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_open(seed: int, stream: str, keys: list[Column]) -> Column:
    """A uniform double in (0, 1], safe for a logarithm."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(1.0)) / F.lit(_TWO_53)


def standard_normal(seed: int, stream: str, keys: list[Column]) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform_open(seed, stream + ":radius", keys)
    u2 = uniform(seed, stream + ":angle", keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hash_order(seed: int, keys: list[Column]) -> Column:
    """A seeded 64-bit sort key for shuffling rows reproducibly."""
    return F.xxhash64(F.lit(int(seed)), F.lit("order"), *keys)
