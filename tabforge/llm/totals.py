"""Running totals within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: str, ids: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one in its group.

    Rows are ordered by a hash bucket and then by ``ids``, which must tell them
    apart. With as many buckets as a bucket has rows, neither the totals of the
    buckets nor the rows of one are ever more than about the square root of a
    group. A null group is a group. ``df`` is read twice.
    """
    buckets = math.isqrt(df.count()) + 1
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(*ids), F.lit(buckets)).cast("int"))
    sums = placed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*ids).rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
    total = F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(name, total.cast("long")).drop("_bucket", "_group", "_at", "_before")
