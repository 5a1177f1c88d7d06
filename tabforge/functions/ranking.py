"""Global ranks without funnelling a group through one task.

A window ordered over a whole column runs in a single task. Instead the
rows are range-partitioned and sorted, each row takes its index within its
partition, and a small table of per-partition counts (partitions × groups
rows) turns those indexes into global ranks by prefix sums. The small table
is broadcast; its size is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import settled

_LOCAL_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order_cols: list, group_cols: list[str] | None = None, name: str = "_rank") -> DataFrame:
    """Add a 0-based rank of each row within its group, in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally, or equal rows get
    ranks in an arbitrary (but consecutive) order.
    """
    groups = list(group_cols or [])
    sorted_df = df.orderBy(*[F.col(g) for g in groups], *order_cols)
    mid = F.monotonically_increasing_id()
    numbered = settled(sorted_df.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)).alias("_local"),
    ).drop("_mid"), "ranks")
    per_part = numbered.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = (Window.partitionBy(*groups) if groups else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        *groups, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), [*groups, "_part"]).select(
        *[c for c in numbered.columns if c not in ("_part", "_local")],
        (F.col("_offset") + F.col("_local") - F.col("_first")).alias(name),
    )


def dense_codes(long_df: DataFrame, group_col: str, value_col: str, code_col: str = "code") -> DataFrame:
    """(group, value, code): each distinct value's 0-based rank within its group.

    Values are ordered by Spark's string order, which is the Unicode code
    point order of UTF-8 text.
    """
    distinct = long_df.select(group_col, value_col).distinct()
    return number_rows(distinct, [F.col(value_col)], [group_col], code_col)
