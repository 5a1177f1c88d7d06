"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tables import stored


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every neighbour on the smallest vertex near it.

    ``links`` holds (hi, lo) with hi > lo. First each vertex ties its larger
    neighbours to the smallest vertex it knows, then its smaller ones. Minima
    are aggregated before the shuffle and joined back, so a vertex with many
    links is never gathered in one task.
    """
    both = links.select(F.col("hi").alias("v"), F.col("lo").alias("w")).unionAll(
        links.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
    )
    least = both.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m"))
    large = both.join(least, "v").where("w > v").select(F.col("w").alias("hi"), F.col("m").alias("lo")).distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    small = large.join(lowest, "hi").select(
        F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo")
    )
    return small.distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component_id) of every linked id; the component is its smallest id.

    Ids without a link to another id do not appear. Each round is written to
    the shared checkpoint folder; the rounds end when one changes nothing.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("hi"), F.least(a, b).cast("long").alias("lo")
    )
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            break
        before, edges = mark, stored(_stars(edges), "links")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).unionAll(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    )
