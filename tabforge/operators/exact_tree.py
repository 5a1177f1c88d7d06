"""A squared-error regression tree with exact thresholds, grown level by level.

Every distinct value of a feature gets its rank as a code, and codes lie in
about 500 ranges a feature. One pass per level sums rows and targets by node,
feature and range. These totals give the squared error of splits between ranges and
bound that of every split inside one, so a second pass counts single codes only
in ranges that may hold the best split. Running sums over those codes give
their squared errors. A range has at most 100,000 codes, so no window grows with
the table. Only the tree reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import q
from tabforge.functions.ranking import number_rows
from tabforge.session import settled

RANGES, CODES_PER_RANGE = 500, 100_000  # ranges of a feature, unless they would hold more codes
TIE = 1e-9  # of a node's own squared error


@dataclass
class Node:
    """A node of the tree; ``feature`` is None in a leaf. The root is 1, the children of i are 2i and 2i + 1."""

    node_id: int
    n_rows: int
    mean_target: float
    feature: int | None = None
    threshold: float | None = None
    code: int | None = None

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1


def _node_of(values: Column, nodes: dict[int, Node], cut: str, depth: int) -> Column:
    """The node where a row with these values ends; a value up to the cut goes left."""
    splits = [nodes[i] if i in nodes and nodes[i].feature is not None else None for i in range(max(nodes, default=0) + 1)]
    features = F.array(*[F.lit(s and s.feature).cast("int") for s in splits])
    cuts = F.array(*[F.lit(s and getattr(s, cut)).cast("double") for s in splits])

    def step(node: Column, _: Column) -> Column:
        feature = F.get(features, node)
        right = F.get(values, feature) > F.get(cuts, node)
        return F.when(feature.isNull(), node).otherwise(2 * node + right.cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), step) if depth else F.lit(1)


@dataclass
class ExactTree:
    """A fitted tree over ``features``."""

    features: list[str]
    nodes: dict[int, Node]

    def prediction(self, depth: int | None = None) -> Column:
        """The mean target of a row's leaf, or of its node at ``depth`` if the leaf is deeper."""
        kept = {i: n for i, n in self.nodes.items() if depth is None or n.depth < depth}
        levels = max((n.depth + 1 for n in kept.values() if n.feature is not None), default=0)
        values = F.array(*[q(f).cast("double") for f in self.features])
        means = F.array(*[F.lit(self.nodes[i].mean_target if i in self.nodes else None).cast("double") for i in range(max(self.nodes) + 1)])
        return F.get(means, _node_of(values, kept, "threshold", levels))

    def rules(self, spark: SparkSession) -> DataFrame:
        """One row a node: rows with ``feature`` up to ``threshold`` go to child 2i, others to 2i + 1."""
        rows = [
            (n.node_id, n.depth, n.n_rows, n.mean_target, None if n.feature is None else self.features[n.feature], n.threshold)
            for n in self.nodes.values()
        ]
        return spark.createDataFrame(
            rows, "node_id bigint, depth int, n_rows bigint, mean_target double, feature string, threshold double"
        )


def _coded(df: DataFrame, features: list[str], target: str) -> tuple[DataFrame, DataFrame]:
    """(y, codes) of every row, and (feature, value, code) of every distinct value."""
    values = F.array(*[q(f).cast("double") for f in features])
    rows = settled(df.select(F.monotonically_increasing_id().alias("row"), q(target).cast("double").alias("y"), values.alias("x")), "tree-rows")
    if not rows.where(F.col("y").isNull() | F.isnan("y") | F.exists("x", lambda v: v.isNull() | F.isnan(v))).isEmpty():
        raise ValueError("a tree needs a value for every feature and target")
    cells = rows.select("row", "y", F.posexplode("x").alias("feature", "value"))
    values = settled(number_rows(cells.select("feature", "value").distinct(), [F.col("value")], ["feature"], "code"), "tree-values")
    coded = cells.join(values, ["feature", "value"]).groupBy("row", "y")
    codes = F.array_sort(F.collect_list(F.struct("feature", "code")))
    return settled(coded.agg(F.transform(codes, lambda c: c["code"]).alias("codes")), "tree-codes"), values


def _hopeful_ranges(cells: DataFrame) -> DataFrame:
    """The ranges of each node and feature that may hold a node's best split, or one that ties with it.

    Returns (node, feature, range, n0, s0, all, after): rows and targets before the range,
    rows of the node, and the first code after the range.
    """
    y = F.col("y")
    ranges = cells.groupBy("node", "spread", "feature", "range").agg(
        F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(y * y).alias("squares"), F.min("code").alias("first"),
        F.sum(F.greatest(y, F.lit(0.0))).alias("up"), F.sum(F.least(y, F.lit(0.0))).alias("down"),
    )
    along = Window.partitionBy("node", "feature").orderBy("range")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"), F.coalesce(F.sum("s").over(before), F.lit(0.0)).alias("s0"),
        F.sum("n").over(Window.partitionBy("node", "feature")).alias("all"), F.lead("first").over(along).alias("after"),
    )
    n0, s0, n1, s1, every = F.col("n0"), F.col("s0"), F.col("n0") + F.col("n"), F.col("s0") + F.col("s"), F.col("all")
    gain = lambda total, left: F.when((left > 0) & (left < every), total * total * every / (left.cast("double") * (every - left)))
    # Targets add up to 0 in a node. Inside a range the sum so far lies between these two.
    most = F.greatest(F.abs(s0 + F.col("up")), F.abs(s0 + F.col("down")))
    by_sum = F.greatest(gain(most, n0 + 1), gain(most, F.least(n1, every - 1)))
    # Nor can splitting a range explain more than its squares.
    share = lambda total, rows: F.when(rows > 0, total * total / rows).otherwise(0.0)
    by_squares = share(s0, n0) + share(s1, every - n1) + F.col("squares")
    ranges = ranges.withColumn("bound", F.least(by_sum, by_squares)).withColumn("known", F.max(gain(s1, n1)).over(Window.partitionBy("node")))
    hopeful = F.col("known").isNull() | (F.col("bound") >= F.col("known") - 2 * TIE * F.col("spread"))
    return ranges.where(hopeful).select("node", "feature", "range", "n0", "s0", "all", "after")


def _best_splits(rows: DataFrame, widths: list[int]) -> DataFrame:
    """The best split of each node of (node, y, spread, codes), with y centred and ``spread`` its squared error.

    ``widths`` has the codes in a range of each feature. Returns (node, feature, code, next): the last
    code that goes left and the first that goes right.
    """
    cells = rows.select("node", "spread", "y", F.posexplode("codes").alias("feature", "code"))
    cells = cells.withColumn("range", F.expr(f"code div array({', '.join(map(str, widths))})[feature]"))
    ranges = F.broadcast(settled(_hopeful_ranges(cells), "tree-ranges"))
    keys = ["node", "feature", "range"]
    counts = cells.join(ranges.select(*keys), keys).groupBy("spread", *keys, "code").agg(F.count("*").alias("n"), F.sum("y").alias("s"))
    within = Window.partitionBy("node", "feature", "range")
    ordered = within.orderBy("code")
    left = F.col("n0") + F.sum("n").over(ordered)
    total = F.col("s0") + F.sum("s").over(ordered)
    splits = counts.join(ranges, keys).select(
        "node", "spread", "feature", "range", "code", F.coalesce(F.lead("code").over(ordered), "after").alias("next"),
        F.when(left < F.col("all"), total * total * F.col("all") / (left * (F.col("all") - left))).alias("gain"),
    )
    # Of each range only splits that may tie with its best go on.
    near = lambda window: F.col("gain") >= F.max("gain").over(window) - TIE * F.col("spread")
    for window in (within, Window.partitionBy("node")):
        splits = splits.where("next IS NOT NULL").withColumn("near", near(window)).where("near")
    return splits.groupBy("node").agg(F.min(F.struct("feature", "code", "next")).alias("split")).select("node", "split.*")


def fit_exact_tree(df: DataFrame, features: list[str], target: str, max_depth: int = 8, min_rows: int = 10) -> ExactTree:
    """Grow a tree on ``df``; nodes of fewer than ``min_rows`` rows are not split.

    Thresholds lie midway between neighbouring values in the node. Splits whose
    squared errors differ by at most a billionth of the node's own tie: the
    earlier feature wins, then the smaller threshold. An empty table has no tree.
    """
    rows, values = _coded(df, features, target)
    sizes = {r.feature: r.n for r in values.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    widths = [min(CODES_PER_RANGE, -(-sizes.get(i, 1) // RANGES)) for i in range(len(features))]
    nodes: dict[int, Node] = {}
    for depth in range(max_depth + 1):
        placed = rows.withColumn("node", _node_of(F.col("codes"), nodes, "code", depth)).where(F.col("node") >= 1 << depth)
        sums = placed.groupBy("node").agg(
            F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"), (F.min("y") < F.max("y")).alias("varies")
        ).collect()
        nodes |= {r.node: Node(r.node, r.n, r.mean) for r in sums}
        open_ = [(r.node, r.mean, r.n * r["var"]) for r in sums if r.varies and r.n >= min_rows]
        if depth == max_depth or not open_:
            break
        known = F.broadcast(df.sparkSession.createDataFrame(open_, "node int, mean double, spread double"))
        best = settled(_best_splits(placed.join(known, "node").select("node", (F.col("y") - F.col("mean")).alias("y"), "spread", "codes"), widths), "tree-splits")
        sides = [
            F.broadcast(best).join(values.select("feature", F.col("code").alias(side), F.col("value").alias(name)), ["feature", side]).select("node", name)
            for side, name in (("code", "low"), ("next", "high"))
        ]
        for r in best.join(sides[0], "node").join(sides[1], "node").collect():
            middle = r.low + (r.high - r.low) / 2
            node = nodes[r.node]
            node.feature, node.code, node.threshold = r.feature, r.code, middle if middle < r.high else r.low
    return ExactTree(features, dict(sorted(nodes.items())))
