"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, grouped by a column. A leaf's place is the rank of its id in
its group. It is read off bitmaps of the ids: a directory holds how many ids
come before each bitmap, and counting bits gives the rest, so nothing is sorted.
Digests are then put into slots by their place, 16 to a run, level by level.

Rows without an id have no leaf and never verify. Rows that share group and id
share one leaf, the smallest of their digests, so equal copies verify and a
differing one does not. A null group is a group and comes first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.ranking import number_rows
from tabforge.llm.tables import stored

FAN_OUT = 16
_PATH = "array<struct<slots: array<string>, at: int>>"


def digest(*values: Column) -> Column:
    """Hex SHA-256 of the values: ``-`` for null, else their UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaves(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """(group, id, leaf): the digest of ``columns`` of every row; the name of a null group is empty."""
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    return docs.select(group.alias("group"), F.col(id_col).cast("long").alias("id"), digest(*map(F.col, columns)).alias("leaf"))


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _bitmaps(rows: DataFrame) -> DataFrame:
    """(group, bucket, bits, before): the ids of each group in bitmaps of 32,768, and how many come before.

    Counts are summed within three widths of id ranges, so that no window holds more than 131,072 rows.
    """
    bit = F.col("id").bitwiseAND(F.lit(32767))
    bits = rows.where("id IS NOT NULL").groupBy("group", F.shiftright("id", 15).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    bits = stored(bits.withColumn("n", F.bitmap_count("bits")), "id-bitmaps")
    ranges = bits.select("group", "bucket", F.shiftright("bucket", 17).alias("wide"), F.shiftright("bucket", 34).alias("widest"), "n")

    def before(sums: DataFrame, within: list[str], by: str, name: str) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return sums.select("group", by, *within[1:], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(name))

    near = before(ranges.drop("widest"), ["group", "wide"], "bucket", "near")
    far = before(ranges.groupBy("group", "widest", "wide").agg(F.sum("n").alias("n")), ["group", "widest"], "wide", "far")
    farthest = before(ranges.groupBy("group", "widest").agg(F.sum("n").alias("n")), ["group"], "widest", "farthest")
    offsets = near.join(far, ["group", "wide"]).join(farthest, ["group", "widest"])
    offsets = offsets.select("group", "bucket", (F.col("near") + F.col("far") + F.col("farthest")).alias("before"))
    return stored(bits.drop("n").join(offsets, ["group", "bucket"]), "id-directory")


def _placed(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``rows`` with the rank of their id in their group as ``at``; an unknown id has none."""
    found = rows.withColumn("bucket", F.shiftright("id", 15)).join(bitmaps, ["group", "bucket"], "left")
    bit = F.col("id").bitwiseAND(F.lit(32767)).cast("int")
    whole = F.shiftright(bit, 3)
    byte = F.conv(F.hex(F.substring("bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    lower = byte.bitwiseAND(F.expr("shiftleft(1, cast(id & 7 AS int)) - 1"))
    known = F.substring("bits", F.lit(1), whole)
    there = F.getbit(byte, F.expr("cast(id & 7 AS int)")) == 1
    rank = F.col("before") + F.bitmap_count(known) + F.bit_count(lower)
    return found.withColumn("at", F.when(there, rank)).drop("bucket", "bits", "before")


def _runs(nodes: DataFrame) -> list[DataFrame]:
    """Levels of (group, run, n, slots, node) from (group, n, at, node); n counts a group's nodes."""
    levels = []
    while True:
        slot = [F.min(F.when(F.col("at") % FAN_OUT == i, F.col("node"))).alias(f"s{i}") for i in range(FAN_OUT)]
        runs = nodes.groupBy("group", "n", F.expr(f"at div {FAN_OUT}").alias("run")).agg(*slot)
        runs = runs.withColumn("slots", F.array_compact(F.array(*[f"s{i}" for i in range(FAN_OUT)])))
        node = F.when(F.col("n") == 1, F.get("slots", F.lit(0))).otherwise(_joined(F.col("slots")))
        runs = runs.select("group", "run", F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"), "slots", node.alias("node"))
        levels.append(stored(runs, "manifest-runs"))
        nodes = levels[-1].where("n > 1").select("group", "n", F.col("run").alias("at"), "node")
        if nodes.isEmpty():
            return levels


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The lowest runs with the slots ``above`` them and the top node of their group."""
    none = F.array().cast(_PATH)
    below = levels[-1].select("*", none.alias("above"), F.col("node").alias("top"))
    for runs in reversed(levels[:-1]):
        parents = below.select("group", F.col("run").alias("parent"), F.col("slots").alias("siblings"), "above", "top")
        step = F.array(F.struct(F.col("siblings").alias("slots"), (F.col("run") % FAN_OUT).cast("int").alias("at")))
        below = runs.withColumn("parent", F.expr(f"run div {FAN_OUT}")).join(parents, ["group", "parent"], "left").select(
            *runs.columns,
            F.when(F.col("n") > 1, F.concat(step, "above")).otherwise(none).alias("above"),
            F.when(F.col("n") > 1, F.col("top")).otherwise(F.col("node")).alias("top"),
        )
    return below


def _path(at: str) -> Column:
    """The levels from a node of the lowest run to the top; a lone node is the top itself."""
    own = F.array(F.struct("slots", (F.col(at) % FAN_OUT).cast("int").alias("at")))
    return F.when((F.col("n") == 1) & (F.size("slots") == 1), F.col("above")).otherwise(F.concat(own, "above"))


def _earlier(level: Column) -> Column:
    return F.slice(level["slots"], F.lit(1), level["at"])


def _later(level: Column) -> Column:
    return F.slice(level["slots"], level["at"] + 2, F.lit(FAN_OUT))


@dataclass(frozen=True)
class Manifest:
    """The root digest of a dataset with what it takes to prove each row.

    ``bitmaps`` tells the place of an id, ``runs`` the slots from there to the root.
    """

    bitmaps: DataFrame
    runs: DataFrame
    root: str | None

    @classmethod
    def build(cls, rows: DataFrame) -> Manifest:
        """The manifest of ``leaves``; an empty table has no root."""
        rows = stored(rows, "leaves")
        bitmaps = _bitmaps(rows)
        sizes = stored(bitmaps.groupBy("group").agg(F.sum(F.bitmap_count("bits")).alias("n")), "group-sizes")
        nodes = _placed(rows.where("id IS NOT NULL"), bitmaps).join(sizes, "group").select("group", "n", "at", F.col("leaf").alias("node"))
        runs = stored(_with_paths(_runs(nodes)), "group-paths")
        tops = number_rows(runs.where("run = 0").select(F.col("group").alias("member"), F.col("top").alias("node")), [F.col("member")], name="at")
        tops = tops.select("member", "node", "at", F.lit("").alias("group"), F.lit(tops.count()).alias("n"))
        upper = stored(_with_paths(_runs(tops.drop("member"))), "root-paths")
        groups = tops.select("member", "at", F.expr(f"at div {FAN_OUT}").alias("run")).join(upper, "run")
        groups = stored(groups.select(F.col("member").alias("group"), _path("at").alias("rest"), F.col("top").alias("root")), "groups")
        first = groups.first()
        runs = runs.join(groups.drop("root"), "group").select("group", "run", "n", "slots", F.concat("above", "rest").alias("above"), F.col("top").alias("subroot"))
        return cls(bitmaps, stored(runs, "manifest"), first and first["root"])

    def verify(self, rows: DataFrame) -> DataFrame:
        """Each of ``leaves`` folded with the manifest's digests beside its path.

        Returns (group, id, leaf, listed_leaf, subroot, root, proof, folded_root,
        verified): ``proof`` holds the siblings on the way to the root, and
        ``folded_root`` is the root that the row's own digest leads to.
        """
        placed = _placed(rows, self.bitmaps).withColumn("run", F.expr(f"at div {FAN_OUT}"))
        found = placed.join(self.runs, ["group", "run"], "left").withColumn("path", _path("at"))
        folded = F.aggregate(
            "path", F.col("leaf"), lambda node, level: _joined(F.concat(_earlier(level), F.array(node), _later(level)))
        )
        proof = F.flatten(F.transform("path", lambda level: F.concat(_earlier(level), _later(level))))
        root = F.lit(self.root).cast("string")
        return found.select(
            "group", "id", "leaf", F.get("slots", (F.col("at") % FAN_OUT).cast("int")).alias("listed_leaf"),
            "subroot", root.alias("root"), proof.alias("proof"), folded.alias("folded_root"),
        ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
