"""Removal of repeated passages by overlapping three-line windows.

Three consecutive lines make a window. Of windows with equal lines, the first
in order of id and position stays; every line that a later one covers goes.
The first occurrence of each distinct line therefore always stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.text_columns import let, lines, runs, trimmed

WINDOW = 3


def repeated_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, part, starts): later occurrences, as bits of 64 line numbers each.

    Lines are compared without blanks at their ends. Windows without a word
    are passed over, so blank lines alone are never a repeat.
    """

    def window(*three: F.Column) -> F.Column:
        key = F.struct(F.xxhash64(*three).alias("a"), F.hash(*three).alias("b"))
        return F.when(F.concat(*three) != "", key)

    keys = let(F.transform(lines(F.col(text_col)), trimmed), lambda found: runs(found, WINDOW, window))
    found = docs.select(F.col(id_col).alias("id"), F.posexplode(keys).alias("at", "key")).where("key IS NOT NULL")
    found = found.select("id", "at", "key.a", "key.b")
    place = F.struct("id", "at")
    first = found.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = found.join(first, ["a", "b"]).where(place != F.col("first"))
    return later.groupBy("id", F.expr("at >> 6").alias("part")).agg(F.expr("bit_or(shiftleft(1L, at & 63))").alias("starts"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated lines taken out of the text, and ``n_removed`` lines.

    All other columns pass unchanged. A text that loses every line becomes
    empty; texts of fewer than three lines and null texts stay as they are.
    """
    starts = repeated_windows(docs, id_col, text_col).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "starts"))).alias("starts")
    )
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"))
    joined = row.join(starts, "id", "left")

    def covered(at: F.Column) -> F.Column:
        hit = F.lit(False)
        for back in range(WINDOW):
            start = at - back
            bits = F.coalesce(F.try_element_at("starts", F.shiftright(start, 6)), F.lit(0).cast("long"))
            hit = hit | F.getbit(bits, F.pmod(start, F.lit(64))).cast("boolean")
        return hit

    found = lines(F.col(f"row.`{text_col}`"))
    left = F.filter(found, lambda _, at: ~covered(at))
    done = joined.select(
        "row", F.when(F.col("starts").isNotNull(), F.struct(left.alias("lines"), F.size(found).alias("n"))).alias("cut")
    )
    text = F.when(F.col("cut").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join("cut.lines", "\n"))
    return done.select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns],
        F.coalesce(F.col("cut.n") - F.size("cut.lines"), F.lit(0)).cast("long").alias("n_removed"),
    )
