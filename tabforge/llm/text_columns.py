"""Column expressions over whole texts that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def trimmed(text: Column) -> Column:
    """The text without blanks at its ends."""
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """The runs of non-blank characters of a text; a null text has none."""
    inner = trimmed(F.coalesce(text, F.lit("")))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))


def lines(text: Column) -> Column:
    """The text cut at every line feed; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def runs(items: Column, length: int, value: Callable[..., Column]) -> Column:
    """``value(items[i], ..., items[i + length - 1])`` for each start of a whole run."""
    last = F.size(items) - length
    starts = F.when(last < 0, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
    return F.transform(starts, lambda i: value(*[F.get(items, i + k) for k in range(length)]))


def with_text(docs: DataFrame, columns: list[str], text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``columns`` of a table whose texts were changed, with the length made right if there is one."""
    new = F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias(length_col)
    return docs.select(*[new if c == length_col else F.col(f"`{c}`") for c in columns])
