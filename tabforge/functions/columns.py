"""Column helpers: type families, missing-value tests and name quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """Column reference that is safe for names holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def is_string_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(name: str, dt: T.DataType) -> Column:
    """True where the value is null, or NaN in a floating column."""
    c = q(name)
    if is_float_type(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, dt: T.DataType) -> Column:
    return ~missing(name, dt)


def as_double_or_null(name: str, dt: T.DataType) -> Column:
    """The value as a double, with NaN turned into null."""
    c = q(name)
    if is_float_type(dt):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return c.cast("double")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_string_type(f.dataType) and f.name not in skip]


def check_unambiguous_names(df: DataFrame) -> None:
    """Reject names that differ only by case, which Spark cannot tell apart."""
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen and seen[low] != name:
            raise ValueError(f"columns {seen[low]!r} and {name!r} differ only by case")
        seen[low] = name
