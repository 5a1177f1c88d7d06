"""Exact and approximate quantiles of numeric columns.

Quantiles use linear interpolation at the 0-based rank p·(n − 1) of the sorted
values. Each exact rank is found by bracketing: ``percentile_approx`` narrows
a value interval that must contain the rank, a count of the values below the
interval fixes the rank inside it, and the interval is narrowed again until it
holds at most ``BRACKET_LIMIT`` values, which one aggregate sorts. All ranks of
all columns share every pass over the table, each a plain aggregate with
partial aggregation, so no task ever holds a column and no values but the
wanted ones reach the driver.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import as_double_or_null

BRACKET_LIMIT = 100_000
APPROX_ACCURACY = 10_000
# Largest accuracy handed to percentile_approx (an int argument).
MAX_ACCURACY = 1 << 30


def _values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns as doubles, NaN turned into null, under positional aliases."""
    return df.select(*[as_double_or_null(c, df.schema[c].dataType).alias(f"v{i}") for i, c in enumerate(cols)])


def value_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Number of values that are neither null nor NaN, per column."""
    if not cols:
        return {}
    vals = _values(df, cols)
    row = vals.agg(*[F.count(f"v{i}").alias(f"n{i}") for i in range(len(cols))]).collect()[0]
    return {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}


def _around(prob: float, n: int) -> tuple[int, int, float]:
    """The ranks below and above a quantile's position among n values, and how far it is between them."""
    position = prob * (n - 1)
    return math.floor(position), math.ceil(position), position - math.floor(position)


def _interpolate(lower: float, higher: float, part: float) -> float:
    return lower if part == 0 else (1 - part) * lower + part * higher


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    counts: dict[str, int] | None = None,
    bracket_limit: int = BRACKET_LIMIT,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles per column; None for a column with no value."""
    if counts is None:
        counts = value_counts(df, cols)
    filled = [c for c in cols if counts[c]]
    ranks = {(c, k) for c in filled for p in probs for k in _around(p, counts[c])[:2]}
    kth = kth_values(df, filled, counts, sorted(ranks), bracket_limit=bracket_limit)
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    for c in filled:
        places = [_around(p, counts[c]) for p in probs]
        out[c] = [_interpolate(kth[(c, lo)], kth[(c, hi)], part) for lo, hi, part in places]
    return out


def _picked(places: list[int], values: Column) -> Column:
    return F.array(*[F.get(values, at) for at in places])


def kth_values(
    df: DataFrame,
    cols: list[str],
    counts: dict[str, int],
    targets: list[tuple[str, int]],
    accuracy: int = APPROX_ACCURACY,
    bracket_limit: int = BRACKET_LIMIT,
) -> dict[tuple[str, int], float]:
    """The k-th smallest value (0-based) of each (column, k), by bracketing."""
    index = {c: i for i, c in enumerate(cols)}
    vals = _values(df, cols)
    # A bracket is an interval of values holding ``within`` values, ``below``
    # values lying under it; an open end excludes the value at that end.
    state = {
        t: {"lo": None, "hi": None, "lo_open": False, "hi_open": False, "below": 0, "within": counts[t[0]]}
        for t in targets
    }
    result: dict[tuple[str, int], float] = {}

    def in_bracket(t):
        b = state[t]
        v = F.col(f"v{index[t[0]]}")
        cond = v.isNotNull()
        if b["lo"] is not None:
            cond = cond & ((v > F.lit(b["lo"])) if b["lo_open"] else (v >= F.lit(b["lo"])))
        if b["hi"] is not None:
            cond = cond & ((v < F.lit(b["hi"])) if b["hi_open"] else (v <= F.lit(b["hi"])))
        return cond

    pending = list(targets)
    while pending:
        # Ranks in the same short bracket are read from one sorted list.
        short: dict[tuple, list] = {}
        for t in pending:
            if state[t]["within"] <= bracket_limit:
                short.setdefault((t[0], *state[t].values()), []).append(t)
        if short:
            picks = []
            for ts in short.values():
                values = F.array_sort(F.collect_list(F.when(in_bracket(ts[0]), F.col(f"v{index[ts[0][0]]}"))))
                places = [k - state[(c, k)]["below"] for c, k in ts]
                picks.append(F.transform(F.array(values), partial(_picked, places)))
            found = vals.agg(*[pick.alias(f"p{j}") for j, pick in enumerate(picks)]).first()
            for ts, values in zip(short.values(), found):
                result.update(zip(ts, values[0]))
        pending = [t for t in pending if t not in result]
        if not pending:
            break
        # Ranks in the same bracket are narrowed down by one sketch of its values.
        sketches: dict[tuple, list] = {}
        for t in pending:
            sketches.setdefault((t[0], *state[t].values()), []).append(t)
        aggs = []
        for ts in sketches.values():
            ends = []
            for t in ts:
                w = state[t]["within"]
                rel = t[1] - state[t]["below"]
                slack = 2.0 * w / accuracy + 1
                ends += [max(0.0, (rel - slack) / max(w - 1, 1)), min(1.0, (rel + slack) / max(w - 1, 1))]
            v = F.col(f"v{index[ts[0][0]]}")
            aggs.append(F.percentile_approx(F.when(in_bracket(ts[0]), v), F.lit(ends), accuracy))
        proposals = {}
        for ts, found in zip(sketches.values(), vals.agg(*aggs).first()):
            proposals.update(zip(ts, zip(found[::2], found[1::2])))
        counts_aggs = []
        for j, t in enumerate(pending):
            lo, hi = proposals[t]
            v = F.col(f"v{index[t[0]]}")
            old = in_bracket(t)
            counts_aggs += [
                F.count_if(old & (v < F.lit(lo))).alias(f"below{j}"),
                F.count_if(old & (v == F.lit(lo))).alias(f"atlo{j}"),
                F.count_if(old & (v > F.lit(lo)) & (v < F.lit(hi))).alias(f"inside{j}"),
                F.count_if(old & (v == F.lit(hi))).alias(f"athi{j}"),
            ]
        got = vals.agg(*counts_aggs).collect()[0]
        for j, t in enumerate(pending):
            lo, hi = proposals[t]
            k = t[1]
            below = state[t]["below"] + int(got[f"below{j}"])
            at_lo, inside, at_hi = int(got[f"atlo{j}"]), int(got[f"inside{j}"]), int(got[f"athi{j}"])
            # A value repeated across the rank is the answer however often it
            # repeats; otherwise the bracket shrinks to the values strictly
            # between the proposed ends, so every hit removes both ends.
            if below <= k < below + at_lo:
                result[t] = float(lo)
            elif lo != hi and below + at_lo <= k < below + at_lo + inside:
                state[t] = {"lo": lo, "hi": hi, "lo_open": True, "hi_open": True,
                            "below": below + at_lo, "within": inside}
            elif lo != hi and below + at_lo + inside <= k < below + at_lo + inside + at_hi:
                result[t] = float(hi)
        pending = [t for t in pending if t not in result]
        accuracy = min(accuracy * 2, MAX_ACCURACY)
    return result


def approx_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    counts: dict[str, int] | None = None,
    accuracy: int = APPROX_ACCURACY,
) -> dict[str, list[float | None]]:
    """Quantiles whose rank lies within n/accuracy of the exact rank, in one pass after the counts.

    Both ranks around each position are read, so that short columns, whose
    ranks the sketch knows exactly, get the exact quantile.
    """
    if counts is None:
        counts = value_counts(df, cols)
    filled = [c for c in cols if counts[c]]
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    if not filled:
        return out
    aggs = []
    for i, c in enumerate(filled):
        shares = [(k + 0.5) / counts[c] for p in probs for k in _around(p, counts[c])[:2]]
        aggs.append(F.percentile_approx(f"v{i}", F.lit(shares), accuracy).alias(f"p{i}"))
    row = _values(df, filled).agg(*aggs).first()
    for c, found in zip(filled, row):
        out[c] = [_interpolate(found[2 * j], found[2 * j + 1], _around(p, counts[c])[2]) for j, p in enumerate(probs)]
    return out
