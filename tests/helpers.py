import datetime
import math


def norm(v, digits=9):
    """A comparable form of a value: doubles to ``digits`` significant digits."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(rows, digits=9):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def same_rows(got, want, rel=1e-7, abs_tol=1e-9):
    """Multiset equality with a float tolerance (sums add up in run-dependent order)."""
    a, b = rows_of(got, 6), rows_of(want, 6)
    if len(a) != len(b):
        return False
    full_a = sorted((tuple(norm(x, 17) for x in r) for r in got), key=lambda r: repr(tuple(norm(x, 6) for x in r)))
    full_b = sorted((tuple(norm(x, 17) for x in r) for r in want), key=lambda r: repr(tuple(norm(x, 6) for x in r)))
    for ra, rb in zip(full_a, full_b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True
