import datetime
import math


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(left, right, columns=None):
    """Compare two lists of tuples as multisets, doubles within a tolerance."""
    a = sorted([tuple(norm(v) for v in r) for r in left], key=sort_key)
    b = sorted([tuple(norm(v) for v in r) for r in right], key=sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for i, (p, q) in enumerate(zip(x, y)):
            name = columns[i] if columns else i
            assert same_value(p, q), f"column {name}: {p!r} != {q!r} in {x[:3]}"
