"""Row-set comparison of a Spark result with a DuckDB result, tolerant of float summation order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None).value // 1000 if v.tzinfo else v.value // 1000
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT:
                row.append(None)
            elif isinstance(v, float) and math.isnan(v):
                row.append(None)
            else:
                row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, empty when equal."""
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    problems = []
    if len(ls) != len(rs):
        problems.append(f"row counts differ: spark {len(ls)} vs oracle {len(rs)}")
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a!r}\n  oracle {b!r}")
            if len(problems) >= limit:
                break
    return problems
