"""Comparing a Spark result with an expected pandas frame, as unordered rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

PROJECT_TABLES = ("invoice_lines", "gazetteer", "pois", "county_boundaries",
                  "county_population", "vandalism_counts")


def register_tables(con, base: str, names=PROJECT_TABLES) -> None:
    """Register each Parquet table of ``base`` as a DuckDB view under its own name."""
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS "
                    f"SELECT * FROM read_parquet('{base}/{name}.parquet')")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (3, str(v)) if isinstance(v, (tuple, dict)) else
                 (1, round(v, 6)) if isinstance(v, float) else
                 (1, v) if isinstance(v, (int, bool)) else (2, str(v)) for v in row)


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rtol, atol) for k in a)
    return a == b


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6,
               atol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two frames compared as multisets of rows (column order ignored)."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    cols = list(expected.columns)
    a, e = sorted(_rows(actual, cols), key=_sort_key), sorted(_rows(expected, cols), key=_sort_key)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs expected {len(e)}")
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rtol, atol) for x, y in zip(ra, re_)):
            problems.append(f"row {ra} vs expected {re_}")
            if len(problems) >= limit:
                break
    return problems
