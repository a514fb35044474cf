"""Numeric helpers: safe ratios and labelled buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, scale: float = 1.0) -> Column:
    """num / den / scale as double; NULL for a zero or NULL denominator."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return value if scale == 1.0 else value / F.lit(float(scale))


def bucketize(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed interval (edges[i], edges[i+1]] holding the value.

    Values outside every interval, and NULL, give NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_bin(c, lo, hi, n_bins: int) -> Column:
    """Bin number 0..n_bins-1 of [lo + i w, lo + (i+1) w) with w = (hi - lo) / n_bins.

    The top edge ``hi`` joins the last bin; values outside [lo, hi] and NULL give
    NULL. ``lo`` and ``hi`` may be columns (per-group bounds).
    """
    c = _col(c)
    lo = F.lit(float(lo)) if isinstance(lo, (int, float)) else _col(lo)
    hi = F.lit(float(hi)) if isinstance(hi, (int, float)) else _col(hi)
    width = (hi - lo) / F.lit(float(n_bins))
    raw = F.floor(F.try_divide(c - lo, width)).cast("int")
    return F.when((c >= lo) & (c <= hi), F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1)))
