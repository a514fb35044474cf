"""Text normalisation helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """NULL, empty, or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_present(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")


def normalize_text(c, case: str = "lower") -> Column:
    """Trim surrounding spaces and change case: 'lower', 'upper' or 'title'."""
    c = F.trim(_col(c))
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    if case == "title":
        return title_case(c)
    raise ValueError(f"unknown case {case!r}")


def title_case(c) -> Column:
    """Title case that also capitalises after an apostrophe (O'Dell, not O'dell)."""
    c = _col(c)
    parts = F.split(F.initcap(c), "'")
    return F.array_join(
        F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            F.concat(F.upper(F.substring(p, 1, 1)), F.substr(p, F.lit(2))))), "'")


def address_key(address, city, suffix: str) -> Column:
    """Gazetteer query text ``ADDRESS, CITY, <suffix>``; NULL when a part is NULL."""
    return F.concat(_col(address), F.lit(", "), _col(city), F.lit(", " + suffix))


def canonicalize_label(c, rules: Mapping[str, str]) -> Column:
    """Map every value matching a case-sensitive LIKE pattern to one label.

    ``rules`` maps pattern -> label; the first matching pattern wins.
    """
    c = _col(c)
    expr = None
    for pattern, label in rules.items():
        expr = (F.when(c.like(pattern), F.lit(label)) if expr is None
                else expr.when(c.like(pattern), F.lit(label)))
    return c if expr is None else expr.otherwise(c)
