"""General table operations the studies compose: projection, filters, defaults, sorting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.dates import in_years, year_range


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename old -> new."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_positive(df: DataFrame, cols: Sequence[str] = ("sale_dollars", "bottles_sold")) -> DataFrame:
    """Rows whose listed columns are all above zero; NULL fails."""
    return df.where(reduce(lambda a, b: a & b,
                           [F.coalesce(F.col(c) > 0, F.lit(False)) for c in cols]))


def filter_nulls(df: DataFrame, cols: Sequence[str], keep: str = "complete") -> DataFrame:
    """``keep='complete'``: rows with every column present; ``'missing'``: rows missing one."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    if keep == "complete":
        return df.where(present)
    if keep == "missing":
        return df.where(~present)
    raise ValueError(f"unknown keep {keep!r}")


def filter_years(df: DataFrame, years, column: str = "sale_date") -> DataFrame:
    """One year, an inclusive (first, last) range, or a list of years, as date ranges."""
    if isinstance(years, int):
        return df.where(year_range(column, years, years))
    if isinstance(years, tuple) and len(years) == 2:
        return df.where(year_range(column, years[0], years[1]))
    return df.where(in_years(column, years))


def filter_values(df: DataFrame, column: str, values, ignore_case: bool = False) -> DataFrame:
    """Equality or IN-list, optionally comparing lower-cased text."""
    values = [values] if isinstance(values, (str, int, float)) else list(values)
    if ignore_case:
        return df.where(F.lower(F.col(column)).isin([str(v).lower() for v in values]))
    return df.where(F.col(column).isin(values))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types with ``try_cast``: unreadable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Constant default per column for NULL values."""
    return df.na.fill(dict(defaults))


def sort_limit(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Ascending multi-key sort, optionally the first ``n`` rows (a distributed top-n)."""
    out = df.orderBy(*keys)
    return out.limit(n) if n is not None else out
