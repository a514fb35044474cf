"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-date spellings: (shape that must match the whole text, parse pattern).
# US month/day/year, ISO year-month-day, and year/month/day with 1-2 digit parts.
SALE_DATE_FORMATS = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=SALE_DATE_FORMATS) -> Column:
    """Parse text to a date using the first format whose shape matches the whole text.

    Text of no listed shape, blanks, NULL and impossible calendar dates
    (``2019-02-30``, month 13) give NULL; nothing raises.
    """
    c = _col(c)
    expr = None
    for shape, pattern in formats:
        branch_value = F.try_to_date(c, pattern)
        expr = (F.when(c.rlike(shape), branch_value) if expr is None
                else expr.when(c.rlike(shape), branch_value))
    return expr


def quarter_of_month(month) -> Column:
    """Calendar quarter 1-4 of a month number: (month - 1) div 3 + 1."""
    return (F.floor((_col(month) - 1) / 3) + 1).cast("int")


def year_range(date_col, first_year: int, last_year: int) -> Column:
    """Inclusive year range as a date-range predicate, so Parquet statistics can prune."""
    d = _col(date_col)
    return (d >= F.lit(f"{first_year:04d}-01-01").cast("date")) & \
           (d <= F.lit(f"{last_year:04d}-12-31").cast("date"))


def in_years(date_col, years) -> Column:
    """True when the date's year is one of ``years`` (OR of date ranges)."""
    years = list(years)
    pred = None
    for y in years:
        p = year_range(date_col, y, y)
        pred = p if pred is None else (pred | p)
    return pred if pred is not None else F.lit(False)


def tenure_years(first_col, last_col) -> Column:
    """Whole years between two dates: days / 365 rounded half up (182 days -> 0, 183 -> 1)."""
    return F.round(F.datediff(_col(last_col), _col(first_col)) / F.lit(365.0)).cast("int")
