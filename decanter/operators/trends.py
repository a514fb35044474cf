"""Monthly, quarterly and holiday sales, and year pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.dates import quarter_of_month, year_range
from decanter.operators.joins import join_fixed

TREND_FIRST_YEAR, TREND_LAST_YEAR = 2018, 2024

# The five holidays: name and how to find its date in year y.
HOLIDAYS = ("New Year", "Valentine's Day", "Halloween", "Thanksgiving", "Christmas")


def monthly_sales(sales: DataFrame, first_year: int = TREND_FIRST_YEAR,
                  last_year: int = TREND_LAST_YEAR) -> DataFrame:
    """Dollars per (year, month) with at least one line in the year range."""
    return (sales.where(year_range("sale_date", first_year, last_year))
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.sum("sale_dollars").alias("total_dollars")))


def quarterly_sales(sales: DataFrame, first_year: int = TREND_FIRST_YEAR,
                    last_year: int = TREND_LAST_YEAR) -> DataFrame:
    """Dollars per (year, calendar quarter)."""
    return (sales.where(year_range("sale_date", first_year, last_year))
            .groupBy(F.year("sale_date").alias("year"),
                     quarter_of_month(F.month("sale_date")).alias("quarter"))
            .agg(F.sum("sale_dollars").alias("total_dollars")))


def pivot_by_year(totals: DataFrame, period: str, years: Sequence[int],
                  value: str = "total_dollars") -> DataFrame:
    """Period rows by year columns ``y<year>``; missing cells are 0.

    The year list is explicit, so Spark does not run a job to discover it.
    """
    years = list(years)
    wide = totals.groupBy(period).pivot("year", years).agg(F.sum(value))
    return wide.select(F.col(period), *[F.coalesce(F.col(str(y)), F.lit(0.0)).alias(f"y{y}")
                                        for y in years])


def holiday_calendar(years: DataFrame, radius: int = 3) -> DataFrame:
    """Days within ``radius`` of each holiday for every year of a one-column ``year`` table.

    Output: calendar_year, holiday, offset, day. New Year windows reach into
    December of the previous year. Thanksgiving is the fourth Thursday of
    November: the first Thursday after October 31, plus three weeks.
    """
    y = F.col("calendar_year")
    def holiday(name, date):
        return F.struct(F.lit(name).alias("holiday"), date.alias("d"))
    dates = F.array(
        holiday(HOLIDAYS[0], F.make_date(y, F.lit(1), F.lit(1))),
        holiday(HOLIDAYS[1], F.make_date(y, F.lit(2), F.lit(14))),
        holiday(HOLIDAYS[2], F.make_date(y, F.lit(10), F.lit(31))),
        holiday(HOLIDAYS[3], F.date_add(F.next_day(F.make_date(y, F.lit(10), F.lit(31)), "Thu"), 21)),
        holiday(HOLIDAYS[4], F.make_date(y, F.lit(12), F.lit(25))),
    )
    per_year = years.select(F.col("year").cast("int").alias("calendar_year")).distinct()
    h = per_year.select("calendar_year", F.explode(dates).alias("h"))
    days = h.select("calendar_year", F.col("h.holiday").alias("holiday"), F.col("h.d").alias("d"),
                    F.explode(F.sequence(F.lit(-radius), F.lit(radius))).alias("offset"))
    return days.select("calendar_year", "holiday", F.col("offset").cast("int").alias("offset"),
                       F.date_add(F.col("d"), F.col("offset")).alias("day"))


def sales_years(sales: DataFrame, first_year: int = TREND_FIRST_YEAR,
                last_year: int = TREND_LAST_YEAR) -> DataFrame:
    """Distinct sale years in range (a tiny aggregate)."""
    return (sales.where(year_range("sale_date", first_year, last_year))
            .select(F.year("sale_date").alias("year")).distinct())


def tag_holidays(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``holiday``: the holiday whose window contains the sale date, else NULL.

    The calendar has 35 rows per year of a bounded year range, so it is
    broadcast; when windows overlap (radius 4 and more) the nearest holiday wins.
    """
    cal = calendar.select(F.col("day").alias("sale_date"), "holiday", F.abs("offset").alias("_d"))
    nearest = (cal.groupBy("sale_date").agg(F.min_by("holiday", F.struct("_d", "holiday"))
                                              .alias("holiday")))
    return join_fixed(sales, nearest, "sale_date", "left")


def holiday_sales(tagged: DataFrame) -> DataFrame:
    """Dollars per (holiday, year of the sale date) over tagged lines."""
    return (tagged.where(F.col("holiday").isNotNull())
            .groupBy("holiday", F.year("sale_date").alias("year"))
            .agg(F.sum("sale_dollars").alias("total_dollars")))


def holiday_sales_dense(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every (holiday, calendar year) pair with its total, 0 where there is none."""
    pairs = calendar.select("holiday", F.col("calendar_year").alias("year")).distinct()
    return (pairs.join(totals, ["holiday", "year"], "left")
            .select("holiday", "year",
                    F.coalesce(F.col("total_dollars"), F.lit(0.0)).alias("total_dollars")))
