"""Sales trends: monthly and quarterly totals, pivots, holidays and the monthly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions.dates import quarter_of_month, year_range
from decanter.operators import models, trends
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink

FIRST_YEAR, LAST_YEAR = trends.TREND_FIRST_YEAR, trends.TREND_LAST_YEAR
FORECAST_FIRST_YEAR, FORECAST_LAST_YEAR = 2013, 2023


def monthly_sales(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    return trends.monthly_sales(inputs.clean_sales(spark, base), first_year, last_year)


def quarterly_sales(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                    last_year: int = LAST_YEAR) -> DataFrame:
    return trends.quarterly_sales(inputs.clean_sales(spark, base), first_year, last_year)


def monthly_sales_pivot(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR) -> DataFrame:
    return trends.pivot_by_year(monthly_sales(spark, base, first_year, last_year), "month",
                                range(first_year, last_year + 1))


def quarterly_sales_pivot(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    return trends.pivot_by_year(quarterly_sales(spark, base, first_year, last_year), "quarter",
                                range(first_year, last_year + 1))


def _sales_of(spark: SparkSession, base: str, first_year: int, last_year: int) -> DataFrame:
    return inputs.clean_sales(spark, base).where(year_range("sale_date", first_year, last_year))


def _calendar(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return trends.holiday_calendar(trends.sales_years(sales, first_year, last_year))


def holiday_calendar(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                     last_year: int = LAST_YEAR) -> DataFrame:
    return _calendar(inputs.clean_sales(spark, base), first_year, last_year)


def _daily_sales(spark: SparkSession, base: str, first_year: int, last_year: int) -> DataFrame:
    """Dollars of each day of the years, stored: at most 366 rows a year."""
    return stored(_sales_of(spark, base, first_year, last_year)
                  .groupBy("sale_date").agg(F.sum("sale_dollars").alias("sale_dollars")), "daily-sales")


def tag_holiday_sales(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    sales = _sales_of(spark, base, first_year, last_year).select("invoice_id", "sale_date", "sale_dollars")
    return trends.tag_holidays(sales, _calendar(sales, first_year, last_year)).select(
        "invoice_id", "sale_date", "sale_dollars", "holiday")


def holiday_sales(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    sales = _daily_sales(spark, base, first_year, last_year)
    return trends.holiday_sales(trends.tag_holidays(sales, _calendar(sales, first_year, last_year)))


def holiday_sales_dense(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR) -> DataFrame:
    sales = _daily_sales(spark, base, first_year, last_year)
    calendar = _calendar(sales, first_year, last_year)
    return trends.holiday_sales_dense(trends.holiday_sales(trends.tag_holidays(sales, calendar)), calendar)


def sales_trend_report(spark: SparkSession, base: str, out_dir: str | None = None,
                       first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Monthly, quarterly and holiday totals as one table (kind, year, period, total_dollars).

    All three views add up the totals by day, so sales are read once.
    With ``out_dir``, writes the month and quarter pivots and the holiday totals
    sorted by year, then holiday.
    """
    sales = _daily_sales(spark, base, first_year, last_year)
    month = trends.monthly_sales(sales, first_year, last_year)
    quarter = trends.quarterly_sales(sales, first_year, last_year)
    hol = trends.holiday_sales(trends.tag_holidays(sales, _calendar(sales, first_year, last_year)))
    union = (month.select(F.lit("month").alias("kind"), "year",
                          F.col("month").cast("string").alias("period"), "total_dollars")
             .unionByName(quarter.select(F.lit("quarter").alias("kind"), "year",
                                         F.concat(F.lit("Q"), F.col("quarter").cast("string"))
                                         .alias("period"), "total_dollars"))
             .unionByName(hol.select(F.lit("holiday").alias("kind"), "year",
                                     F.col("holiday").alias("period"), "total_dollars")))
    if out_dir:
        years = range(first_year, last_year + 1)
        report_sink({"monthly_pivot": trends.pivot_by_year(month, "month", years),
                     "quarterly_pivot": trends.pivot_by_year(quarter, "quarter", years),
                     "holiday_totals": hol}, out_dir,
                    {"monthly_pivot": ["month"], "quarterly_pivot": ["quarter"],
                     "holiday_totals": ["year", "holiday"]})
    return union


def _monthly_series(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    monthly = trends.monthly_sales(sales, first_year, last_year)
    return monthly.select(F.col("year").cast("int").alias("year"),
                          F.col("month").cast("int").alias("month"),
                          quarter_of_month(F.col("month")).alias("quarter"), "total_dollars")


def monthly_holdout_split(spark: SparkSession, base: str, first_year: int = FORECAST_FIRST_YEAR,
                          last_year: int = FORECAST_LAST_YEAR) -> DataFrame:
    """Monthly series of the years with a seeded 80/20 split (exactly ceil(0.2 n) test months)."""
    series = _monthly_series(inputs.clean_sales(spark, base), first_year, last_year)
    return models.holdout_split(series, ["year", "month"]).select(
        "year", "month", "quarter", "total_dollars", "split")


def monthly_sales_forecast(spark: SparkSession, base: str, first_year: int = FORECAST_FIRST_YEAR,
                           last_year: int = FORECAST_LAST_YEAR, year: int = 2024, month: int = 12) -> DataFrame:
    """Random-forest forecast of monthly dollars: holdout scores and the month asked for."""
    split = monthly_holdout_split(spark, base, first_year, last_year)
    out = models.forecast_with_holdout(spark, split, ["year", "quarter", "month"], "total_dollars",
                                       {"year": year, "quarter": (month + 2) // 3, "month": month})
    return out.withColumnRenamed("forecast", f"forecast_{year}_{month:02}")
