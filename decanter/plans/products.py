"""Product trends, city-by-item totals and the leading-city mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import products
from decanter.operators.products import TREND_YEARS
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink


def item_monthly_trend(spark: SparkSession, base: str, years: Sequence[int] = TREND_YEARS) -> DataFrame:
    return products.item_monthly_trend(inputs.clean_sales(spark, base), years)


def pack_monthly_trend(spark: SparkSession, base: str, years: Sequence[int] = TREND_YEARS) -> DataFrame:
    return products.pack_monthly_trend(inputs.clean_sales(spark, base), years)


def city_item_totals(spark: SparkSession, base: str) -> DataFrame:
    return products.city_item_totals(inputs.clean_sales(spark, base))


def _stored_totals(spark: SparkSession, base: str) -> DataFrame:
    """City-by-item totals for jobs that read them several times."""
    return stored(city_item_totals(spark, base), "city-item-totals")


def top_items_per_city(spark: SparkSession, base: str) -> DataFrame:
    return products.top_items_per_city(city_item_totals(spark, base))


def item_share_of_city(spark: SparkSession, base: str) -> DataFrame:
    return products.item_share_of_city(_stored_totals(spark, base))


def city_mix_with_others(spark: SparkSession, base: str) -> DataFrame:
    return products.city_mix_with_others(_stored_totals(spark, base), from_totals=True)


def category_price_trends(spark: SparkSession, base: str) -> DataFrame:
    return products.category_price_trends(inputs.clean_sales(spark, base))


def product_trend_report(spark: SparkSession, base: str, out_dir: str | None = None,
                         years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """Item and pack trends as one table (series, year, month, label, total_bottles).

    With ``out_dir``, also writes the two trends, the city-by-item totals and the
    leading-city mix as named result tables.
    """
    sales = inputs.clean_sales(spark, base)
    items = products.item_monthly_trend(sales, years)
    packs = products.pack_monthly_trend(sales, years)
    union = (items.select(F.lit("item").alias("series"), "year", "month",
                          F.col("item_name").alias("label"), "total_bottles")
             .unionByName(packs.select(F.lit("pack").alias("series"), "year", "month",
                                       F.col("pack").cast("string").alias("label"),
                                       "total_bottles")))
    if out_dir:
        totals = _stored_totals(spark, base)
        report_sink({
            "item_monthly_trend": products.item_monthly_trend(sales, years),
            "pack_monthly_trend": products.pack_monthly_trend(sales, years),
            "city_item_totals": totals,
            "city_mix_with_others": products.city_mix_with_others(totals, from_totals=True),
        }, out_dir, {"item_monthly_trend": ["year", "month", "item_name"],
                     "pack_monthly_trend": ["year", "month", "pack"],
                     "city_item_totals": ["city", "item_name"],
                     "city_mix_with_others": ["city", "item_name"]})
    return union
