"""Item and pack trends, city-by-item totals and the leading-city product mix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.dates import in_years
from decanter.functions.numeric import ratio
from decanter.functions.text import canonicalize_label
from decanter.operators.joins import join_fixed
from decanter.operators.rankings import entity_totals, top_n_per_group

TREND_YEARS = (2013, 2017, 2021)
# Leading brands followed month by month (item descriptions as sold).
TREND_ITEMS = ("EMBERLY CINNAMON WHISKY", "NORTHGATE CANADIAN", "PRAIRIE HAWK VODKA",
               "BARLOW VODKA", "ROYAL CREST", "EMBERLY CINNAMON")
# Every description of the cinnamon whisky family is reported under one name.
ITEM_ALIASES = {"%EMBERLY%": "EMBERLY CINNAMON WHISKY"}
TREND_PACKS = (6, 12, 48)


def item_monthly_trend(sales: DataFrame, years: Sequence[int] = TREND_YEARS,
                       items: Sequence[str] = TREND_ITEMS,
                       aliases: Mapping[str, str] = ITEM_ALIASES) -> DataFrame:
    """Bottles per (year, month, item) for the given items after relabelling aliases."""
    labelled = sales.where(in_years("sale_date", years)).select(
        "sale_date", "bottles_sold",
        canonicalize_label("item_name", aliases).alias("item_name"))
    return (labelled.where(F.col("item_name").isin(list(items)))
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                     "item_name")
            .agg(F.sum("bottles_sold").cast("long").alias("total_bottles")))


def pack_monthly_trend(sales: DataFrame, years: Sequence[int] = TREND_YEARS,
                       packs: Sequence[int] = TREND_PACKS) -> DataFrame:
    """Bottles per (year, month, pack) for the given pack sizes."""
    return (sales.where(in_years("sale_date", years) & F.col("pack").isin(list(packs)))
            .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                     "pack")
            .agg(F.sum("bottles_sold").cast("long").alias("total_bottles")))


def city_item_totals(sales: DataFrame) -> DataFrame:
    """Bottles for every (city, item_name) pair, NULL forming its own value."""
    return (sales.groupBy("city", "item_name")
            .agg(F.sum("bottles_sold").cast("long").alias("total_bottles")))


def top_items_per_city(totals: DataFrame, n: int = 5) -> DataFrame:
    named = totals.where(F.col("city").isNotNull() & F.col("item_name").isNotNull())
    return (top_n_per_group(named, ["city"], "item_name", "total_bottles", n)
            .select("city", "rank", "item_name", "total_bottles"))


def item_share_of_city(totals: DataFrame) -> DataFrame:
    named = totals.where(F.col("city").isNotNull() & F.col("item_name").isNotNull())
    city = named.groupBy("city").agg(F.sum("total_bottles").cast("long").alias("city_total"))
    joined = named.join(city, "city", "inner")
    return joined.select(
        "city", "item_name", "total_bottles", "city_total",
        (100.0 * F.try_divide(F.col("total_bottles").cast("double"),
                              F.col("city_total").cast("double"))).alias("share_pct"))


def city_mix_with_others(sales_or_totals: DataFrame, n_items: int = 10, n_cities: int = 6,
                         n: int = 5, from_totals: bool = False) -> DataFrame:
    """Per leading city: its n best of the leading items plus an 'Others' row.

    Leading items and cities are ranked by bottles over all lines. Everything is
    derived from the (city, item) totals, so the sales are aggregated once.
    """
    totals = sales_or_totals if from_totals else city_item_totals(sales_or_totals)
    top_items = (entity_totals_from(totals, "item_name")
                 .orderBy(F.desc("total_bottles"), F.asc("item_name")).limit(n_items)
                 .select("item_name"))
    top_cities = (entity_totals_from(totals, "city")
                  .orderBy(F.desc("total_bottles"), F.asc("city")).limit(n_cities)
                  .select("city"))
    kept = join_fixed(join_fixed(totals, top_items, "item_name", "left_semi"),
                      top_cities, "city", "left_semi")
    ranked = top_n_per_group(kept, ["city"], "item_name", "total_bottles", n=None)
    labelled = ranked.select(
        "city",
        F.when(F.col("rank") <= n, F.col("item_name")).otherwise(F.lit("Others")).alias("item_name"),
        "total_bottles")
    mix = labelled.groupBy("city", "item_name").agg(F.sum("total_bottles").cast("long")
                                                    .alias("total_bottles"))
    mix = mix.where((F.col("item_name") != "Others") | (F.col("total_bottles") > 0))
    city_total = kept.groupBy("city").agg(F.sum("total_bottles").alias("city_total"))
    return mix.join(city_total, "city").select(
        "city", "item_name", "total_bottles",
        (100.0 * F.try_divide(F.col("total_bottles").cast("double"),
                              F.col("city_total").cast("double"))).alias("share_pct"))


def entity_totals_from(totals: DataFrame, key: str) -> DataFrame:
    """Re-aggregate (city, item) totals to one key, NULL keys left out."""
    return (totals.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("total_bottles").alias("total_bottles")))


def category_price_trends(sales: DataFrame) -> DataFrame:
    """Per category and year: bottles, mean shelf price and cost weighted by bottles, and markup.

    ``price_ratio`` is the price change of the items sold both this year and the one before,
    at this year's bottles. Lines are totalled by item and year first; all else reads these totals.
    """
    bottles = F.col("bottles_sold")
    items = sales.dropna(subset=["category_name", "item_id", "bottle_cost", "bottle_retail"]).groupBy(
        "category_name", "item_id", F.year("sale_date").alias("year")).agg(
        F.sum(bottles).alias("bottles"), F.sum(bottles * F.col("bottle_retail")).alias("retail"),
        F.sum(bottles * F.col("bottle_cost")).alias("cost"))
    before = F.lag(F.struct("year", ratio("retail", "bottles").alias("price"))).over(
        Window.partitionBy("category_name", "item_id").orderBy("year"))
    items = items.withColumn("before", before).withColumn(
        "old_price", F.when(F.col("before.year") == F.col("year") - 1, F.col("before.price")))
    totals = items.groupBy("category_name", "year").agg(
        F.sum("bottles").cast("long").alias("total_bottles"), F.sum("retail").alias("retail"),
        F.sum("cost").alias("cost"), F.sum(F.when(F.col("old_price").isNotNull(), F.col("retail"))).alias("new"),
        F.sum(F.col("bottles") * F.col("old_price")).alias("old"))
    return totals.select(
        "category_name", "year", "total_bottles", ratio("retail", "total_bottles").alias("mean_retail"),
        ratio("cost", "total_bottles").alias("mean_cost"), ratio("retail", "cost").alias("markup"),
        ratio("new", "old").alias("price_ratio"))


__all__ = ["category_price_trends", "item_monthly_trend", "pack_monthly_trend", "city_item_totals",
           "top_items_per_city", "item_share_of_city", "city_mix_with_others",
           "entity_totals", "entity_totals_from"]
