"""Leading vendors, items, stores and cities by bottles sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import rankings
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink


def top_vendors(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_vendors(inputs.clean_sales(spark, base))


def top_items(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_items(inputs.clean_sales(spark, base))


def top_stores(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_stores(inputs.clean_sales(spark, base))


def top_cities(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_cities(inputs.clean_sales(spark, base))


def popularity_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All four top-10 rankings from one pass; with ``out_dir`` each is written as a
    named result table sorted by rank."""
    ranked = rankings.popularity_rankings(inputs.clean_sales(spark, base))
    if out_dir:
        ranked = stored(ranked, "rankings")
        names = {"vendor": "top_vendors", "item": "top_items", "store": "top_stores",
                 "city": "top_cities"}
        tables = {names[label]: ranked.where(F.col("ranking") == label).drop("ranking")
                  for label, _ in rankings.POPULARITY_RANKINGS}
        report_sink(tables, out_dir, {name: ["rank"] for name in tables})
    return ranked
