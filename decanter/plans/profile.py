"""Profile of clean sales: date extent, measure summaries, pack sizes, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import profile
from decanter.plans import inputs
from decanter.sources.sinks import report_sink


def date_extent(spark: SparkSession, base: str) -> DataFrame:
    return profile.date_extent(inputs.clean_sales(spark, base))


def describe_sales_columns(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_columns(inputs.clean_sales(spark, base))


def describe_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_quartiles(inputs.clean_sales(spark, base))


def pack_frequency(spark: SparkSession, base: str) -> DataFrame:
    return profile.frequency_table(inputs.clean_sales(spark, base), "pack")


def frequent_pack_sizes(spark: SparkSession, base: str, min_share: float = 0.001) -> DataFrame:
    return profile.frequent_values(pack_frequency(spark, base), "pack", min_share)


def modal_pack_size(spark: SparkSession, base: str) -> DataFrame:
    return profile.modal_value(frequent_pack_sizes(spark, base), "pack")


def sample_sales(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return profile.keyed_sample(inputs.clean_sales(spark, base), "invoice_id", fraction, seed)


def sales_profile_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Summary of the seven measures with the date extent; with ``out_dir`` written as a report."""
    report = profile.sales_profile(inputs.clean_sales(spark, base))
    if out_dir:
        report_sink({"sales_profile": report}, out_dir, {"sales_profile": ["measure"]})
    return report
