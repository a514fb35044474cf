"""Data-quality reports: numbers that carry more than one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import quality
from decanter.plans import inputs


def store_name_changes(spark: SparkSession, base: str) -> DataFrame:
    """Store numbers seen under several store names, with each name's span and totals."""
    return quality.name_changes(inputs.clean_sales(spark, base), "store_id", "store_name")


def vendor_name_changes(spark: SparkSession, base: str) -> DataFrame:
    """Vendor numbers seen under several vendor names, with each name's span and totals."""
    return quality.name_changes(inputs.clean_sales(spark, base), "vendor_id", "vendor_name")


def unlocated_lines_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Lines left without a location after both filling steps, per county and year."""
    return quality.unlocated_lines_by_county(inputs.located_lines(spark, base))
