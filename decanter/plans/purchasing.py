"""Purchasing studies: growth of counties, reorders, demand per item, and the totals behind dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import purchasing
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink, write_table


def sales_growth_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return purchasing.sales_growth_breakdown(inputs.clean_sales(spark, base))


def reorder_schedule(spark: SparkSession, base: str) -> DataFrame:
    return purchasing.reorder_schedule(inputs.clean_sales(spark, base))


def sales_cube(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The cube, written as a table: to ``out_dir``, or else to the shared folder."""
    cube = purchasing.sales_cube(inputs.clean_sales(spark, base))
    if out_dir is None:
        return stored(cube, "sales-cube")
    return spark.read.parquet(write_table(cube, f"{out_dir.rstrip('/')}/sales_cube"))


def item_demand_forecast(spark: SparkSession, base: str, out_dir: str | None = None, year: int = 2024) -> DataFrame:
    """With ``out_dir``, also writes the forecast's error beside that of repeating last year."""
    forecast = purchasing.item_demand_forecast(inputs.clean_sales(spark, base), year)
    if out_dir:
        report_sink({"forecast_errors": purchasing.forecast_errors(forecast)}, out_dir, {"forecast_errors": ["n_rows"]})
    return forecast
