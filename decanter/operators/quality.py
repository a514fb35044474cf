"""Data-quality reports on clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.dates import parse_date


def name_changes(sales: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Numbers seen under more than one name, one row per (number, name).

    Rankings group by name, so a renamed store or vendor appears as two entries;
    this report lists such numbers with each name's first and last sale date,
    lines, bottles and dollars. The window runs over the (number, name) totals,
    which hold a handful of rows per number.
    """
    per_name = (sales.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
                .groupBy(id_col, name_col)
                .agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
                     F.count(F.lit(1)).alias("n_lines"),
                     F.sum("bottles_sold").cast("long").alias("total_bottles"),
                     F.sum("sale_dollars").alias("total_dollars")))
    n_names = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return (per_name.withColumn("n_names", n_names).where(F.col("n_names") > 1)
            .select(id_col, name_col, "n_names", "first_date", "last_date", "n_lines",
                    "total_bottles", "total_dollars"))


def unlocated_lines_by_county(located: DataFrame) -> DataFrame:
    """Lines still without a location after filling, per upper-cased county and sale year.

    Shows where the table of geocoder answers needs entries. Counts every raw line
    (repeats included); lines with an unreadable date fall in year NULL.
    """
    missing = located.where(F.col("store_location").isNull())
    return (missing.groupBy(F.upper("county").alias("county"),
                            F.year(parse_date("sale_date")).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("store_name").alias("n_stores")))
