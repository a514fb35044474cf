"""Summary statistics of clean sales: date extent, typed describe, pack sizes, sampling.

Each summary is one aggregation over the sales (partial aggregates are combined
map-side), followed by an unpivot of its single result row into one row per
measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.selection import exact_percentiles

# The numeric measures of a clean sales line.
SALES_MEASURES = ("pack", "bottle_ml", "bottle_cost", "bottle_retail", "bottles_sold",
                  "sale_dollars", "volume_liters")
PRICE_MEASURES = ("bottle_cost", "bottle_retail", "bottle_ml")


def date_extent(sales: DataFrame, column: str = "sale_date") -> DataFrame:
    return sales.agg(F.min(column).alias("earliest_date"), F.max(column).alias("latest_date"))


def unpivot_row(row_df: DataFrame, measures: Sequence[str], fields: Sequence[str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Turn one wide row with columns ``<measure>__<field>`` into one row per measure."""
    items = [F.struct(F.lit(m).alias("measure"),
                      *[F.col(f"{m}__{f}").alias(f) for f in fields]) for m in measures]
    exploded = row_df.select(*keep, F.explode(F.array(*items)).alias("_m"))
    return exploded.select(F.col("_m.measure").alias("measure"),
                           *[F.col(f"_m.{f}").alias(f) for f in fields], *keep)


def _describe_aggs(m: str) -> list[Column]:
    c = F.col(m).cast("double")
    return [F.count(c).alias(f"{m}__n"), F.avg(c).alias(f"{m}__mean"),
            F.stddev_samp(c).alias(f"{m}__stddev"), F.min(c).alias(f"{m}__min_value"),
            F.max(c).alias(f"{m}__max_value")]


def describe_columns(df: DataFrame, measures: Sequence[str] = SALES_MEASURES) -> DataFrame:
    """n, mean, sample stddev, min and max (as double) per measure; typed, not text."""
    aggs = [a for m in measures for a in _describe_aggs(m)]
    row = df.agg(*aggs)
    return unpivot_row(row, measures, ["n", "mean", "stddev", "min_value", "max_value"])


def sales_profile(sales: DataFrame, measures: Sequence[str] = SALES_MEASURES) -> DataFrame:
    """describe_columns plus the date extent on every row, from one aggregation."""
    aggs = [a for m in measures for a in _describe_aggs(m)]
    row = sales.agg(*aggs, F.min("sale_date").alias("earliest_date"),
                    F.max("sale_date").alias("latest_date"))
    return unpivot_row(row, measures, ["n", "mean", "stddev", "min_value", "max_value"],
                       keep=["earliest_date", "latest_date"])


def describe_quartiles(df: DataFrame, measures: Sequence[str] = PRICE_MEASURES) -> DataFrame:
    """describe_columns plus exact interpolated 25th, 50th and 75th percentiles."""
    quartiles = exact_percentiles(df, measures, (0.25, 0.5, 0.75))
    row = df.agg(*[a for m in measures for a in _describe_aggs(m)]).withColumns(
        {f"{m}__{name}": F.lit(value).cast("double") for m in measures
         for name, value in zip(("p25", "p50", "p75"), quartiles[m])})
    return unpivot_row(row, measures, ["n", "mean", "stddev", "min_value", "p25", "p50", "p75",
                                       "max_value"])


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Row count per value, NULL included; column ``n``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def frequent_values(freq: DataFrame, column: str, min_share: float = 0.001) -> DataFrame:
    """Values whose count is at least ``min_share`` of all rows (inclusive), with share.

    The total comes from a window over the frequency table, which has one row per
    distinct value (small), not one per line.
    """
    total = F.sum("n").over(Window.partitionBy())
    with_total = freq.withColumn("_total", total)
    return (with_total.where(F.col("n") >= F.lit(min_share) * F.col("_total"))
            .select(column, "n", (F.col("n") / F.col("_total")).alias("share")))


def modal_value(freq: DataFrame, column: str) -> DataFrame:
    """The value with the largest count; ties to the smallest non-NULL value."""
    return (freq.orderBy(F.desc("n"), F.asc_nulls_last(column)).limit(1)
            .select(column, "n"))


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: str | None = None
                ) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key`` the decision is a seeded hash of the key (independent of
    partitioning and row order); without it Spark's seeded sampler is used,
    which repeats only for the same partitioning.
    """
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample decided by a seeded hash of the key.

    The decision depends only on (key, seed), so reruns, other partitionings and
    other row orders keep the same rows. The hash's top 53 bits give a uniform
    number in [0, 1).
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
