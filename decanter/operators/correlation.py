"""Yearly Pearson correlation matrices and per-year standardisation of model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.dates import in_years
from decanter.operators.joins import join_fixed

CORRELATION_COLUMNS = ("bottles_sold", "bottle_retail", "pack", "bottle_ml", "sale_dollars")
CORRELATION_YEARS = (2018, 2020, 2022)
IMPORTANCE_FEATURES = ("bottle_retail", "pack", "bottle_ml", "bottles_sold")
IMPORTANCE_LABEL = "sale_dollars"


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def correlation_by_year(sales: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS,
                        years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` per year, diagonal included.

    One grouped aggregation computes every variance and covariance (numerically
    stable streaming moments). r is NULL when a column is constant or fewer than
    two rows remain.
    """
    cols = list(cols)
    df = complete_rows(sales.where(in_years("sale_date", years)), cols + ["sale_date"])
    df = df.select(F.year("sale_date").alias("year"), *[F.col(c).cast("double") for c in cols])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.var_samp(c).alias(f"_v_{c}") for c in cols]
    aggs += [F.covar_samp(a, b).alias(f"_c_{a}_{b}")
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    row = df.groupBy("year").agg(*aggs)
    items = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            va, vb = F.col(f"_v_{a}"), F.col(f"_v_{b}")
            ok = (F.col("_n") >= 2) & (va > 0) & (vb > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                cov = F.col(f"_c_{a}_{b}") if i < j else F.col(f"_c_{b}_{a}")
                r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb))))
            items.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    return (row.select("year", F.explode(F.array(*items)).alias("_p"))
            .select(F.col("year").cast("int").alias("year"), "_p.col_a", "_p.col_b", "_p.r"))


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("year",),
                prefix: str = "z_") -> DataFrame:
    """Adds z-scores with each group's mean and population stddev; 0 for a constant column.

    Group statistics (one row per group) are broadcast back to the rows.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    joined = join_fixed(df, stats, by, "inner")
    z = {f"{prefix}{c}": F.when(F.col(f"_sd_{c}") > 0,
                                (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
         .otherwise(F.lit(0.0)) for c in cols}
    return joined.withColumns(z).drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def standardized_features(sales: DataFrame, features: Sequence[str] = IMPORTANCE_FEATURES,
                          label: str = IMPORTANCE_LABEL,
                          years: Sequence[int] = CORRELATION_YEARS) -> DataFrame:
    """Per-year z-scores of the model inputs, one row per complete sales line."""
    df = complete_rows(sales.where(in_years("sale_date", years)), list(features) + [label])
    df = df.select("invoice_id", F.year("sale_date").alias("year"), *features, label)
    z = standardize(df, features)
    return z.select("invoice_id", F.col("year").cast("int").alias("year"),
                    *[f"z_{c}" for c in features], F.col(label).cast("double").alias(label))
