"""Forest-based results have no SQL form; their properties are tested instead."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from decanter.operators import models
from decanter.plans import correlation, trends


def test_importances_sum_to_one_and_rank_signal_first(spark, small_dir):
    rows = correlation.feature_importance_by_year(spark, small_dir).collect()
    years = {r["year"] for r in rows}
    assert years
    for y in years:
        imp = {r["feature"]: r["importance"] for r in rows if r["year"] == y}
        assert set(imp) == {"bottle_retail", "pack", "bottle_ml", "bottles_sold"}
        assert all(0 <= v <= 1 for v in imp.values())
        assert abs(sum(imp.values()) - 1) < 1e-9
        assert max(imp, key=imp.get) in ("bottles_sold", "bottle_retail")


def test_planted_signal_ranks_first(spark):
    # Made-up rows: the label depends on feature a only.
    df = spark.range(400).select(
        F.lit(2020).alias("year"), (F.col("id") % 17).cast("double").alias("a"),
        (F.col("id") % 5).cast("double").alias("b")).withColumn("y", F.col("a") * 3.0)
    imp = models.importances_by_group(spark, df, "year", [2020], ["a", "b"], "y").collect()
    best = max(imp, key=lambda r: r["importance"])
    assert best["feature"] == "a"


def test_forecast_checks(spark, small_dir):
    r = trends.monthly_sales_forecast(spark, small_dir).collect()[0]
    series = trends.monthly_holdout_split(spark, small_dir)
    n = series.count()
    lo, hi = series.agg(F.min("total_dollars"), F.max("total_dollars")).collect()[0]
    assert r["n_months"] == n and r["n_test"] == math.ceil(0.2 * n - 1e-9)
    assert lo <= r["forecast_2024_12"] <= hi
    assert r["mse"] >= 0 and r["r2"] <= 1


def test_equal_rows_are_weighed_and_none_is_lost(spark):
    # Made-up rows: one value 100 times, one 3 times.
    df = spark.range(103).select(F.when(F.col("id") < 100, 1.0).otherwise(2.0).alias("a"), F.lit(5.0).alias("y"))
    rows = models.weigh_equal_rows(df, 16).groupBy("a").agg(F.count("*"), F.sum(models.WEIGHT)).collect()
    assert sorted(map(tuple, rows)) == [(1.0, 16, 100.0), (2.0, 3, 3.0)]
