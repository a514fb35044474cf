"""Report jobs write their named result tables and return the main rows."""

from __future__ import annotations

import os

from decanter.plans import (correlation, distribution, inputs, popularity,
                             trends)


def _tables(path):
    return sorted(d for d in os.listdir(path) if not d.startswith((".", "_")))


def _read(spark, table):
    names = [name for _, _, files in os.walk(table) for name in files]
    if any(name.endswith(".parquet") for name in names):
        return spark.read.parquet(table)
    return spark.read.option("header", True).csv(table)


def test_report_tables_hold_the_results_of_their_jobs(spark, small_dir, tmp_path):
    distribution.distribution_report(spark, small_dir, out_dir=str(tmp_path / "dist"))
    bins = spark.read.option("header", True).csv(str(tmp_path / "dist/histogram_bins")).collect()
    expected = distribution.price_density_histogram(spark, small_dir).collect()
    assert {(r.measure, int(r.bin)): int(r.n) for r in bins} == {(r.measure, r.bin): r.n for r in expected}

    trends.sales_trend_report(spark, small_dir, out_dir=str(tmp_path / "trend"), first_year=2015, last_year=2016)
    rows = spark.read.option("header", True).csv(str(tmp_path / "trend/monthly_pivot"))
    assert rows.columns == ["month", "y2015", "y2016"]
    written = {(int(r.month), y): float(r[f"y{y}"]) for r in rows.collect() for y in (2015, 2016)}
    sales = inputs.clean_sales(spark, small_dir).select("sale_date", "sale_dollars").collect()
    for (month, year), dollars in written.items():
        total = sum(r.sale_dollars for r in sales if (r.sale_date.month, r.sale_date.year) == (month, year))
        assert abs(total - dollars) < 0.01
    assert len(written) == 24


def test_popularity_tables_round_trip_sorted(spark, small_dir, tmp_path):
    out = str(tmp_path / "pop")
    ranked = popularity.popularity_report(spark, small_dir, out_dir=out)
    back = spark.read.option("header", True).csv(f"{out}/top_vendors").collect()
    assert [int(r["rank"]) for r in back] == list(range(1, len(back) + 1))
    assert len(back) == ranked.where("ranking = 'vendor'").count()


def test_correlation_report_writes_importances(spark, small_dir, tmp_path):
    out = str(tmp_path / "corr")
    correlation.correlation_report(spark, small_dir, out_dir=out)
    rows = spark.read.option("header", True).csv(f"{out}/feature_importances").collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["year"], []).append(float(r["importance"]))
    assert by_year and all(abs(sum(v) - 1) < 1e-9 for v in by_year.values())
