"""Results stated by an allowed error rather than exact rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from decanter.operators.profile import PRICE_MEASURES
from decanter.plans import distribution, inputs, profile, regional


def test_approx_percentiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    sales = inputs.clean_sales(spark, base)
    for r in distribution.approx_price_percentiles(spark, base).collect():
        col = F.col(r["measure"])
        values = sales.where(col.isNotNull())
        n = values.count()
        below = values.where(col < r["value"]).count()
        at_or_below = values.where(col <= r["value"]).count()
        assert below <= r["prob"] * n + 0.001 * n, r
        assert at_or_below >= r["prob"] * n - 0.001 * n, r
    assert {r["measure"] for r in distribution.approx_price_percentiles(spark, base).collect()} \
        == set(PRICE_MEASURES)


def test_approx_store_counts_close_to_exact(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r["county"]: r["n_stores"] for r in regional.county_summary(spark, base).collect()}
    approx = {r["county"]: r["approx_stores"] for r in
              regional.approx_county_store_counts(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for county, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[county] - n) <= allowed, county


def test_sample_size_and_stability(spark, data_root):
    base = f"{data_root}/sf0.01"
    clean = inputs.clean_sales(spark, base)
    sample = profile.sample_sales(spark, base)
    n, k = clean.count(), sample.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sample.join(clean, "invoice_id", "left_anti").count() == 0
    year = clean.where(F.year("sale_date") >= 2016)
    big = year.count()
    assert big >= 10000
    kept = sample.where(F.year("sale_date") >= 2016).count()
    assert abs(kept - 0.1 * big) <= 4 * math.sqrt(0.09 * big) + 1
    again = profile.sample_sales(spark, base)
    assert sample.exceptAll(again).count() == 0
