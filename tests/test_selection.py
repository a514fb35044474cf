"""Exact selection and percentiles against sorted lists (all values are made up)."""

from __future__ import annotations

import numpy as np
import pytest

from decanter.operators import distribution, models, selection
from decanter.plans import regional, trends


@pytest.mark.parametrize("case", ["distinct", "heavy", "skewed"])
def test_ranks_equal_a_sorted_list_in_bounded_memory(spark, monkeypatch, case):
    monkeypatch.setattr(selection, "MAX_SORTED", 40)
    monkeypatch.setattr(selection, "GRID", 10)
    random = np.random.default_rng(7)
    values = {"distinct": random.permutation(30_000) / 7, "skewed": np.exp(random.normal(size=20_000) * 30),
              "heavy": np.concatenate([np.full(9000, 9.99), np.full(9000, 10.49), 10 + random.random(2000) / 4])}[case]
    df = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)] * 5, "v double, none double").repartition(4)
    order, ranks = np.sort(values), [0, 1, 8999, 9000, 10_999, 11_000, len(values) - 1]
    assert selection.kth_smallest(df, {"v": ranks}) == {("v", r): order[r] for r in ranks}
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    found = selection.exact_percentiles(df, ["v", "none"], probs)
    np.testing.assert_allclose(found["v"], np.quantile(values, probs), rtol=1e-12)
    assert found["none"] == [None] * 5


def test_no_rows_have_no_percentiles(spark):
    rows = distribution.percentiles(spark.createDataFrame([], "a double"), ["a"], [0.5]).collect()
    assert [tuple(r) for r in rows] == [("a", 0.5, None)]


@pytest.mark.parametrize("rows", [0, 1, 7, 50])
def test_split_sizes_are_exact_even_with_equal_keys(spark, rows):
    table = spark.createDataFrame([(i // 40,) for i in range(rows)], "key int")
    split = [r.split for r in models.holdout_split(table, ["key"]).collect()]
    assert len(split) == rows and split.count("test") == -(-rows // 5)


def test_studies_of_other_years(spark, small_dir):
    ten, one = (regional.county_summary(spark, small_dir, years).toPandas().set_index("county")
                for years in ((2014, 2023), (2019, 2019)))
    assert (one.total_dollars <= ten.total_dollars.reindex(one.index) + 1e-6).all() and one.total_dollars.sum() < ten.total_dollars.sum()
    assert np.allclose(one.dollars_per_year, one.total_dollars) and np.allclose(ten.dollars_per_year * 10, ten.total_dollars)
    assert {r.year for r in trends.monthly_holdout_split(spark, small_dir, 2015, 2016).collect()} == {2015, 2016}
