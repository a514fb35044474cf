"""Cases with results written by hand (all values are made up for the tests)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from decanter.functions.geo import format_point, point_lon
from decanter.functions.text import title_case
from decanter.operators import activity, cleaning, distribution
from decanter.sources import tables
from decanter.sources.sinks import csv_sink
from tests.builders import raw_lines


def _square(x0, y0, x1, y1):
    return [[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def test_moving_average_counts_the_whole_series(spark):
    rows = [("c", year, 1e20 if year == 0 else 0.0) for year in range(60)]
    out = activity.ewma(spark.createDataFrame(rows, "k string, year int, x double"), ["k"], "year", {"x": "y"})
    assert out.filter("year = 59").first().y == pytest.approx(1e20 * 0.5 ** 59 / (2 - 0.5 ** 59))


@pytest.mark.parametrize("span", [1.01, 3.0, 40.0])
def test_moving_average_of_long_series_equals_one_running_sum(spark, span):
    rng, r = random.Random(7), 1 - 2 / (span + 1)
    rows, expected = [], {}
    for name, length in (("long", 3000), (None, 130), ("one", 1)):
        num = den = 0.0
        for t in range(length):
            x = None if rng.random() < 0.1 else rng.uniform(-5, 100)
            num, den = num * r + (x or 0), den * r + (x is not None)
            rows.append((name, t, x))
            expected[name, t] = num / den if den else None
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, t int, x double").repartition(5)
    out = activity.ewma(frame, ["k"], "t", {"x": "y"}, span).collect()
    assert len(out) == len(expected)
    for row in out:
        want = expected[row.k, row.t]
        assert row.y == (want if want is None else pytest.approx(want, rel=1e-9, abs=1e-9))


def test_points_have_no_exponent_and_read_back(spark):
    row = spark.createDataFrame([(0.0005, -93.625), (-1e-5, 41.0)], "lon double, lat double").select(
        format_point("lon", "lat").alias("p"), point_lon(format_point("lon", "lat")).alias("lon")).collect()
    assert [tuple(x) for x in row] == [("POINT (0.0005 -93.625)", 0.0005), ("POINT (-0.00001 41.0)", -1e-5)]


def test_percentiles_of_no_values_are_null(spark):
    rows = spark.createDataFrame([(None, 1.0)], "a double, b double")
    for function in (distribution.percentiles, distribution.approx_percentiles):
        got = {(r.measure, r.prob): r.value for r in function(rows, ["a", "b"], [0.25, 0.5]).collect()}
        assert got == {("a", 0.25): None, ("a", 0.5): None, ("b", 0.25): 1.0, ("b", 0.5): 1.0}


def test_title_case_keeps_long_text(spark):
    text = "o'" + "d" * 1_100_000
    assert spark.createDataFrame([(text,)], "t string").select(F.length(title_case("t"))).first()[0] == len(text)


def test_rejected_lines_rank_valid_lines_only(spark):
    raw = raw_lines(spark, [{"invoice_id": None}, {"invoice_id": None}, {"sale_dollars": 0.0}, {}, {"pack": 24}])
    reasons = sorted(r.reason for r in cleaning.rejected_lines(raw).collect())
    assert reasons == ["bad_amount", "duplicate", "missing_invoice", "missing_invoice"]


def test_published_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    names = ['PINT "SPECIAL", 6PK', " two\nlines ", "back\\slash"]
    raw = raw_lines(spark, [{"invoice_id": f"I{i}", "item_name": name} for i, name in enumerate(names)])
    path = csv_sink(raw.toDF(*tables.PUBLISHED_TITLES), str(tmp_path / "export"))
    back = tables.published_csv_scan(spark, path)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert {r.item_name for r in cleaning.clean_lines(back).collect()} == set(names)
