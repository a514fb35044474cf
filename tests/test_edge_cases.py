"""Edge cases of single operators on small rows built in the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from decanter.functions.dates import parse_date, tenure_years
from decanter.functions.geo import point_lat, point_lon
from decanter.functions.numeric import bucketize
from decanter.operators import (activity, amenities, cleaning, correlation, distribution,
                                locations, models, products, regional, trends)
from decanter.sources.tables import RAW_SCHEMA, csv_scan_typed
from tests.builders import raw_lines


def test_csv_scan_reads_integer_written_as_decimal(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("store_id,bottles_sold,sale_date\n7,12.0,01/03/2012\n8,x,2019-02-30\n")
    schema = "store_id int, bottles_sold int, sale_date date"
    from pyspark.sql.types import _parse_datatype_string
    rows = csv_scan_typed(spark, str(path), _parse_datatype_string(schema)).collect()
    assert rows[0]["bottles_sold"] == 12 and rows[0]["sale_date"].isoformat() == "2012-01-03"
    assert rows[1]["bottles_sold"] is None and rows[1]["sale_date"] is None


@pytest.mark.parametrize("text,expected", [
    ("01/03/2012", "2012-01-03"), ("2012-01-03", "2012-01-03"), ("2014/8/13", "2014-08-13"),
    ("2019-02-30", None), ("13/45/2019", None), ("N/A", None), ("", None), ("   ", None),
    ("1/3/2012", None), (" 01/03/2012", None), (None, None)])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_date("s").alias("d")).collect()[0]["d"]
    assert (got.isoformat() if got else None) == expected


def test_cleaning_drops_invalid_lines_and_keeps_one_per_invoice(spark):
    lines = raw_lines(spark, [
        {"invoice_id": "I1", "sale_dollars": 0.0},
        {"invoice_id": "I2", "bottles_sold": -1},
        {"invoice_id": None},
        {"invoice_id": "I3", "sale_date": "13/45/2019"},
        {"invoice_id": "I4", "store_id": None},
        {"invoice_id": "I5", "city": "  ALPHA ", "pack": 12},
        {"invoice_id": "I5", "city": "ALPHA", "pack": 6},
    ])
    clean = cleaning.clean_lines(lines).collect()
    assert len(clean) == 1
    assert clean[0]["invoice_id"] == "I5" and clean[0]["city"] == "alpha"
    assert clean[0]["pack"] == 6  # smaller row wins, column by column
    rejected = {(r["invoice_id"], r["reason"]) for r in cleaning.rejected_lines(lines).collect()}
    assert rejected == {("I1", "bad_amount"), ("I2", "bad_amount"), (None, "missing_invoice"),
                        ("I3", "bad_date"), ("I4", "missing_store"), ("I5", "duplicate")}


def test_cleaning_is_idempotent(spark, small_dir):
    from decanter.plans import inputs
    once = inputs.compute_clean_sales(spark, small_dir)
    relaid = once.select(*[F.col(c) if c != "sale_date" else
                           F.date_format("sale_date", "yyyy-MM-dd").alias(c)
                           for c in once.columns]).withColumns(
        {"county_id": F.lit(None).cast("int"), "volume_gallons": F.lit(None).cast("double")})
    relaid = relaid.select(*[f.name for f in RAW_SCHEMA.fields])
    twice = cleaning.clean_lines(relaid)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_sibling_backfill(spark):
    lines = raw_lines(spark, [
        {"store_name": "A", "store_location": None},
        {"store_name": "A", "store_location": "  "},
        {"store_name": "A", "store_location": "POINT (1 2)"},
        {"store_name": "B", "store_location": None},
    ])
    out = locations.backfill_from_siblings(lines).select("store_name", "store_location").collect()
    assert len(out) == 4
    assert sorted((r[0], r[1]) for r in out if r[0] == "A") == [("A", "POINT (1 2)")] * 3
    assert [r[1] for r in out if r[0] == "B"] == [None]


def test_gazetteer_fill_uses_smallest_answer(spark):
    lines = raw_lines(spark, [{"store_name": "C", "store_location": None, "address": "9 ELM",
                               "city": "BETA"}])
    gaz = spark.createDataFrame([("9 ELM, BETA, Plainsland", -93.5, 41.5),
                                 ("9 ELM, BETA, Plainsland", -93.7, 41.0),
                                 ("9 elm, beta, plainsland", -90.0, 40.0)],
                                "address_key string, lon double, lat double")
    out = locations.locate_store_points(lines, gaz).collect()[0]
    assert out["store_location"] == "POINT (-93.7 41.0)"


def test_clean_population(spark):
    # Made-up census rows.
    raw = spark.createDataFrame([(".O'Hara County, Testland", "12,345"),
                                 (". Red Cedar County, Testland ", "1,000"),
                                 ("Testland", "99,999"), (".Bad County, Testland", "12.5")],
                                "area string, estimate string")
    out = {r["county"]: r["population"] for r in
           regional.clean_population(raw, "Testland").collect()}
    assert out == {"O'HARA": 12345, "RED CEDAR": 1000, "BAD": None}


def test_tenure_rounding(spark):
    df = spark.createDataFrame([("2020-01-01", "2020-07-01"), ("2020-01-01", "2020-07-02")],
                               "a string, b string").select(
        tenure_years(F.to_date("a"), F.to_date("b")).alias("t"))
    assert [r["t"] for r in df.collect()] == [0, 1]


def test_bucketize_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 5.0, 6.0, 10.0, 11.0, -2.0)], "x double")
    labels = ["a", "b", "c", "d"]
    got = [r["b"] for r in df.select(bucketize("x", [-1, 0, 5, 10, math.inf], labels)
                                     .alias("b")).collect()]
    assert got == ["a", "b", "b", "c", "c", "d", None]


def test_iqr_fences(spark):
    pairs = spark.createDataFrame(
        [("f", "m", f"s{i}", float(x), float(y)) for i, (x, y) in
         enumerate(zip([1, 0, 0, 0, 0], [10, 11, 12, 13, 100]))],
        "feature string, metric string, store_name string, x double, y double")
    kept = {r["store_name"] for r in amenities.iqr_trimmed(pairs).collect()}
    assert kept == {"s0", "s1", "s2", "s3"}


def test_holiday_calendar_and_tags(spark):
    years = spark.createDataFrame([(2018,), (2019,), (2020,)], "year int")
    cal = trends.holiday_calendar(years)
    rows = cal.collect()
    assert len(rows) == 105
    thanks = sorted(r["day"].isoformat() for r in rows if r["holiday"] == "Thanksgiving"
                    and r["offset"] == 0)
    assert thanks == ["2018-11-22", "2019-11-28", "2020-11-26"]
    cal19 = trends.holiday_calendar(spark.createDataFrame([(2018,), (2019,)], "year int"))
    sales = spark.createDataFrame([("a", "2018-12-28", 1.0), ("b", "2018-12-29", 1.0),
                                   ("c", "2019-12-29", 1.0)], "invoice_id string, d string, sale_dollars double"
                                  ).select("invoice_id", F.to_date("d").alias("sale_date"), "sale_dollars")
    tags = {r["invoice_id"]: r["holiday"] for r in trends.tag_holidays(sales, cal19).collect()}
    assert tags == {"a": "Christmas", "b": "New Year", "c": None}


def test_city_mix_others_row(spark):
    totals = spark.createDataFrame([("x", f"i{i}", t) for i, t in
                                    enumerate([70, 60, 50, 40, 30, 20, 10])],
                                   "city string, item_name string, total_bottles long")
    mix = products.city_mix_with_others(totals, from_totals=True).collect()
    assert len(mix) == 6
    others = [r for r in mix if r["item_name"] == "Others"][0]
    assert others["total_bottles"] == 30
    assert math.isclose(sum(r["share_pct"] for r in mix), 100.0)


def test_amenity_features_rules(spark):
    counts = spark.createDataFrame([("s", "None", "stadium", "None", 12),
                                    ("s", "cafe", "None", "bakery", 2)],
                                   "store_name string, amenity string, leisure string, shop string, count long")
    r = amenities.amenity_features(counts).collect()[0]
    assert (r["stadiums"], r["restaurants"], r["supermarkets"], r["bars"]) == (1, 2, 2, 0)


def test_ewma_counts_rows_not_years(spark):
    df = spark.createDataFrame([("c", 1, 10.0), ("c", 2, 20.0), ("c", 5, 40.0)],
                               "county string, year int, x double")
    out = activity.ewma(df, ["county"], "year", {"x": "e"}).orderBy("year").collect()
    assert [round(r["e"], 6) for r in out] == [10.0, 16.666667, 30.0]


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0)], "bottle_cost double")
    out = {r["prob"]: r["value"] for r in
           distribution.percentiles(df, ["bottle_cost"], [0.25, 0.75]).collect()}
    assert out == {0.25: 1.75, 0.75: 4.75}


def test_density_histogram(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 3.0, 4.0, 9.0)], "v double")
    caps = spark.createDataFrame([("v", 4.0)], "measure string, cap double")
    out = sorted((r["bin"], r["n"], r["density"]) for r in
                 distribution.density_histogram(df, ["v"], bins=2, caps=caps).collect())
    assert [(b, n) for b, n, _ in out] == [(0, 2), (1, 3)]
    assert [round(d, 6) for _, _, d in out] == [0.2, 0.3]


def test_normality_statistics(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([(float(v),) for v in vals], "h double")
    r = distribution.normality_test(df, ["h"]).collect()[0]
    assert round(r["skew_z"], 6) == 2.778858 and round(r["kurt_z"], 6) == 2.304824
    assert round(r["k2"], 6) == 13.034263 and round(r["p_value"], 6) == 0.001478
    few = spark.createDataFrame([(1.0,), (2.0,)], "h double")
    assert distribution.normality_test(few, ["h"]).collect()[0]["k2"] is None


def test_correlation_constant_column_is_null(spark):
    rows = [("2018-01-0%d" % d, d, 2.0, 6, 750.0, float(d)) for d in range(1, 6)]
    df = spark.createDataFrame(rows, "d string, bottles_sold int, bottle_retail double, pack int, "
                                     "bottle_ml double, sale_dollars double").withColumn(
        "sale_date", F.to_date("d"))
    out = {(r["col_a"], r["col_b"]): r["r"] for r in
           correlation.correlation_by_year(df, years=[2018]).collect()}
    assert out[("pack", "bottles_sold")] is None and out[("pack", "pack")] is None
    assert math.isclose(out[("bottles_sold", "sale_dollars")], 1.0)


@pytest.mark.parametrize("text,lon,lat", [
    ("POINT (-93.6 41.6)", -93.6, 41.6), ("POINT(-93.6 41.6)", -93.6, 41.6),
    ("POINT (  -93.6   41.6 )", -93.6, 41.6), ("POINT (-93.6)", None, None),
    ("POINT (1 2 3)", None, None), ("junk", None, None), ("", None, None), (None, None, None)])
def test_point_parsing(spark, text, lon, lat):
    r = spark.createDataFrame([(text,)], "s string").select(point_lon("s").alias("x"),
                                                           point_lat("s").alias("y")).collect()[0]
    assert (r["x"], r["y"]) == (lon, lat)


def _square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1},
            {"lon": x0, "lat": y1}, {"lon": x0, "lat": y0}]


def test_centroid_of_triangle(spark):
    tri = [{"lon": 0.0, "lat": 0.0}, {"lon": 6.0, "lat": 0.0}, {"lon": 0.0, "lat": 3.0},
           {"lon": 0.0, "lat": 0.0}]
    df = spark.createDataFrame([("T", [tri])], "county string, "
                               "rings array<array<struct<lon:double,lat:double>>>")
    r = regional.county_centroids(df).collect()[0]
    assert math.isclose(r["lon"], 2.0) and math.isclose(r["lat"], 1.0)


def test_holdout_split_sizes(spark):
    months = spark.createDataFrame([(2013 + i // 12, i % 12 + 1) for i in range(132)],
                                   "year int, month int")
    split = models.holdout_split(months, ["year", "month"])
    assert split.where("split = 'test'").count() == 27
    again = models.holdout_split(months.repartition(7), ["year", "month"])
    assert split.exceptAll(again).count() == 0


def test_least_squares_recovers_plane(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 4.0), (4.0, 2.0)], "a double, b double"
                               ).withColumn("y", 2 * F.col("a") + 3 * F.col("b") + 1)
    r = models.least_squares_2(df, "a", "b", "y").collect()[0]
    assert [round(r[k], 9) for k in ("w1", "w2", "b")] == [2.0, 3.0, 1.0]


def test_keyed_sample_ignores_partitioning(spark):
    from decanter.operators.profile import keyed_sample
    df = spark.range(20000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("invoice_id"))
    a = keyed_sample(df, "invoice_id")
    b = keyed_sample(df.repartition(13), "invoice_id")
    n = a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert abs(n - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1


def test_basic_operators(spark):
    from decanter.operators import basic
    df = spark.createDataFrame([(1, 5.0, "A", "2019-03-01"), (2, 0.0, None, "2020-03-01"),
                                (3, None, "b", "2021-03-01")], "id int, v double, t string, d string"
                               ).withColumn("sale_date", F.to_date("d"))
    assert [r.id for r in basic.filter_positive(df, ["v"]).collect()] == [1]
    assert [r.id for r in basic.filter_nulls(df, ["v", "t"], "missing").orderBy("id").collect()] == [2, 3]
    assert [r.id for r in basic.filter_years(df, (2020, 2021)).orderBy("id").collect()] == [2, 3]
    assert [r.id for r in basic.filter_values(df, "t", ["a"], ignore_case=True).collect()] == [1]
    assert basic.fill_nulls(df, {"t": "None"}).where("t = 'None'").count() == 1
    assert basic.project_columns(df, ["id", "v"], rename={"v": "value"}).columns == ["id", "value"]
    assert [r.id for r in basic.sort_limit(df, ["id"], 2).collect()] == [1, 2]


def test_count_histogram_and_linear_fit(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 10)], "x double")
    h = distribution.count_histogram(df, "x", bins=10).orderBy("bin").collect()
    assert len(h) == 10 and h[0]["n"] == 1 and h[-1]["n"] == 1 and sum(r["n"] for r in h) == 5
    pts = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 4.0), (4.0, 2.0)], "a double, b double"
                                ).withColumn("y", 2 * F.col("a") + 3 * F.col("b") + 1)
    w, b = models.linear_fit(pts, ["a", "b"], "y")
    assert [round(x, 6) for x in w] == [2.0, 3.0] and round(b, 6) == 1.0


def test_cast_columns_and_tsv(spark, tmp_path):
    from decanter.operators import basic
    from decanter.sources.tables import tsv_scan
    path = tmp_path / "outcome.tsv"
    # Made-up county counts.
    path.write_text("county\tincidents\nAlpha\t26\n\nBeta\tn/a\n")
    df = basic.cast_columns(tsv_scan(spark, str(path)), {"incidents": "double"})
    assert sorted((r["county"], r["incidents"]) for r in df.collect()) == [("Alpha", 26.0),
                                                                         ("Beta", None)]


def test_sample_rows_with_and_without_key(spark):
    from decanter.operators.profile import sample_rows
    df = spark.range(10000).select(F.col("id").cast("string").alias("invoice_id"))
    keyed = sample_rows(df, 0.1, key="invoice_id").count()
    plain = sample_rows(df, 0.1).count()
    bound = 4 * math.sqrt(0.09 * 10000) + 1
    assert abs(keyed - 1000) <= bound and abs(plain - 1000) <= bound
