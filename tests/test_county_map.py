"""Store points against the county map, and the amenity study of every county."""

from __future__ import annotations

from decanter.operators.regional import location_verdicts
from decanter.plans import amenities, regional
from tests.frames import mismatches


def _square(x, y, size=1.0):
    x, y = float(x), float(y)
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_points_on_borders_and_edges(spark):
    # Made-up map: A and B side by side, C's two parts below them; A has a lake.
    boundaries = spark.createDataFrame(
        [("A", [_square(0, 1), _square(0.4, 1.4, 0.2)]), ("b", [_square(1, 1)]), ("C", [_square(0, 0)]), ("C", [_square(1, 0)])],
        "county string, rings array<array<struct<lon: double, lat: double>>>")
    cases = {"in a": (0.2, 1.2, "A", "ok"), "in b": (1.5, 1.5, "B", "other_county"), "lake": (0.5, 1.5, None, "outside_state"),
             "shore": (0.4, 1.5, None, "outside_state"), "border": (1.0, 1.5, "A", "ok"), "corner": (1.0, 1.0, "A", "ok"),
             "parts": (1.0, 0.5, "C", "other_county"), "edge": (1.0, 2.0, None, "outside_state"),
             "far": (9.0, 9.0, None, "outside_state"), "none": (None, 1.0, None, "no_point")}
    points = spark.createDataFrame([(name, x, y) for name, (x, y, _, _) in cases.items()],
                                   "store_name string, lon double, lat double")
    sales = spark.createDataFrame([(name, county) for name in cases for county in ("a", "A", "B", "b", None, None, None)]
                                  + [(None, "A")], "store_name string, county string")
    found = {r.store_name: (r.lon, r.lat, r.map_county, r.verdict)
             for r in location_verdicts(points, sales, boundaries).collect()}
    assert found == cases


def test_store_map_holds_points_inside_the_state(spark, small_dir, tmp_path):
    checked = regional.store_location_check(spark, small_dir, out_dir=str(tmp_path)).toPandas()
    assert checked["store_name"].is_unique and len(checked) == amenities.parse_store_coordinates(spark, small_dir).count()
    written = spark.read.option("header", True).csv(f"{tmp_path}/store_map").toPandas()
    assert 0 < len(written) <= checked["verdict"].isin(["ok", "other_county"]).sum()
    assert set(written["verdict"]) <= {"ok", "other_county"}


def test_study_of_all_counties_equals_that_of_each(spark, small_dir):
    every = amenities.amenity_effect_by_county(spark, small_dir).toPandas()
    assert (every.groupby("county").size() == 65).all() and every["county"].nunique() == 99
    busiest = every[every["county"] != "Marlow"].groupby("county")["n"].sum().idxmax()
    for county in ("Marlow", busiest):
        one = amenities.amenity_effect_report(spark, small_dir, county=county).toPandas()
        assert one["n"].sum() > 0
        assert not mismatches(every[every["county"] == county].drop(columns="county"), one)
