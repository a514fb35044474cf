"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, filters reach the scan."""

from __future__ import annotations

import pytest

from decanter.plans import amenities, distribution, popularity, regional, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    popularity.popularity_report, trends.tag_holiday_sales,
    amenities.store_poi_pairs, amenities.store_poi_pairs_haversine, amenities.stores_in_county,
    amenities.select_county_pois, regional.county_metrics, distribution.price_density_histogram,
])
def test_no_python_or_nested_loops(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_studies_read_only_their_columns_of_clean_sales(spark, small_dir):
    df = trends.monthly_sales(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "sale_date" in scans[0] and "sale_dollars" in scans[0]
    assert "vendor_name" not in scans[0] and "item_name" not in scans[0]
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in scans[0]


def test_survivor_choice_sorts_once(spark, small_dir):
    from decanter.plans import inputs
    plan = _plan(inputs.compute_clean_sales(spark, small_dir))
    assert "WindowGroupLimit" not in plan
    assert "xxhash64(invoice_id" in plan


def test_store_fills_hash_aggregate_the_lines(spark, small_dir):
    from decanter.plans import inputs
    plan = _plan(inputs.store_fills(spark, small_dir))
    lines = plan.splitlines()
    # The aggregation that reads the lines combines map-side with a hash aggregate.
    scan_aggs = [i for i, line in enumerate(lines) if "partial_count(1)" in line]
    assert scan_aggs and all("HashAggregate" in lines[i] for i in scan_aggs)
