"""Purchasing studies on rows written by hand, and the forecast against repeating last year (rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from decanter.operators import cleaning, purchasing
from decanter.plans import purchasing as jobs
from tests.builders import raw_lines


def _sales(spark, rows):
    return cleaning.clean_lines(raw_lines(spark, [{"invoice_id": f"X{i}", **row} for i, row in enumerate(rows)]))


def test_growth_is_split_into_price_and_volume(spark):
    sales = _sales(spark, [{"sale_date": "01/02/2019", "bottles_sold": 10, "sale_dollars": 50.0},
                           {"sale_date": "01/02/2020", "bottles_sold": 8, "sale_dollars": 48.0},
                           {"sale_date": "01/02/2020", "store_id": 2, "sale_dollars": 7.0},
                           {"sale_date": "01/02/2022", "county": "beta", "sale_dollars": 3.0}])
    found = {(r.county, r.year): tuple(r)[2:] for r in purchasing.sales_growth_breakdown(sales).collect()}
    assert found == {("ALPHA", 2020): (50, 55, 7, 0, 8, -10), ("ALPHA", 2021): (55, 0, 0, -55, 0, 0),
                     ("BETA", 2022): (0, 3, 3, 0, 0, 0)}


def test_reorders_count_days_not_lines(spark):
    sales = _sales(spark, [{"sale_date": day} for day in ("03/01/2020", "03/01/2020", "03/11/2020", "03/31/2020")]
                   + [{"sale_date": "04/20/2020", "store_id": 2}, {"sale_date": "04/01/2020", "item_id": None}])
    [row] = purchasing.reorder_schedule(sales).collect()
    assert (row.n_days, row.mean_gap, row.bottles_per_day, row.days_late) == (3, 15, 16, 5)
    assert (row.last_date, row.store_last_date) == (dt.date(2020, 3, 31), dt.date(2020, 4, 1))


def test_studies_of_no_sales_are_empty(spark):
    sales = _sales(spark, []).limit(0)
    for study in (purchasing.sales_growth_breakdown, purchasing.reorder_schedule, purchasing.sales_cube,
                  purchasing.item_demand_forecast):
        assert study(sales).isEmpty()


def test_forecast_beats_repeating_last_year(spark, data_root):
    rows = jobs.item_demand_forecast(spark, f"{data_root}/sf0.01").toPandas()
    known = rows[rows.month < 12]
    assert rows.bottles[rows.month == 12].isna().all() and known.bottles.notna().all() and (rows.forecast >= 0).all()
    assert ((known.bottles - known.forecast) ** 2).sum() <= ((known.bottles - known.last_year) ** 2).sum()
    assert 0.5 < known.forecast.sum() / known.bottles.sum() < 2


def test_forecast_ignores_the_year_it_forecasts(spark):
    past = [{"sale_date": f"{m:02}/10/{y}", "item_id": str(i), "bottles_sold": 1 + (7 * i + 3 * m + y) % 11}
            for y in (2021, 2022, 2023) for m in range(1, 13) for i in range(3)]
    one, other = ({(r["item_id"], r.month): r for r in purchasing.item_demand_forecast(_sales(spark, past + more)).collect()}
                  for more in ([], [{"sale_date": "02/03/2024", "item_id": "1", "bottles_sold": 900}, {"sale_date": "02/03/2024", "item_id": "new"}]))
    assert one.keys() == other.keys() and len(one) == 36
    assert all(other[key].forecast == pytest.approx(row.forecast) and row.bottles is None for key, row in one.items())
    assert (other["1", 2].bottles, other["0", 1].bottles, other["0", 3].bottles) == (900, 0, None)
