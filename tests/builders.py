"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from __future__ import annotations

from decanter.sources.tables import RAW_SCHEMA

DEFAULT_LINE = {
    "invoice_id": "INV-0000000000100001", "sale_date": "01/15/2019", "store_id": 1,
    "store_name": "A", "address": "1 MAIN ST", "city": "ALPHA", "zip_code": "50001",
    "store_location": "POINT (-93.6 41.6)", "county_id": 1, "county": "ALPHA",
    "category_id": 1, "category_name": "VODKA", "vendor_id": 1, "vendor_name": "V",
    "item_id": "1", "item_name": "ITEM", "pack": 12, "bottle_ml": 750.0, "bottle_cost": 5.0,
    "bottle_retail": 7.5, "bottles_sold": 12, "sale_dollars": 90.0, "volume_liters": 9.0,
    "volume_gallons": 2.38,
}


def raw_lines(spark, rows):
    """Raw extract rows: each dict overrides the default line."""
    data = [tuple({**DEFAULT_LINE, **r}[f.name] for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)
