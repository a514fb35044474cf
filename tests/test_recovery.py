"""Merges and streams that are stopped and run again, and inputs that change (rows are made up)."""

from __future__ import annotations

import os
import shutil

import pytest
from decanter.plans import inputs
from tests.builders import raw_lines

FIRST = [{"invoice_id": "A1", "sale_date": "01/15/2019"}, {"invoice_id": "B1", "sale_date": "01/15/2020"},
         {"invoice_id": "C1", "sale_date": "02/15/2020", "store_name": "S", "store_location": None}]
NEWER = [{"invoice_id": "B2", "sale_date": "01/20/2020"}, {"invoice_id": "B1", "sale_date": "01/15/2020", "pack": 6},
         {"invoice_id": "D1", "sale_date": "03/15/2020", "store_name": "S", "store_location": "POINT (1 1)"}]


class Stopped(Exception):
    pass


INVALID = [{"invoice_id": "Z1", "sale_dollars": 0.0}]


def test_studies_see_lines_that_arrive_later(spark, tmp_path):
    base = str(tmp_path)
    raw_lines(spark, FIRST).write.parquet(f"{base}/invoice_lines.parquet")
    spark.createDataFrame([], "address_key string, lon double, lat double").write.parquet(f"{base}/gazetteer.parquet")
    assert inputs.clean_sales(spark, base).count() == 3
    raw_lines(spark, NEWER).write.mode("append").parquet(f"{base}/invoice_lines.parquet")
    lines = {row.invoice_id: row.store_location for row in inputs.clean_sales(spark, base).collect()}
    assert len(lines) == 5 and lines["C1"] == "POINT (1 1)"
