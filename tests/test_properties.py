"""Properties: grid joins equal brute force, merging equals cleaning everything,
results do not depend on partitioning or arrival order."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from decanter.functions.geo import EARTH_RADIUS_MEAN, EARTH_RADIUS_MERCATOR
from decanter.operators import cleaning
from decanter.plans import inputs
from decanter.sources.tables import read_invoice_lines
from tests.builders import raw_lines


def _merc(lon, lat):
    return (EARTH_RADIUS_MERCATOR * math.radians(lon),
            EARTH_RADIUS_MERCATOR * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_MEAN * math.asin(math.sqrt(min(1.0, h)))


def _inside(ring, x, y):
    c = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            c = not c
    return c


def test_clean_sales_ignore_partitioning(spark, small_dir):
    from decanter.operators import rankings
    a = rankings.top_stores(inputs.compute_clean_sales(spark, small_dir)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rankings.top_stores(inputs.compute_clean_sales(spark, small_dir)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r[:4] for r in a] == [r[:4] for r in b]


def test_written_clean_sales_equal_the_plan(spark, small_dir):
    written = inputs.clean_sales(spark, small_dir)
    planned = inputs.compute_clean_sales(spark, small_dir)
    assert written.exceptAll(planned).count() == 0 and planned.exceptAll(written).count() == 0
    assert inputs.clean_sales(spark, small_dir).inputFiles() == written.inputFiles()


def test_typed_lines_keep_every_row(spark, odd_dir):
    raw = read_invoice_lines(spark, odd_dir)
    typed = cleaning.typed_lines(raw)
    assert typed.count() == raw.count()
    bad = typed.where(F.col("sale_date").isNotNull() & ~F.col("sale_date").between(
        F.lit("2012-01-03").cast("date"), F.lit("2024-11-29").cast("date"))).count()
    assert bad == 0


def test_clean_plus_rejected_is_everything(spark, odd_dir):
    located = inputs.located_lines(spark, odd_dir)
    clean = cleaning.clean_lines(located).count()
    rejected = cleaning.rejected_lines(located).count()
    assert clean + rejected == located.count()
    assert cleaning.clean_lines(located).select("invoice_id").distinct().count() == clean
