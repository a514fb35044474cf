"""Partitioned tables are written while their rows are still being read."""

from __future__ import annotations

import glob
import time

import pyarrow as pa

from decanter.sources.sinks import OPEN_FILES_SETTING, write_table


def test_partitioned_write_does_not_hold_rows_back_to_sort_them(spark, tmp_path):
    path = str(tmp_path / "table")

    def rows(_):
        """Rows of two months, then one that says whether any of them had reached a file by then."""
        for _ in range(3):
            yield pa.record_batch({"month": pa.array([1, 2] * 10_000, pa.int32()), "early": pa.array([None] * 20_000, pa.bool_())})
        end, begun = time.monotonic() + 20, False
        while not begun and time.monotonic() < end:
            begun = bool(glob.glob(f"{path}/_temporary/**/*.parquet", recursive=True))
            time.sleep(0.1)
        yield pa.record_batch({"month": pa.array([1], pa.int32()), "early": pa.array([begun], pa.bool_())})

    before = spark.conf.get(OPEN_FILES_SETTING, "0")
    write_table(spark.range(1, numPartitions=1).mapInArrow(rows, "month int, early boolean"), path, partition_by=["month"])
    written = spark.read.parquet(path)
    assert [row.early for row in written.where("early IS NOT NULL").collect()] == [True]
    assert {row.month: row["count"] for row in written.groupBy("month").count().collect()} == {1: 30_001, 2: 30_000}
    assert spark.conf.get(OPEN_FILES_SETTING, "0") == before
