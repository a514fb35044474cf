"""Writers for tables and named report tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from decanter.sources.tables import CSV_QUOTING

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
#: So many partitions get a file each that a task keeps open. A task that meets more of them sorts its other rows.
OPEN_FILES = 256


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Inside the block, tasks write partitioned tables as they read, with a file open for each partition.

    By default Spark sorts all rows of a task by partition first, and of a large table most of
    them are then spilled to disk. A limit that the session sets itself is kept.
    """
    if int(spark.conf.get(OPEN_FILES_SETTING, "0")) > 0:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    """Write a DataFrame as a table folder (Parquet by default) and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).options(**CSV_QUOTING)
    if not partition_by:
        writer.save(path)
        return path
    with unsorted_partitions(df.sparkSession):
        writer.partitionBy(*partition_by).save(path)
    return path


def csv_sink(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Overwrite ``path`` with headed CSV part files, optionally repartitioned first."""
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").option("header", True).options(**CSV_QUOTING).csv(path)
    return path


def report_sink(tables: Mapping[str, DataFrame], out_dir: str,
                order_by: Mapping[str, Sequence[str]] | None = None,
                fmt: str = "csv") -> dict[str, str]:
    """Write named result tables, one folder each, sorted where a key list is given.

    A global ``orderBy`` range-partitions the rows, so part files are written in
    key order without pulling a table into one task.
    """
    order_by = order_by or {}
    written = {}
    for name, df in tables.items():
        keys = order_by.get(name)
        if keys:
            df = df.orderBy(*keys)
        written[name] = write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt=fmt)
    return written
