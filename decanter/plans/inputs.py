"""Shared inputs of the jobs: the raw extract, located lines and clean sales.

Clean sales are the input of most studies, and cleaning cannot be pruned to
the columns a study needs (the line kept for an invoice id depends on every
column). So within a session the cleaning runs once: its result is written as
a Parquet table under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in the order of the raw lines, and every later study
reads that table with column pruning and date-range skipping. The
written table also cuts the lineage, so a lost executor does not re-run the
cleaning. The table is used as long as the raw files stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import cleaning, locations
from decanter.session import stored
from decanter.sources.tables import read_invoice_lines, read_table, table_path

STATE = "Plainsland"          # suffix of gazetteer query texts and census area names
FOCUS_COUNTY = "Marlow"       # county of the store and amenity study

# Written clean-sales tables of this process, by application id and state of the raw files.
_CLEAN_TABLES: dict[tuple, DataFrame] = {}


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_invoice_lines(spark, base)


def gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gazetteer")


def store_fills(spark: SparkSession, base: str) -> DataFrame:
    return locations.store_fill_table(raw_lines(spark, base), gazetteer(spark, base), STATE)


def located_lines(spark: SparkSession, base: str) -> DataFrame:
    raw = raw_lines(spark, base)
    return locations.apply_location_fill(
        raw, locations.store_fill_table(raw, gazetteer(spark, base), STATE))


def compute_clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """The cleaning plan itself: locate, type, validate, keep one row per invoice line."""
    return cleaning.clean_lines(located_lines(spark, base))


def _input_state(spark: SparkSession, base: str) -> tuple:
    """Names, sizes and modification times of the files that clean sales come from."""
    state = []
    for name in ("invoice_lines", "gazetteer"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """Clean sales of the table folder ``base``, written once for each state of its files."""
    key = (spark.sparkContext.applicationId, _input_state(spark, base))
    if key not in _CLEAN_TABLES:
        _CLEAN_TABLES[key] = stored(compute_clean_sales(spark, base), "clean-sales")
    return _CLEAN_TABLES[key]
