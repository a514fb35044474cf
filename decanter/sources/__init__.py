"""Readers for the sales extract and its side tables, and writers for results."""

from decanter.sources.tables import (
    RAW_COLUMNS, RAW_SCHEMA, CLEAN_COLUMNS, read_table, read_invoice_lines,
    csv_scan_typed, csv_scan_inferred, tsv_scan,
)
from decanter.sources.sinks import write_table, csv_sink, report_sink

__all__ = ["RAW_COLUMNS", "RAW_SCHEMA", "CLEAN_COLUMNS", "read_table", "read_invoice_lines",
           "csv_scan_typed", "csv_scan_inferred", "tsv_scan", "write_table", "csv_sink",
           "report_sink"]
