"""End-to-end jobs: each reads the tables of one folder and returns one result.

Every job function takes ``(spark, base)`` where ``base`` is a folder holding the
tables as ``<name>.parquet``. Report jobs also take an optional ``out_dir`` and then
write their named result tables there.
"""
