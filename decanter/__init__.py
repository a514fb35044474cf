"""decanter: retail liquor-sales analytics as composable PySpark DataFrame operators.

Subpackages
-----------
sources    readers for the sales extract and side tables, and table/report sinks
functions  Column-level helpers (dates, text, geometry, numeric) built on pyspark.sql.functions
operators  DataFrame -> DataFrame operators (cleaning, rankings, trends, statistics, spatial, models)
plans      end-to-end jobs that read a table folder and compose operators into one query each
streaming  Structured Streaming versions of the cleaning and monthly-sales jobs
"""

__version__ = "0.1.0"
