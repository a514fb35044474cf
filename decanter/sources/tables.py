"""Table readers.

All tables are read with the DataFrame reader so that Catalyst can prune columns
and push filters into the Parquet scan. The sales extract has a declared
24-column schema; everything downstream refers to columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.dates import parse_date
from decanter.sources.csv_records import csv_records

# The raw extract, one row per invoice line, in its column order.
RAW_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("store_location", T.StringType()),
    T.StructField("county_id", T.IntegerType()),
    T.StructField("county", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("pack", T.IntegerType()),
    T.StructField("bottle_ml", T.DoubleType()),
    T.StructField("bottle_cost", T.DoubleType()),
    T.StructField("bottle_retail", T.DoubleType()),
    T.StructField("bottles_sold", T.IntegerType()),
    T.StructField("sale_dollars", T.DoubleType()),
    T.StructField("volume_liters", T.DoubleType()),
    T.StructField("volume_gallons", T.DoubleType()),
])
#: Quotes inside quoted fields are doubled; fields may hold line breaks and keep their spaces.
CSV_QUOTING = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

#: Column titles of the published export, in the order of the raw columns.
PUBLISHED_TITLES = (
    "Invoice/Item Number", "Date", "Store Number", "Store Name", "Address", "City", "Zip Code", "Store Location",
    "County Number", "County", "Category", "Category Name", "Vendor Number", "Vendor Name", "Item Number",
    "Item Description", "Pack", "Bottle Volume (ml)", "State Bottle Cost", "State Bottle Retail", "Bottles Sold",
    "Sale (Dollars)", "Volume Sold (Liters)", "Volume Sold (Gallons)")

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Clean sales drop the county number and gallons and carry a typed date.
CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c not in ("county_id", "volume_gallons")]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def conform(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Select the schema's columns in order, casting where the stored type differs.

    Casts use ``try_cast`` so an unreadable value becomes NULL instead of failing
    the job (ANSI mode is on by default in Spark 4). A column that is absent
    becomes NULL.
    """
    present = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_invoice_lines(spark: SparkSession, base: str, name: str = "invoice_lines") -> DataFrame:
    """The raw sales extract in its declared 24-column layout."""
    return conform(read_table(spark, base, name))


def _csv_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Headed CSV with every field as text. One file is read by many tasks."""
    titles = spark.read.options(header=True, sep=sep, **CSV_QUOTING).csv(path).columns
    fields = ", ".join(f"_{i} string" for i in range(len(titles)))
    row = F.from_csv("record", fields, {"sep": sep, "mode": "PERMISSIVE", **CSV_QUOTING})
    return csv_records(spark, path, sep).select(row.alias("row")).select(
        *(F.col(f"row._{i}").alias(title) for i, title in enumerate(titles)))


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str | None = None, sep: str = ",",
                   titles: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV (file, folder or glob) with a declared schema.

    Fields are read as text and cast with ``try_cast`` so unreadable values
    become NULL; integers written as ``12.0`` are read through a double first so
    they survive. Columns bind by name, so any column order in the file works;
    ``titles`` gives the name in the file where it differs from the schema's.
    """
    text = _csv_text(spark, path, sep)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{(titles or {}).get(field.name, field.name)}`")
        if isinstance(field.dataType, T.DateType):
            value = (F.try_to_date(c, date_format) if date_format else parse_date(c))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            value = F.coalesce(c.try_cast(field.dataType),
                               F.when(c.try_cast("double") == F.floor(c.try_cast("double")),
                                      c.try_cast("double").try_cast(field.dataType)))
        else:
            value = c.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return text.select(*cols)


def published_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract from the sales export as it is published, under its own column titles."""
    return csv_scan_typed(spark, path, RAW_SCHEMA, titles=dict(zip(RAW_COLUMNS, PUBLISHED_TITLES)))


#: Types that a text column is tried as, in this order, and what its values must look like.
INFERRED_TYPES = {"int": r"^[+-]?\d+$", "bigint": r"^[+-]?\d+$", "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
                  "boolean": r"^(?i:true|false)$", "date": r"^\d{4}-\d{2}-\d{2}$", "timestamp": r"^\d{4}-\d{2}-\d{2}([ T].*)?$"}


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read headed CSV and give each column the first type that all its values have.

    That takes an extra pass over the file. Columns without values stay text.
    """
    text = _csv_text(spark, path, sep)
    columns = [F.col(f"`{name}`") for name in text.columns]
    misfits = text.agg(*(F.count_if(c.isNotNull() & ~(c.rlike(form) & c.try_cast(kind).isNotNull())).alias(f"{i}_{kind}")
                         for i, c in enumerate(columns) for kind, form in INFERRED_TYPES.items()),
                       *(F.count(c).alias(f"{i}_values") for i, c in enumerate(columns))).first()
    kinds = [next((kind for kind in INFERRED_TYPES if misfits[f"{i}_values"] and not misfits[f"{i}_{kind}"]), "string")
             for i in range(len(columns))]
    return text.select(*(c.try_cast(kind).alias(name) for name, c, kind in zip(text.columns, columns, kinds)))


def tsv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed tab-separated lookup, skipping blank lines."""
    df = spark.read.csv(path, header=True, sep="\t")
    first = df.columns[0]
    return df.where(F.col(f"`{first}`").isNotNull() & (F.trim(F.col(f"`{first}`")) != ""))
