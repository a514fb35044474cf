"""From located invoice lines to clean sales: typed dates, validity rules, one row per invoice line.

Invoice line ids are close to unique, so a first pass shuffles only their hashes and
finds the few that repeat. Lines with an id of their own stay where they are; the others
are shuffled whole, by id, which spreads evenly whatever the skew of stores, items or vendors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.dates import parse_date
from decanter.functions.text import normalize_text
from decanter.session import stored
from decanter.sources.tables import CLEAN_COLUMNS, RAW_COLUMNS

REJECT_REASONS = ("bad_amount", "missing_invoice", "bad_date", "missing_store", "duplicate")

#: So many hashes of repeated ids are held by every task, in about 300 MB. With more of them, all lines are shuffled.
MAX_REPEATED_IDS = 5_000_000


def typed_lines(raw: DataFrame) -> DataFrame:
    """The raw layout with sale_date parsed to a date; every row kept."""
    return raw.select(*[parse_date("sale_date").alias(c) if c == "sale_date" else F.col(c)
                        for c in RAW_COLUMNS])


def _cleaned_columns(located: DataFrame) -> list:
    cols = []
    for c in CLEAN_COLUMNS:
        if c == "sale_date":
            cols.append(parse_date("sale_date").alias(c))
        elif c == "city":
            cols.append(normalize_text("city", "lower").alias(c))
        else:
            cols.append(F.col(c))
    return cols


def _valid_amount():
    return F.coalesce((F.col("sale_dollars") > 0) & (F.col("bottles_sold") > 0), F.lit(False))


def _reject_reason():
    return (F.when(~_valid_amount(), F.lit("bad_amount"))
            .when(F.col("invoice_id").isNull(), F.lit("missing_invoice"))
            .when(F.col("sale_date").isNull(), F.lit("bad_date"))
            .when(F.col("store_id").isNull(), F.lit("missing_store")))


def survivor_order(columns=CLEAN_COLUMNS) -> list:
    """Total order used to pick one row per invoice line: column by column, NULL last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def hashed_keys(keys) -> list:
    """Window partition keys led by their 64-bit hash.

    Invoice line ids share long common prefixes, so sorting on the id alone gives
    Spark's sorter a useless 8-byte prefix; leading with the hash lets the prefix
    decide almost every comparison. Grouping is unchanged.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return [F.xxhash64(*cols)] + cols


def dedupe_by_key(df: DataFrame, keys, order_by) -> DataFrame:
    """Keep the first row per key under a total order.

    Keys here are nearly unique (invoice line ids), so the filter is written as
    ``rn - 1 == 0`` rather than ``rn == 1``: Spark then does not add a partial
    per-key limit before the shuffle, which would cost a full extra sort of
    every input partition and remove almost nothing.
    """
    w = Window.partitionBy(*hashed_keys(keys)).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") - 1 == 0)
            .drop("_rn"))


def split_repeated(lines: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Lines that have their invoice id to themselves, and all others.

    Ids are told apart by their hash, so a few single lines may be among the others. The first
    part is None if too many ids repeat to keep them apart.
    """
    repeated = stored(lines.groupBy(F.xxhash64("invoice_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).select("_id"), "repeated-ids")
    if repeated.count() > MAX_REPEATED_IDS:
        return None, lines
    same = F.xxhash64(lines["invoice_id"]) == repeated["_id"]
    return (lines.join(F.broadcast(repeated), same, "left_anti"),
            lines.join(F.broadcast(repeated), same, "left_semi"))


def valid_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Lines that pass every cleaning rule, in the clean layout, with ``more`` of their columns."""
    typed = lines.select(*_cleaned_columns(lines), *more)
    return typed.where(_valid_amount() & F.col("invoice_id").isNotNull()
                       & F.col("sale_date").isNotNull() & F.col("store_id").isNotNull())


def clean_lines(located: DataFrame) -> DataFrame:
    """Clean sales: 22 columns, valid positive lines, city trimmed and lower case,
    unique on invoice_id (the smallest row per id, column by column, NULL last)."""
    single, others = split_repeated(located)
    kept = dedupe_by_key(valid_lines(others), ["invoice_id"], survivor_order())
    return kept if single is None else valid_lines(single).unionByName(kept)


def rejected_lines(located: DataFrame) -> DataFrame:
    """Every line cleaning drops, with the first rule it breaks.

    Rules in order: bad_amount, missing_invoice, bad_date, missing_store; a valid
    line that loses the survivor choice of its invoice id is a 'duplicate'. Kept
    plus rejected lines account for every input line.
    """
    typed = located.select(F.col("sale_date").alias("_raw_date"), *_cleaned_columns(located))
    reason = _reject_reason()
    invalid = typed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    # Only valid lines are ranked. Those equal on every cleaned column are ordered by their
    # raw date text, so the line reported as the duplicate is always the same one.
    w = Window.partitionBy(*hashed_keys(["invoice_id"])).orderBy(
        *survivor_order(), F.col("_raw_date").asc_nulls_last())
    duplicates = (typed.where(reason.isNull()).withColumn("_rn", F.row_number().over(w))
                  .where(F.col("_rn") > 1).drop("_rn").withColumn("reason", F.lit("duplicate")))
    return invalid.unionByName(duplicates).select(
        "invoice_id", F.col("_raw_date").alias("sale_date"), "store_id", "store_name", "reason")
