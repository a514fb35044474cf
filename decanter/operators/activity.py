"""County liquor activity from the raw extract, yearly moving averages, and the
vandalism regression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.models import least_squares_2
from decanter.session import stored


def county_activity(raw: DataFrame) -> DataFrame:
    """Per upper-cased county over every raw line: line count (non-NULL invoice_id) and gallons."""
    return (raw.where(F.col("county").isNotNull()).groupBy(F.upper("county").alias("county"))
            .agg(F.count("invoice_id").alias("order_count"),
                 F.coalesce(F.sum("volume_gallons"), F.lit(0.0)).alias("total_gallons")))


def county_activity_by_year(typed: DataFrame) -> DataFrame:
    """Per (county, year) over raw lines with a readable date."""
    return (typed.where(F.col("county").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy(F.upper("county").alias("county"),
                     F.year("sale_date").cast("int").alias("year"))
            .agg(F.count("invoice_id").alias("order_count"),
                 F.coalesce(F.sum("volume_gallons"), F.lit(0.0)).alias("total_gallons")))


def ewma(df: DataFrame, keys: Sequence[str], order: str, cols: dict,
         span: float = 3.0) -> DataFrame:
    """Adjusted exponentially weighted mean of each column along ``order`` within ``keys``.

    y[t] = sum(r^i x[t-i]) / sum(r^i) with r = 1 - 2 / (span + 1), i counting rows; rows without
    a value add to neither sum. ``cols`` maps input -> output name.

    The work is linear in the rows, and a long series is spread over many tasks: rows are numbered
    by range, summed within blocks, and each block passes its decayed sums on to the next ones.
    """
    r = 1 - 2 / (span + 1)
    if not 0 < r < 1:
        raise ValueError("span must be greater than 1")
    halvings = -math.log2(r)  # of a weight, per row
    rows = max(1, int(64 / halvings))  # of a block: within it, weights stay in the range of doubles
    reach = 1 + math.ceil(2100 / (rows * halvings))  # in blocks: beyond it, any double decays to zero
    parts = stored(df.select(F.struct(*keys).alias("series"), F.struct("*").alias("row"))
                   .repartitionByRange("series", f"row.{order}").withColumn("part", F.spark_partition_id()), "series")
    before = Window.partitionBy("series").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("series", "part").count().select(
        "series", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    # Rows equal in the order and in all values may change places without effect.
    within = Window.partitionBy("series", "part").orderBy(f"row.{order}", *(f"row.{c}" for c in cols))
    position = F.col("offset") + F.col("number") - 1
    numbered = parts.withColumn("number", F.row_number().over(within)).join(offsets, ["series", "part"]).select(
        "series", "row", F.floor(position / rows).alias("block"), (position % rows).alias("place"))

    sums = {}  # name -> what each row adds to it
    for i, column in enumerate(cols):
        x = F.col(f"row.{column}").cast("double")
        sums |= {f"num{i}": x, f"den{i}": F.when(x.isNotNull(), 1.0)}

    def decay(n):
        return F.pow(F.lit(r), n)

    blocks = numbered.groupBy("series", "block").agg(
        *(F.sum(x * decay(rows - 1 - F.col("place"))).alias(name) for name, x in sums.items()))
    carried = blocks.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(reach)))).groupBy(
        "series", (F.col("block") + F.col("ahead")).alias("block")).agg(
        *(F.sum(F.col(name) * decay((F.col("ahead") - 1) * rows)).alias(name) for name in sums))
    so_far = Window.partitionBy("series", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    own = numbered.select("*", *(F.sum(x * decay(-F.col("place"))).over(so_far).alias(f"own_{name}")
                                 for name, x in sums.items()))

    def total(name):
        return (F.coalesce(f"own_{name}", F.lit(0.0)) * decay(F.col("place"))
                + F.coalesce(name, F.lit(0.0)) * decay(F.col("place") + 1))

    return own.join(carried, ["series", "block"], "left").select(
        "row.*", *(F.try_divide(total(f"num{i}"), total(f"den{i}")).alias(name) for i, name in enumerate(cols.values())))


def latest_per_group(df: DataFrame, keys: Sequence[str], order: str,
                     cols: Sequence[str]) -> DataFrame:
    """Per group, each column's value at the latest ``order`` where it is non-NULL."""
    aggs = [F.max(F.struct(F.when(F.col(c).isNotNull(), F.col(order)).alias("o"),
                           F.col(c).alias("v")))["v"].alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def clean_outcome(outcome: DataFrame) -> DataFrame:
    """Vandalism rows with county upper-cased, exact repeats kept once."""
    return outcome.select(F.upper("county").alias("county"), "incidents").distinct()


def ordered_split(joined: DataFrame, order: Sequence[str], n_train: int = 60,
                  by: Sequence[str] = ()) -> DataFrame:
    """First ``n_train`` rows by ``order`` are 'train', the rest 'test' (per ``by`` group).

    Meant for per-county tables (one row per county): the window holds at most a
    few hundred rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (joined.withColumn("_r", F.row_number().over(w))
            .withColumn("split", F.when(F.col("_r") <= n_train, F.lit("train"))
                        .otherwise(F.lit("test"))).drop("_r"))


def outcome_split(features: DataFrame, outcome: DataFrame, n_train: int = 60) -> DataFrame:
    """Inner join of county features and outcome, split by (county, incidents)."""
    joined = features.join(clean_outcome(outcome), "county", "inner")
    return ordered_split(joined, ["county", "incidents"], n_train)


def regression_report(split_rows: DataFrame, f1: str = "f1", f2: str = "f2",
                      label: str = "incidents", by: Sequence[str] = ("model",)):
    """Fit on 'train' per model, predict every row; returns (report, predictions)."""
    by = list(by)
    fit = least_squares_2(split_rows.where(F.col("split") == "train"), f1, f2, label, by)
    pred = split_rows.join(F.broadcast(fit.select(*by, "w1", "w2", "b")), by, "inner")
    pred = pred.withColumn("prediction", F.col("w1") * F.col(f1) + F.col("w2") * F.col(f2)
                           + F.col("b"))
    err = F.col(label) - F.col("prediction")
    scores = pred.groupBy(*by).agg(
        F.count_if(F.col("split") == "train").cast("int").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("int").alias("n_test"),
        F.avg(F.when(F.col("split") == "test", err * err)).alias("test_mse"))
    report = scores.join(fit.select(*by, "w1", "w2", "b"), by, "inner").select(
        *by, "n_train", "n_test", "w1", "w2", "b", "test_mse")
    return report, pred
