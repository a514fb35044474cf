"""Store performance against nearby amenities: POI counts, features, rates, trimming, buckets.

Where an operator takes ``by``, these columns lead its rows and each of their values is
studied separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.dates import tenure_years
from decanter.functions.numeric import bucketize, ratio
from decanter.operators.joins import join_lookup, join_fixed

FEATURES = ("bars", "restaurants", "stadiums", "supermarkets")
RATES = ("transactions_per_year", "dollars_per_year", "liters_per_year",
         "dollars_per_transaction", "liters_per_transaction")
INF = float("inf")
# Right-closed buckets per feature: edges and labels.
BUCKETS = {
    "bars": ((-1, 0, 5, 10, INF), ("0", "1-5", "6-10", "11+")),
    "restaurants": ((-1, 0, 10, 20, INF), ("0", "1-10", "11-20", "21+")),
    "stadiums": ((-1, 0, INF), ("0", "1+")),
    "supermarkets": ((-1, 0, 2, INF), ("0", "1-2", "3+")),
}
TAGS = ("amenity", "leisure", "shop")


def poi_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """POIs per (store_name, amenity, leisure, shop); an absent tag reads 'None'."""
    filled = pairs.select(*by, "store_name", "poi_id",
                          *[F.coalesce(F.col(t), F.lit("None")).alias(t) for t in TAGS])
    return (filled.groupBy(*by, "store_name", *TAGS)
            .agg(F.countDistinct("poi_id").cast("long").alias("count")))


def amenity_features(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per store: restaurants, bars, stadium rows and supermarkets from the POI counts."""
    c = F.col("count")
    return counts.groupBy(*by, "store_name").agg(
        F.sum(F.when(F.col("amenity").isin("restaurant", "cafe"), c).otherwise(0)).cast("long")
        .alias("restaurants"),
        F.sum(F.when(F.col("amenity").isin("bar", "pub"), c).otherwise(0)).cast("long").alias("bars"),
        F.count_if(F.col("leisure") != "None").cast("long").alias("stadiums"),
        F.sum(F.when(F.col("shop") != "None", c).otherwise(0)).cast("long").alias("supermarkets"))


def store_summary(sales: DataFrame, county: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per store name: transactions, dollars, bottles, litres, first and last sale date.

    With ``county`` (upper case), only lines whose upper-cased county matches.
    """
    df = sales.where(F.col("store_name").isNotNull())
    if county is not None:
        df = df.where(F.upper("county") == F.lit(county.upper()))
    return df.groupBy(*by, "store_name").agg(
        F.count("invoice_id").alias("n_transactions"),
        F.sum("sale_dollars").alias("total_dollars"),
        F.sum("bottles_sold").cast("long").alias("total_bottles"),
        F.sum("volume_liters").alias("total_liters"),
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))


def store_performance(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rates per year of tenure and per transaction, for stores open at least half a year."""
    t = tenure_years("first_date", "last_date")
    df = summary.withColumn("tenure_years", t).where(F.col("tenure_years") > 0)
    return df.select(
        *by, "store_name", "tenure_years",
        ratio("n_transactions", "tenure_years").alias("transactions_per_year"),
        ratio("total_dollars", "tenure_years").alias("dollars_per_year"),
        ratio("total_liters", "tenure_years").alias("liters_per_year"),
        ratio("total_dollars", "n_transactions").alias("dollars_per_transaction"),
        ratio("total_liters", "n_transactions").alias("liters_per_transaction"))


def store_amenity_table(performance: DataFrame, features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every store's rates beside its amenity features, 0 where it has none."""
    joined = join_lookup(performance, features, [*by, "store_name"], "left")
    return joined.select(*by, "store_name", *RATES,
                         *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f) for f in FEATURES])


def feature_rate_pairs(table: DataFrame, features: Sequence[str] = FEATURES,
                       rates: Sequence[str] = RATES, by: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per store, feature and rate with x (feature) and y (rate)."""
    items = [F.struct(F.lit(f).alias("feature"), F.lit(r).alias("metric"),
                      F.col(f).cast("double").alias("x"), F.col(r).cast("double").alias("y"))
             for f in features for r in rates]
    return (table.select(*by, "store_name", F.explode(F.array(*items)).alias("_p"))
            .select(*by, "_p.feature", "_p.metric", "store_name", "_p.x", "_p.y"))


def iqr_trimmed(pairs: DataFrame, factor: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Rows inside the Tukey fences of both x and y, per (feature, metric).

    Quartiles are exact and interpolated. x's fences are widened to cover [0, 1].
    The fences (one row per pair of a fixed list, and group) are broadcast back.
    """
    q = F.array(F.lit(0.25), F.lit(0.75))
    fences = pairs.groupBy(*by, "feature", "metric").agg(
        F.percentile(F.col("x"), q).alias("qx"), F.percentile(F.col("y"), q).alias("qy"))
    iqr_x = F.col("qx")[1] - F.col("qx")[0]
    iqr_y = F.col("qy")[1] - F.col("qy")[0]
    fences = fences.select(
        *by, "feature", "metric",
        F.least(F.col("qx")[0] - factor * iqr_x, F.lit(0.0)).alias("x_lo"),
        F.greatest(F.col("qx")[1] + factor * iqr_x, F.lit(1.0)).alias("x_hi"),
        (F.col("qy")[0] - factor * iqr_y).alias("y_lo"),
        (F.col("qy")[1] + factor * iqr_y).alias("y_hi"))
    joined = join_fixed(pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull()), fences,
                        [*by, "feature", "metric"])
    kept = joined.where(F.col("x").between(F.col("x_lo"), F.col("x_hi"))
                        & F.col("y").between(F.col("y_lo"), F.col("y_hi")))
    return kept.select(*by, "feature", "metric", "store_name", "x", "y")


def _bucket_column(buckets=BUCKETS):
    expr = None
    for feature, (edges, labels) in buckets.items():
        b = bucketize(F.col("x"), edges, labels)
        cond = F.col("feature") == F.lit(feature)
        expr = F.when(cond, b) if expr is None else expr.when(cond, b)
    return expr


def bucket_grid(groups: DataFrame, buckets=BUCKETS, rates: Sequence[str] = RATES) -> DataFrame:
    """Every (feature, metric, bucket) label combination for each row of ``groups``."""
    items = [F.struct(F.lit(f).alias("feature"), F.lit(r).alias("metric"), F.lit(lab).alias("bucket"),
                      F.lit(i).alias("bucket_order"))
             for f, (_, labels) in buckets.items() for r in rates for i, lab in enumerate(labels)]
    return (groups.select("*", F.explode(F.array(*items)).alias("_g"))
            .select(*groups.columns, "_g.*"))


def bucket_stats(pairs: DataFrame, buckets=BUCKETS, rates: Sequence[str] = RATES,
                 groups: DataFrame | None = None) -> DataFrame:
    """n, mean and sample stddev of y per (feature, metric, bucket of x); empty buckets kept.

    With ``groups``, a table of distinct keys, separately for each of them.
    """
    by = groups.columns if groups is not None else []
    labelled = pairs.withColumn("bucket", _bucket_column(buckets)).where(F.col("bucket").isNotNull())
    stats = labelled.groupBy(*by, "feature", "metric", "bucket").agg(
        F.count("y").alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("stddev"))
    grid = bucket_grid(groups if by else pairs.sparkSession.range(1).select(), buckets, rates)
    return (grid.join(stats, [*by, "feature", "metric", "bucket"], "left")
            .select(*by, "feature", "metric", "bucket",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "stddev"))
