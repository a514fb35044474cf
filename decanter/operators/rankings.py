"""Top-k rankings of vendors, items, stores and cities by bottles sold.

Ties are broken by the grouping keys so results are deterministic. A global
top-k is ``orderBy(...).limit(k)``, which Spark runs as a distributed
take-ordered (each task keeps k rows). Per-group top-k uses ``row_number``
filtered to ``<= k``, which Spark turns into a group limit applied before the
shuffle as well as after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _all_present(keys):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def entity_totals(sales: DataFrame, keys, measure: str = "bottles_sold",
                  amount: str = "sale_dollars") -> DataFrame:
    """Total bottles (bigint) and dollars per group, groups with a NULL key left out."""
    return (sales.where(_all_present(keys)).groupBy(*keys)
            .agg(F.sum(measure).cast("long").alias("total_bottles"),
                 F.sum(amount).alias("total_dollars")))


def top_entities(sales: DataFrame, keys, k: int = 10) -> DataFrame:
    """The k groups with the most bottles, ties to the smaller keys, ranked 1..k."""
    order = [F.desc("total_bottles")] + [F.asc(c) for c in keys]
    top = entity_totals(sales, keys).orderBy(*order).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), *keys, "total_bottles", "total_dollars")


def top_vendors(sales: DataFrame, k: int = 10) -> DataFrame:
    return top_entities(sales, ["vendor_name"], k)


def top_items(sales: DataFrame, k: int = 10) -> DataFrame:
    return top_entities(sales, ["item_name"], k)


def top_stores(sales: DataFrame, k: int = 10) -> DataFrame:
    return top_entities(sales, ["store_name", "city"], k)


def top_cities(sales: DataFrame, k: int = 10) -> DataFrame:
    return top_entities(sales, ["city"], k)


# Grouping-set layout of the four rankings: (ranking name, grouping columns).
POPULARITY_RANKINGS = (
    ("vendor", ["vendor_name"]),
    ("item", ["item_name"]),
    ("store", ["store_name", "city"]),
    ("city", ["city"]),
)


def popularity_rankings(sales: DataFrame, k: int = 10) -> DataFrame:
    """All four rankings in one pass over the sales, using grouping sets.

    Output: ranking, rank, name, city (the store's city for 'store', else NULL),
    total_bottles, total_dollars.
    """
    cols = ["vendor_name", "item_name", "store_name", "city"]
    sets = [[F.col(c) for c in group] for _, group in POPULARITY_RANKINGS]
    agg = (sales.groupingSets(sets, *[F.col(c) for c in cols])
           .agg(F.sum("bottles_sold").cast("long").alias("total_bottles"),
                F.sum("sale_dollars").alias("total_dollars"),
                F.grouping_id(*cols).alias("_gid")))
    ranking = None
    name = None
    city = None
    for label, group in POPULARITY_RANKINGS:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in group)
        is_set = F.col("_gid") == gid
        present = _all_present(group)
        cond = is_set & present
        ranking = F.when(cond, F.lit(label)) if ranking is None else ranking.when(cond, F.lit(label))
        name = (F.when(is_set, F.col(group[0])) if name is None
                else name.when(is_set, F.col(group[0])))
        if label == "store":
            city = F.when(is_set, F.col("city"))
    labelled = agg.select(ranking.alias("ranking"), name.alias("name"), city.alias("city"),
                          "total_bottles", "total_dollars").where(F.col("ranking").isNotNull())
    w = Window.partitionBy("ranking").orderBy(F.desc("total_bottles"), F.asc("name"),
                                              F.asc_nulls_first("city"))
    ranked = labelled.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("ranking", "rank", "name", "city", "total_bottles", "total_dollars")


def top_n_per_group(df: DataFrame, group_keys, item_key: str, measure: str,
                    n: int | None = 5) -> DataFrame:
    """The n largest rows per group by measure (all, if n is None), ties to the smaller item;
    adds ``rank``."""
    w = Window.partitionBy(*group_keys).orderBy(F.desc(measure), F.asc(item_key))
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col("rank") <= n)
