"""What stores buy: why sales change, when items are reordered, what they will need, and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.operators.models import linear_fit
from decanter.session import stored

CUBE_DIMENSIONS = ("year", "county", "category_name", "vendor_name")
FORECAST_FEATURES = ["last_year", "year_before", "monthly_mean"]


def sales_growth_breakdown(sales: DataFrame) -> DataFrame:
    """Each county's yearly change in dollars, split into opened and closed stores, prices and volume.

    Every year after the first one is compared with the year before. ``price`` is what the bottles
    of items that a store bought in both years cost more than they would have at last year's price;
    ``volume`` is the rest. Lines without a county or item are left out.
    """
    lines = sales.where(F.col("county").isNotNull() & F.col("item_id").isNotNull()).select(
        F.upper("county").alias("county"), F.year("sale_date").alias("year"), "store_id", "item_id",
        "bottles_sold", "sale_dollars")
    first, last = lines.agg(F.min("year"), F.max("year")).first()
    # Each line counts in its own year and as the past of the next one, so no join is needed.
    now = F.explode(F.array(F.lit(True), F.lit(False))).alias("now")
    seen = lines.select("*", now).withColumn("year", F.col("year") + F.when(F.col("now"), 0).otherwise(1)).where(
        (F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last)))

    def total(column: str, now: bool):
        return F.sum(F.when(F.col("now") == now, F.col(column)))

    items = seen.groupBy("county", "year", "store_id", "item_id").agg(
        total("sale_dollars", True).alias("dollars"), total("sale_dollars", False).alias("previous"),
        total("bottles_sold", True).alias("bottles"), total("bottles_sold", False).alias("previous_bottles"))
    price = F.col("dollars") - F.col("bottles") * F.col("previous") / F.col("previous_bottles")
    stores = items.groupBy("county", "year", "store_id").agg(
        F.sum("dollars").alias("dollars"), F.sum("previous").alias("previous"), F.sum(price).alias("price"))

    def summed(column):
        return F.coalesce(F.sum(column), F.lit(0.0))

    parts = stores.groupBy("county", "year").agg(
        summed("previous").alias("previous_dollars"), summed("dollars").alias("dollars"),
        summed(F.when(F.col("previous").isNull(), F.col("dollars"))).alias("opened"),
        (-summed(F.when(F.col("dollars").isNull(), F.col("previous")))).alias("closed"),
        summed("price").alias("price"))
    return parts.withColumn("volume", F.col("dollars") - F.col("previous_dollars") - F.col("opened")
                            - F.col("closed") - F.col("price"))


def reorder_schedule(sales: DataFrame) -> DataFrame:
    """How often each store reorders each item that it bought on two days or more, and how late it is.

    ``days_late`` above 0: more days than the mean gap have passed up to the last day of all sales.
    ``store_last_date`` tells a dropped item from a store that no longer orders.
    """
    stores = stored(sales.groupBy("store_id").agg(F.max("sale_date").alias("store_last_date")), "last-orders")
    end = stores.agg(F.max("store_last_date")).first()[0]
    days = sales.where(F.col("item_id").isNotNull()).groupBy("store_id", "item_id", "sale_date").agg(
        F.sum("bottles_sold").alias("bottles"))
    pairs = days.groupBy("store_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"), F.sum("bottles").alias("bottles")).where(F.col("n_days") > 1)
    gap = F.datediff("last_date", "first_date") / (F.col("n_days") - 1)
    return pairs.join(stores, "store_id").select(
        "store_id", "item_id", "n_days", "last_date", gap.alias("mean_gap"),
        (F.col("bottles") / F.col("n_days")).alias("bottles_per_day"),
        (F.datediff(F.lit(end), "last_date") - gap).alias("days_late"), "store_last_date")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Totals for every subset of year, county, category and vendor; ``grouped_by`` names the subset.

    A NULL outside the subset means all values; inside it, NULL is a value like any other.
    Stores are counted exactly: the lines are first summed per store, then once more without it.
    """
    dims = list(CUBE_DIMENSIONS)
    sums = {"n_lines": F.count(F.lit(1)), "total_bottles": F.sum("bottles_sold").cast("long"),
            "total_dollars": F.sum("sale_dollars"), "total_liters": F.sum("volume_liters")}
    finest = sales.withColumns({"year": F.year("sale_date"), "county": F.upper("county")}).groupBy(
        *dims, "store_id").agg(*(value.alias(name) for name, value in sums.items()))
    subsets = [[d for i, d in enumerate(dims) if chosen >> i & 1] for chosen in range(2 ** len(dims))]
    again = [F.sum(name).alias(name) for name in sums]
    per_store = finest.groupingSets([[F.col(c) for c in [*subset, "store_id"]] for subset in subsets],
                                    *(F.col(c) for c in [*dims, "store_id"])).agg(
        F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dims)).alias("grouped_by"), *again)
    return per_store.groupBy("grouped_by", *dims).agg(F.count("store_id").alias("n_stores"), *again).select(
        "grouped_by", *dims, "n_lines", "n_stores", "total_bottles", "total_dollars", "total_liters")


def _item_months(history: DataFrame, year: int) -> DataFrame:
    """The twelve months of ``year`` for every item sold before it, with what earlier years say of them."""
    def bottles(year: int, month):
        return F.coalesce(F.try_element_at("sold", F.lit(year * 12) + month), F.lit(0))

    months = history.where(F.exists(F.map_keys("sold"), lambda m: m <= year * 12)).select(
        "item_id", "sold", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    month = F.col("month")
    return months.select("item_id", "month", bottles(year, month).alias("bottles"),
                         bottles(year - 1, month).alias("last_year"), bottles(year - 2, month).alias("year_before"),
                         (sum(bottles(year - 1, F.lit(m)) for m in range(1, 13)) / 12).alias("monthly_mean"))


def item_demand_forecast(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly bottles of each item in ``year``, forecast from the years before it.

    A linear model weighs the same month of the two years before and last year's monthly mean, as
    fits the year before best; without such a year the forecast repeats last year. ``bottles`` is
    what was sold, NULL for months after the last sale.
    """
    period = F.year("sale_date") * 12 + F.month("sale_date")  # December of a year: 12 * year + 12
    monthly = sales.where(F.col("item_id").isNotNull()).groupBy("item_id", period.alias("period")).agg(
        F.sum("bottles_sold").cast("long").alias("bottles"))
    # An item has one entry a month at most.
    history = stored(monthly.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "bottles"))).alias("sold")), "item-history")
    last = history.agg(F.max(F.array_max(F.map_keys("sold")))).first()[0]
    past = _item_months(history, year - 1)
    weights, base = ([1.0, 0.0, 0.0], 0.0) if past.isEmpty() else linear_fit(past, FORECAST_FEATURES, "bottles")
    expected = sum((F.col(name) * weight for name, weight in zip(FORECAST_FEATURES, weights)), F.lit(base))
    return _item_months(history, year).select(
        "item_id", "month", F.when(F.lit(year * 12) + F.col("month") <= F.lit(last), F.col("bottles")).alias("bottles"),
        "last_year", F.greatest(expected, F.lit(0.0)).alias("forecast"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast beside that of repeating last year, over the months with sales data."""
    def error(column: str):
        return F.avg(F.pow(F.col("bottles") - F.col(column), 2))

    return forecast.where(F.col("bottles").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"), error("forecast").alias("mse_forecast"), error("last_year").alias("mse_last_year"))
