"""County study: population cleaning, county summaries and metrics, rankings, map tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.geo import ring_area_centroid
from decanter.functions.numeric import ratio
from decanter.operators.joins import join_fixed
from decanter.operators.spatial import locate_on_map
from decanter.session import stored

COUNTY_METRICS = ("n_stores", "sales_per_store_musd", "liters_per_person", "yearly_sales_musd")
#: First and last year of the county study.
STUDY_YEARS = (2014, 2023)


def clean_population(raw: DataFrame, state: str = "Plainsland") -> DataFrame:
    """Census rows ``.NAME County, <state>`` to (county upper case, population int).

    Other rows (such as the state total) are dropped; a count that is not a whole
    number after removing thousands separators gives NULL.
    """
    area = F.trim(F.col("area"))
    pattern = r"^\. *(.+) County, \Q" + state + r"\E$"
    county = F.upper(F.regexp_extract(area, pattern, 1))
    population = F.regexp_replace(F.col("estimate"), ",", "").try_cast("int")
    return raw.where(area.rlike(pattern)).select(county.alias("county"),
                                                 population.alias("population"))


def in_period(years: tuple[int, int] = STUDY_YEARS, date_col: str = "sale_date"):
    """Whether a date lies in the first to last year, as a range that reaches the scan."""
    return F.col(date_col).between(F.lit(f"{years[0]:04}-01-01").cast("date"), F.lit(f"{years[1]:04}-12-31").cast("date"))


def county_sales(sales: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Sales of the period with county upper-cased; NULL counties left out."""
    return (sales.where(in_period(years) & F.col("county").isNotNull())
            .withColumn("county", F.upper("county")))


def county_summary(sales: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Per county: exact distinct stores, dollars, litres, and both per year of the period."""
    n_years = years[1] - years[0] + 1
    agg = county_sales(sales, years).groupBy("county").agg(
        F.countDistinct("store_name").alias("n_stores"),
        F.sum("sale_dollars").alias("total_dollars"),
        F.sum("volume_liters").alias("total_liters"))
    return agg.select("county", F.col("n_stores").cast("long").alias("n_stores"),
                      "total_dollars", "total_liters",
                      (F.col("total_dollars") / n_years).alias("dollars_per_year"),
                      (F.col("total_liters") / n_years).alias("liters_per_year"))


def category_preferences(sales: DataFrame) -> DataFrame:
    """Each category's share of a county's litres, and that share over the whole state's.

    Only the totals by county and category are read more than once.
    """
    liters = F.col("total_liters")
    totals = stored(sales.dropna(subset=["county", "category_name", "volume_liters"])
                    .groupBy(F.upper("county").alias("county"), "category_name")
                    .agg(F.sum("volume_liters").alias("total_liters")), "category-liters")
    state = totals.agg(F.sum(liters)).first()[0]
    shares = totals.join(totals.groupBy("county").agg(F.sum(liters).alias("of_county")), "county").join(
        totals.groupBy("category_name").agg(F.sum(liters).alias("of_category")), "category_name")
    share, state_share = 100 * ratio(liters, "of_county"), 100 * ratio("of_category", F.lit(state))
    return shares.select("county", "category_name", "total_liters", share.alias("share_pct"),
                         state_share.alias("state_share_pct"), ratio(share, state_share).alias("preference"))


def location_verdicts(points: DataFrame, sales: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Store points against the county map and the county that most of a store's lines name.

    ``verdict`` is the first that applies: 'no_point', 'outside_state', 'other_county', 'ok'.
    """
    lines = sales.where("county IS NOT NULL").groupBy("store_name", F.upper("county").alias("name")).count()
    named = lines.groupBy("store_name").agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("invoice_county"))
    located = locate_on_map(points, boundaries.withColumn("county", F.upper("county")), "county")
    verdict = (F.when(F.col("lon").isNull() | F.col("lat").isNull(), "no_point")
               .when(F.col("map_county").isNull(), "outside_state")
               .when(F.col("invoice_county") != F.col("map_county"), "other_county").otherwise("ok"))
    return (located.withColumnRenamed("map_region", "map_county").join(named, "store_name", "left")
            .select("store_name", "lon", "lat", "invoice_county", "map_county", verdict.alias("verdict")))


def approx_county_store_counts(sales: DataFrame, rsd: float = 0.01,
                               years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Per county: HyperLogLog++ estimate of distinct store names, in bounded memory."""
    return (county_sales(sales, years).groupBy("county")
            .agg(F.approx_count_distinct("store_name", rsd).cast("long").alias("approx_stores")))


def county_metrics(summary: DataFrame, population: DataFrame) -> DataFrame:
    """County rates after joining the population (both tables hold one row per county)."""
    joined = summary.join(population, "county", "inner")
    return joined.select(
        "county", "population", "n_stores",
        ratio(F.col("dollars_per_year"), F.col("n_stores"), 1e6).alias("sales_per_store_musd"),
        ratio(F.col("liters_per_year"), F.col("population")).alias("liters_per_person"),
        ratio(F.col("dollars_per_year"), F.lit(1.0), 1e6).alias("yearly_sales_musd"))


def metrics_long(metrics: DataFrame, names: Sequence[str] = COUNTY_METRICS) -> DataFrame:
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in names]
    return (metrics.select("county", F.explode(F.array(*items)).alias("_m"))
            .select("county", "_m.metric", "_m.value"))


def top_counties_by_metric(metrics: DataFrame, k: int = 5,
                           names: Sequence[str] = COUNTY_METRICS) -> DataFrame:
    """The k counties with the largest non-NULL value of each metric, ties to the smaller name."""
    long = metrics_long(metrics, names).where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.desc("value"), F.asc("county"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("metric", "rank", "county", "value"))


def choropleth_table(boundaries: DataFrame, metrics: DataFrame,
                     names: Sequence[str] = COUNTY_METRICS) -> DataFrame:
    """Every boundary county (as spelled there) with its metrics, NULL where it has none."""
    counties = boundaries.select("county").distinct()
    m = metrics.select(F.col("county").alias("_key"), *names)
    return (counties.join(m, F.upper(counties["county"]) == m["_key"], "left")
            .select("county", *names))


def county_centroids(boundaries: DataFrame) -> DataFrame:
    """Area centroid of each county over all its parts; holes weigh negatively.

    Orientation-free: each ring's area counts with its absolute value, positive
    for the outer ring (first) and negative for holes.
    """
    rings = boundaries.select("county", F.posexplode("rings").alias("i", "ring"))
    area2, cx6, cy6 = ring_area_centroid(F.col("ring"))
    per_ring = rings.select("county", "i", area2.alias("a2"), cx6.alias("cx6"), cy6.alias("cy6"))
    sign = F.when(F.col("i") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    weight = sign * F.abs(F.col("a2")) / 2
    cx = F.try_divide(F.col("cx6"), 3 * F.col("a2"))
    cy = F.try_divide(F.col("cy6"), 3 * F.col("a2"))
    agg = per_ring.where(F.col("a2") != 0).groupBy("county").agg(
        F.sum(weight * cx).alias("sx"), F.sum(weight * cy).alias("sy"), F.sum(weight).alias("sw"))
    return agg.select("county", F.try_divide(F.col("sx"), F.col("sw")).alias("lon"),
                      F.try_divide(F.col("sy"), F.col("sw")).alias("lat"))


def metric_histogram(metrics: DataFrame, bins: int = 10,
                     names: Sequence[str] = COUNTY_METRICS) -> DataFrame:
    """Equal-width bins between each metric's minimum and maximum, with counts.

    A metric whose values are all equal has one bin holding them all.
    """
    long = metrics_long(metrics, names).where(F.col("value").isNotNull())
    bounds = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count(F.lit(1)).alias("cnt"))
    joined = join_fixed(long, bounds, "metric")  # a row for each metric
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col("value") - F.col("lo"), width)).cast("int")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)))
    counts = joined.select("metric", b.alias("bin")).groupBy("metric", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.lit(bins - 1))
    grid = bounds.select("metric", "lo", "hi", F.explode(F.sequence(F.lit(0), n_bins)).alias("bin"))
    full = grid.join(counts, ["metric", "bin"], "left")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).when(
        F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width)
    return full.select("metric", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                       upper.alias("upper"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def yearly_sales_per_capita(sales: DataFrame, population: DataFrame,
                            years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Dollars and litres per resident for each (county, year) of the period."""
    per_year = county_sales(sales, years).groupBy(
        "county", F.year("sale_date").alias("year")).agg(
        F.sum("sale_dollars").alias("total_dollars"), F.sum("volume_liters").alias("total_liters"))
    joined = per_year.join(population, "county", "inner")
    return joined.select("county", F.col("year").cast("int").alias("year"), "population",
                         "total_dollars", "total_liters",
                         ratio("total_dollars", "population").alias("dollars_per_person"),
                         ratio("total_liters", "population").alias("liters_per_person"))
