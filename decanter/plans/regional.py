"""County study: population, store counts, sales per store, litres per person, maps.

``years`` gives the first and last year of the study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import regional, spatial
from decanter.operators.regional import STUDY_YEARS
from decanter.plans import inputs
from decanter.plans.amenities import parse_store_coordinates
from decanter.session import stored
from decanter.sources.sinks import report_sink
from decanter.sources.tables import read_table


def _population(spark: SparkSession, base: str) -> DataFrame:
    return regional.clean_population(read_table(spark, base, "county_population"), inputs.STATE)


def clean_population(spark: SparkSession, base: str) -> DataFrame:
    return _population(spark, base)


def county_summary(spark: SparkSession, base: str, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.county_summary(inputs.clean_sales(spark, base), years)


def county_category_preferences(spark: SparkSession, base: str) -> DataFrame:
    return regional.category_preferences(inputs.clean_sales(spark, base))


def store_location_check(spark: SparkSession, base: str, out_dir: str | None = None,
                         years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Whether each store's point is inside the state, and in the county that its invoices name.

    With ``out_dir``, writes the map table: the points inside the state of stores that sold
    something in the period of the county study.
    """
    sales = inputs.clean_sales(spark, base)
    checked = regional.location_verdicts(parse_store_coordinates(spark, base).select("store_name", "lon", "lat"),
                                         sales, read_table(spark, base, "county_boundaries"))
    if out_dir:
        inside = checked.where(F.col("verdict").isin("ok", "other_county"))
        selling = sales.where(regional.in_period(years)).select("store_name")
        report_sink({"store_map": inside.join(selling, "store_name", "left_semi")}, out_dir,
                    {"store_map": ["store_name"]})
    return checked


def approx_county_store_counts(spark: SparkSession, base: str,
                               years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.approx_county_store_counts(inputs.clean_sales(spark, base), years=years)


def county_metrics(spark: SparkSession, base: str, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.county_metrics(county_summary(spark, base, years), _population(spark, base))


def top_counties_by_metric(spark: SparkSession, base: str, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.top_counties_by_metric(county_metrics(spark, base, years))


def county_choropleth_table(spark: SparkSession, base: str,
                            years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.choropleth_table(read_table(spark, base, "county_boundaries"),
                                     county_metrics(spark, base, years))


def county_centroids(spark: SparkSession, base: str) -> DataFrame:
    return regional.county_centroids(read_table(spark, base, "county_boundaries"))


def county_metric_histogram(spark: SparkSession, base: str,
                            years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.metric_histogram(stored(county_metrics(spark, base, years), "county-metrics"))


def county_yearly_sales_per_capita(spark: SparkSession, base: str,
                                   years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    return regional.yearly_sales_per_capita(inputs.clean_sales(spark, base),
                                            _population(spark, base), years)


def county_market_report(spark: SparkSession, base: str, out_dir: str | None = None,
                         years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """County metrics; with ``out_dir`` also the top-five lists, the map table of every
    boundary county and one point inside the state per store name of the period."""
    sales = inputs.clean_sales(spark, base)
    metrics = regional.county_metrics(regional.county_summary(sales, years), _population(spark, base))
    if out_dir:
        metrics = stored(metrics, "county-metrics")
        boundaries = read_table(spark, base, "county_boundaries")
        period = regional.county_sales(sales, years)
        store_points = spatial.parse_coordinates(
            period.groupBy("store_name").agg(F.min("store_location").alias("store_location"))
            .where(F.col("store_name").isNotNull()))
        inside = spatial.locate_on_map(store_points, boundaries, "county").where("map_region IS NOT NULL")
        report_sink({
            "top_counties": regional.top_counties_by_metric(metrics),
            "county_map": regional.choropleth_table(boundaries, metrics),
            "county_centroids": regional.county_centroids(boundaries),
            "store_points": inside.drop("map_region"),
        }, out_dir, {"top_counties": ["metric", "rank"], "county_map": ["county"],
                     "county_centroids": ["county"], "store_points": ["store_name"]})
    return metrics
