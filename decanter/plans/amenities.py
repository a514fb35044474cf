"""Stores of the focus county, nearby points of interest, and their effect on store rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import amenities, locations, spatial
from decanter.plans import inputs
from decanter.session import stored
from decanter.sources.sinks import report_sink
from decanter.sources.tables import read_table

RADIUS_M = 2000.0


def parse_store_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Longitude and latitude of each store from its WKT location."""
    directory = locations.store_directory(inputs.store_fills(spark, base))
    return spatial.parse_coordinates(directory.select("store_name", "store_location"))


def mercator_store_points(spark: SparkSession, base: str) -> DataFrame:
    return spatial.mercator_points(parse_store_coordinates(spark, base)).select("store_name", "x", "y")


def _polygons(spark: SparkSession, base: str, county: str) -> DataFrame:
    return spatial.county_polygons(read_table(spark, base, "county_boundaries"), county)


def stores_in_county(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY) -> DataFrame:
    coords = parse_store_coordinates(spark, base)
    return spatial.points_in_region(coords, _polygons(spark, base, county)).select(
        "store_name", "lon", "lat")


def select_county_pois(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY) -> DataFrame:
    pois = spatial.select_pois(read_table(spark, base, "pois"))
    inside = spatial.pois_in_region(pois, _polygons(spark, base, county))
    return inside.select("poi_id", "amenity", "leisure", "shop", "vertices")


def _all_pois(spark: SparkSession, base: str) -> DataFrame:
    return spatial.unique_pois(read_table(spark, base, "pois")).select(
        "poi_id", "amenity", "leisure", "shop", "vertices")


def store_poi_pairs(spark: SparkSession, base: str, radius_m: float = RADIUS_M) -> DataFrame:
    coords = parse_store_coordinates(spark, base)
    return spatial.radius_pairs(coords, _all_pois(spark, base), radius_m, "mercator")


def store_poi_pairs_haversine(spark: SparkSession, base: str, radius_m: float = RADIUS_M) -> DataFrame:
    coords = parse_store_coordinates(spark, base)
    return spatial.radius_pairs(coords, _all_pois(spark, base), radius_m, "haversine")


def store_summary(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY) -> DataFrame:
    return amenities.store_summary(inputs.clean_sales(spark, base), county)


def _poi_counts(spark: SparkSession, base: str, summary: DataFrame, county: str, radius_m: float) -> DataFrame:
    stores = stores_in_county(spark, base, county).join(summary, "store_name", "left_semi")
    pairs = spatial.radius_pairs(stores, select_county_pois(spark, base, county), radius_m, "mercator")
    return amenities.poi_counts(pairs)


def store_poi_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                     county: str = inputs.FOCUS_COUNTY, radius_m: float = RADIUS_M) -> DataFrame:
    """Selected POIs within the radius (Mercator) of each of the county's stores, by tag combination."""
    counts = _poi_counts(spark, base, store_summary(spark, base, county), county, radius_m)
    if out_dir:
        report_sink({"store_poi_counts": counts}, out_dir,
                    {"store_poi_counts": ["store_name", "amenity", "leisure", "shop"]})
    return counts


def amenity_features(spark: SparkSession, base: str) -> DataFrame:
    return amenities.amenity_features(store_poi_counts(spark, base))


def store_performance(spark: SparkSession, base: str) -> DataFrame:
    return amenities.store_performance(store_summary(spark, base))


def store_amenity_table(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY,
                        radius_m: float = RADIUS_M) -> DataFrame:
    """Store rates beside amenity features. Sales are read once, into one row per store."""
    summary = stored(store_summary(spark, base, county), "store-summary")
    features = amenities.amenity_features(_poi_counts(spark, base, summary, county, radius_m))
    return amenities.store_amenity_table(amenities.store_performance(summary), features)


def _pairs(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY,
           radius_m: float = RADIUS_M) -> DataFrame:
    # One row per store x feature x rate; read by the fences and by the filter.
    return stored(amenities.feature_rate_pairs(store_amenity_table(spark, base, county, radius_m)), "rates")


def iqr_trimmed_stores(spark: SparkSession, base: str) -> DataFrame:
    return amenities.iqr_trimmed(_pairs(spark, base))


def amenity_bucket_stats(spark: SparkSession, base: str) -> DataFrame:
    return amenities.bucket_stats(_pairs(spark, base))


def amenity_effect_report(spark: SparkSession, base: str, county: str = inputs.FOCUS_COUNTY,
                          radius_m: float = RADIUS_M) -> DataFrame:
    """Bucket statistics of each rate over the stores kept by trimming, for one county."""
    return amenities.bucket_stats(amenities.iqr_trimmed(_pairs(spark, base, county, radius_m)))


def amenity_effect_by_county(spark: SparkSession, base: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The amenity study of every county on the map, in one pass over sales, stores and POIs.

    A county's rows equal `amenity_effect_report` for it; those without stores have n = 0.
    """
    by = ["county"]
    boundaries = read_table(spark, base, "county_boundaries")
    counties = boundaries.select("county").distinct()
    sales = inputs.clean_sales(spark, base).withColumn("county", F.upper("county"))
    summary = amenities.store_summary(sales, by=by).withColumnRenamed("county", "sold_in")
    summary = summary.join(F.broadcast(counties), F.col("sold_in") == F.upper("county"))  # one row a county

    stores = spatial.points_in_region(parse_store_coordinates(spark, base), boundaries, region="county")
    pois = spatial.pois_in_region(spatial.select_pois(read_table(spark, base, "pois")), boundaries, region="county")
    # Both sides carry their county through the radius join, in their names.
    pairs = spatial.radius_pairs(
        stores.withColumn("store_name", F.struct("county", "store_name")),
        pois.withColumn("poi_id", F.struct("county", "poi_id")), radius_m, "mercator")
    pairs = pairs.where("store_name.county = poi_id.county").select(
        "store_name.county", "store_name.store_name", "poi_id.poi_id", "amenity", "leisure", "shop")

    features = amenities.amenity_features(amenities.poi_counts(pairs, by), by)
    table = amenities.store_amenity_table(amenities.store_performance(summary, by), features, by)
    rates = stored(amenities.feature_rate_pairs(table, by=by), "rates")
    return amenities.bucket_stats(amenities.iqr_trimmed(rates, by=by), groups=counties)
