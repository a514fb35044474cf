"""Filling in missing store locations, and the per-store tables derived on the way.

A store is identified by its exact name. A location is *missing* when it is NULL,
empty or only spaces; any other text, even malformed, is *present*.

Step 1 (siblings): a missing location takes the smallest present location, in
string order, among the rows of the same store.
Step 2 (gazetteer): a store still without any present location is looked up once,
by the text ``ADDRESS, CITY, <state>`` built from its smallest (address, city)
pair, in a table of cached geocoder answers.

All per-store facts come from one aggregation over the lines that is partially
aggregated before the shuffle, so a store holding a large share of the lines
adds no skew. The resulting store table is joined back to the lines with a
measured broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.geo import format_point
from decanter.functions.text import address_key, is_present
from decanter.operators.joins import join_lookup

DEFAULT_STATE = "Plainsland"


def store_combos(lines: DataFrame) -> DataFrame:
    """Distinct (store, present location, address/city pair) combinations with row counts.

    Hash aggregation with map-side combining keeps this small whatever the skew,
    and combination tables of several extracts merge by re-aggregating their union.
    """
    has_pair = F.col("address").isNotNull() & F.col("city").isNotNull()
    return lines.groupBy(
        "store_name",
        F.when(is_present("store_location"), F.col("store_location")).alias("present_location"),
        F.when(has_pair, F.col("address")).alias("pair_address"),
        F.when(has_pair, F.col("city")).alias("pair_city"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.min("store_id").alias("min_store_id"))


def merge_combos(*combos: DataFrame) -> DataFrame:
    """Combine combination tables of several extracts into one."""
    union = combos[0]
    for c in combos[1:]:
        union = union.unionByName(c)
    return (union.groupBy("store_name", "present_location", "pair_address", "pair_city")
            .agg(F.sum("n_rows").alias("n_rows"), F.min("min_store_id").alias("min_store_id")))


def stats_from_combos(combos: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Per-store statistics (see `store_location_stats`) from a combination table."""
    per_store = combos.groupBy("store_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("present_location").isNull(), F.col("n_rows")).otherwise(F.lit(0)))
        .alias("n_missing"),
        F.min("min_store_id").alias("store_id"),
        F.min("present_location").alias("sibling_location"),
        F.min(F.when(F.col("pair_address").isNotNull(),
                     F.struct(F.col("pair_address").alias("address"),
                              F.col("pair_city").alias("city")))).alias("pair"),
    )
    lookup = F.when(F.col("store_name").isNotNull() & F.col("sibling_location").isNull(),
                    address_key(F.col("pair.address"), F.col("pair.city"), state))
    return per_store.select(
        "store_name", "n_rows", "n_missing", "store_id", "sibling_location",
        F.col("pair.address").alias("address"), F.col("pair.city").alias("city"),
        lookup.alias("address_key"))


def store_location_stats(lines: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """One row per store_name (the NULL name forms its own row).

    Columns: store_name, n_rows, n_missing (rows without a present location),
    store_id (smallest non-NULL), sibling_location (smallest present location),
    address and city (smallest pair with both non-NULL), address_key (the
    gazetteer query text, only for named stores without a sibling location).
    """
    return stats_from_combos(store_combos(lines), state)


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """One answer per exact address_key: the smallest (lon, lat) with both present."""
    return (gazetteer.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .groupBy("address_key")
            .agg(F.min(F.struct("lon", "lat")).alias("p"))
            .select("address_key", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))


def store_fill_table(lines: DataFrame, gazetteer: DataFrame | None,
                     state: str = DEFAULT_STATE) -> DataFrame:
    """Per-store statistics plus the gazetteer answer and the final fill value.

    Adds lon, lat and gazetteer_location for looked-up stores, and
    fill_location = sibling_location, else gazetteer_location.
    """
    return fills_from_stats(store_location_stats(lines, state), gazetteer)


def fills_from_stats(stats: DataFrame, gazetteer: DataFrame | None) -> DataFrame:
    """Adds the gazetteer answer and fill_location to per-store statistics."""
    if gazetteer is None:
        return stats.select("*", F.lit(None).cast("double").alias("lon"),
                            F.lit(None).cast("double").alias("lat"),
                            F.lit(None).cast("string").alias("gazetteer_location"),
                            F.col("sibling_location").alias("fill_location"))
    with_points = stats.join(gazetteer_points(gazetteer), "address_key", "left")
    gaz_loc = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(),
                     format_point(F.col("lon"), F.col("lat")))
    return with_points.select(
        "store_name", "n_rows", "n_missing", "store_id", "sibling_location", "address", "city",
        "address_key", "lon", "lat", gaz_loc.alias("gazetteer_location"),
        F.coalesce(F.col("sibling_location"), gaz_loc).alias("fill_location"))


def apply_location_fill(lines: DataFrame, fills: DataFrame, fill_column: str = "fill_location",
                        location_column: str = "store_location") -> DataFrame:
    """Replace missing locations by the store's fill value; unfilled missing ones become NULL.

    Present locations never change, rows keep their columns in input order, and
    rows with a NULL store_name are never filled.
    """
    # Only stores with missing rows need a fill value, which keeps the broadcast
    # small; the row counts behind n_missing also keep the per-store aggregation
    # a hash aggregation with map-side combining over the lines.
    fill = (fills.where(F.col("store_name").isNotNull() & F.col(fill_column).isNotNull()
                        & (F.col("n_missing") > 0))
            .select("store_name", F.col(fill_column).alias("_fill")))
    joined = join_lookup(lines, fill, "store_name", "left")
    loc = F.col(location_column)
    new_loc = F.when(is_present(loc), loc).otherwise(F.col("_fill"))
    return joined.select(*[new_loc.alias(c) if c == location_column else F.col(c)
                           for c in lines.columns])


def backfill_from_siblings(lines: DataFrame) -> DataFrame:
    """Step 1 only: fill from the same store's other lines."""
    return apply_location_fill(lines, store_location_stats(lines), "sibling_location")


def locate_store_points(lines: DataFrame, gazetteer: DataFrame,
                        state: str = DEFAULT_STATE) -> DataFrame:
    """Steps 1 and 2: siblings, then the gazetteer for stores still unlocated."""
    return apply_location_fill(lines, store_fill_table(lines, gazetteer, state))


def unlocated_store_lookups(fills: DataFrame) -> DataFrame:
    """Stores with no present location on any line, their query text and the answer."""
    return (fills.where(F.col("store_name").isNotNull() & F.col("sibling_location").isNull())
            .select("store_name", "address_key", "lon", "lat",
                    F.col("gazetteer_location").alias("store_location")))


def store_directory(fills: DataFrame) -> DataFrame:
    """One row per store name: store number, address, city, location after filling, line count."""
    return (fills.where(F.col("store_name").isNotNull())
            .select("store_name", "store_id", "address", "city",
                    F.col("fill_location").alias("store_location"),
                    F.col("n_rows").cast("long").alias("n_lines")))


def fill_sources(fills: DataFrame) -> DataFrame:
    """Per named store, which step located it and how many of its lines each step filled."""
    own = F.col("n_rows") - F.col("n_missing")
    missing, none = F.col("n_missing"), F.lit(0)
    sibling = F.when(F.col("sibling_location").isNotNull(), missing).otherwise(none)
    looked_up = F.when(F.col("sibling_location").isNull() & F.col("fill_location").isNotNull(), missing).otherwise(none)
    return fills.where(F.col("store_name").isNotNull()).select(
        "store_name",
        F.when(sibling > 0, "siblings").when(own > 0, "own").when(looked_up > 0, "gazetteer")
        .otherwise("none").alias("located_by"),
        F.col("n_rows").cast("long").alias("n_lines"), own.cast("long").alias("own_lines"),
        sibling.cast("long").alias("sibling_lines"), looked_up.cast("long").alias("gazetteer_lines"),
        (missing - sibling - looked_up).cast("long").alias("missing_lines"))


def backfill_audit(fills: DataFrame) -> DataFrame:
    """Rows, stores, located and unlocated stores, missing and filled rows per stage.

    Stages: 'raw', 'siblings' (after step 1) and 'gazetteer' (after step 2). All
    counts come from the per-store table, so the audit costs no extra pass over
    the lines.
    """
    named = F.col("store_name").isNotNull()
    sib = F.col("sibling_location").isNotNull()
    fin = F.col("fill_location").isNotNull()
    totals = fills.agg(
        F.sum("n_rows").alias("rows"),
        F.count_if(named).alias("stores"),
        F.count_if(named & sib).alias("located_sib"),
        F.count_if(named & fin).alias("located_fin"),
        F.sum("n_missing").alias("missing_raw"),
        F.sum(F.when(named & sib, 0).otherwise(F.col("n_missing"))).alias("missing_sib"),
        F.sum(F.when(named & fin, 0).otherwise(F.col("n_missing"))).alias("missing_fin"),
    )
    def stage_row(i, name, located, missing, filled):
        return F.struct(F.lit(i).alias("i"), F.lit(name).alias("stage"),
                        F.col(located).alias("located"), F.col(missing).alias("missing"),
                        filled.cast("long").alias("filled"))
    stage = F.explode(F.array(
        stage_row(0, "raw", "located_sib", "missing_raw", F.lit(0)),
        stage_row(1, "siblings", "located_sib", "missing_sib",
                  F.col("missing_raw") - F.col("missing_sib")),
        stage_row(2, "gazetteer", "located_fin", "missing_fin",
                  F.col("missing_sib") - F.col("missing_fin")),
    )).alias("s")
    return totals.select(F.col("rows"), F.col("stores"), stage).select(
        F.col("s.stage").alias("stage"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("stores").cast("long").alias("stores"),
        F.col("s.located").cast("long").alias("located_stores"),
        (F.col("stores") - F.col("s.located")).cast("long").alias("unlocated_stores"),
        F.coalesce(F.col("s.missing"), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.col("s.filled"), F.lit(0)).cast("long").alias("filled_rows"),
    )
