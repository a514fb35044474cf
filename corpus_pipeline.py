"""From raw documents to token counts: five stages, each written before the next one reads it.

A stage takes ``(spark, docs, tables)`` and returns a DataFrame. All but the last return
documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm import bpe, decontamination, language_id, quality, simhash
from decanter.session import stored

#: Documents that score less are dropped. A share of the unlabelled kind is worth keeping,
#: so the threshold lies far below the one that marks a document as good.
LEAST_QUALITY = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are in no known language."""
    model = language_id.fit(docs)
    rows = docs.select(F.struct("*").alias("row"))  # so that no column clashes with the result
    known = language_id.identify(rows, model, F.col("row.text"), host=F.col("row.source"))
    return known.filter(F.col("language") != language_id.UNKNOWN).select("row.*")


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    weights = quality.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.filter(quality.score(F.col("text"), weights) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, null ids last.

    Rows are told apart by id and text, so unlike texts may share an id.
    """
    # The flag puts null ids last; the hash names rows whose id is null or not unique.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                     F.xxhash64("text").alias("key"))
    copies = simhash.near_duplicates(docs.select(place.alias("place"), "text"), id_column="place")
    first = F.col("place") == F.col("component_id")
    rows = stored(copies.select("place.id", "place.key", first.alias("first")), "copies")
    dropped = stored(rows.filter("NOT first").select("id", "key").distinct(), "dropped")
    repeated = stored(rows.filter("first").groupBy("id", "key").count().filter("count > 1")
                      .select("id", "key"), "repeated")

    def without(frame: DataFrame, found: DataFrame, how: str = "left_anti") -> DataFrame:
        same = frame["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(frame["text"]) == found["key"])
        return frame.join(found, same, how)

    kept = without(docs, dropped)
    if not repeated.isEmpty():
        again = without(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = without(kept, repeated).unionByName(again)
    return kept.select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    key = F.xxhash64("text")  # also names documents without an id
    texts = docs.select(F.col("doc_id").alias("id"), key.alias("key"), "text")
    hits = decontamination.overlaps(texts, spark.read.parquet(f"{tables}/benchmark.parquet"))
    found = stored(hits.select("row.*").distinct(), "leaks")
    return docs.join(found, docs.doc_id.eqNullSafe(found.id) & (key == found.key), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    definition = bpe.read_definition()
    return docs.select("doc_id", bpe.encode(F.col("text"), definition).alias("ids")).withColumn(
        "n_tokens", F.size("ids"))


STAGES = [
    ("language identification", identify_languages),
    ("quality classifier", classify_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored in the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
