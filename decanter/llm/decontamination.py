"""Benchmark passages in training texts, found by spaced seeds.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import stored

#: Word positions that a seed compares, from its first word on. The positions between
#: them may differ, so that changed words leave some seed of a passage intact.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 6, 7))
SPAN = 8
#: Words compared around a hit, and the part of them that must be equal.
WINDOW, SIMILARITY = 20, 0.8
#: Seeds of the benchmark that are broadcast at once, each with ``WINDOW`` word hashes: about
#: 200 MB. A larger benchmark takes several scans.
MAX_BROADCAST_SEEDS = 800_000


#: Letters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: Column) -> Column:
    """Hashes of a text's words."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.transform(F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), ""), lambda word: F.xxhash64(word))


def _seeded(texts: DataFrame, words: str, at: str, seeds: dict[int, tuple[int, ...]], span: int) -> DataFrame:
    """A row for each position of a text that ``span`` words follow and each seed there, with its hash."""
    last = F.size(words) - span
    hashes = F.array(*(F.xxhash64(F.lit(seed), *(F.get(words, F.col(at) + k) for k in places))
                       for seed, places in seeds.items()))
    return (texts.filter(last >= 0).withColumn(at, F.explode(F.sequence(F.lit(0), last)))
            .withColumn("seed", F.explode(hashes)))


def overlaps(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
             item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items in texts: the other columns of ``docs`` in ``row``, the ``item``, the largest
    ``similarity`` and the smallest word ``position`` in the text where the item would begin.

    A hit is a seed that text and item share. Around it, ``WINDOW`` words (the whole item,
    if shorter) are compared place by place, and ``SIMILARITY`` of them must be equal.
    Items of fewer than ``SPAN`` words must stand there whole and unchanged; the shorter they
    are, the more texts hold them by chance. Case and punctuation don't count, and in scripts
    without spaces each letter is a word. Null and empty texts have no hits.

    Equal windows of the benchmark are compared once, whatever number of places and items has
    them, so repeated words and common phrases cost no more than others.
    """
    items = (benchmark.select(F.col(item_column).alias("item"), _words(F.col(item_text_column)).alias("item_words"))
             .filter(F.size("item_words") > 0).distinct())
    length = F.size("item_words")
    width = F.least(length, F.lit(WINDOW))
    begin = F.greatest(F.lit(0), F.least(F.col("item_at") - F.floor((width - SPAN) / 2).cast("int"), length - width))
    spaced = dict(enumerate(SEEDS))
    # A short item is one seed of all its words, numbered by their count. Hashes skip the words it lacks.
    whole = items.filter(length < SPAN).withColumn("item_at", F.lit(0)).withColumn(
        "seed", F.xxhash64(-length, *(F.get("item_words", F.lit(k)) for k in range(SPAN - 1))))
    places = _seeded(items, "item_words", "item_at", spaced, SPAN).unionByName(whole).withColumn(
        "begin", F.when(length < SPAN, 0).otherwise(begin).cast("int")).select(
        "seed", "item", "begin", (F.col("item_at") - F.col("begin")).alias("into"),
        F.slice("item_words", F.col("begin") + 1, width).alias("window")).withColumn(
        "key", F.xxhash64("seed", "into", "window"))
    members = stored(places.groupBy("key", "item").agg(F.max("begin").alias("begin")), "benchmark-places")
    seeds = stored(places.select("key", "seed", "into", "window").dropDuplicates(["key"]), "benchmark-seeds")
    size = F.size("window")
    short = {-n: tuple(range(n)) for n, in seeds.filter(size < SPAN).select(size).distinct().collect()}
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text_column))
    texts = docs.select(row.alias("row"), _words(F.col(text_column)).alias("words"))
    slices = -(-seeds.count() // MAX_BROADCAST_SEEDS) or 1
    found = None
    for number in range(slices):
        part = seeds.filter(F.pmod(F.col("key"), F.lit(slices)) == number)
        for kinds, span in ((spaced, SPAN), (short, -max(short, default=0))):
            if kinds:
                hits = _seeded(texts, "words", "at", kinds, span).join(F.broadcast(part), "seed")
                found = hits if found is None else found.union(hits)

    start = F.col("at") - F.col("into")
    # Written out, so that Spark compiles it and no text's words are copied for a hit.
    equal = sum(F.coalesce((F.get("words", start + k) == F.get("window", F.lit(k))).cast("int"), F.lit(0)) for k in range(WINDOW))
    return (found.select("row", "key", start.alias("start"), F.explode(F.array(equal / size)).alias("similarity"))
            .filter(F.col("similarity") >= SIMILARITY)
            .groupBy("row", "key").agg(F.max("similarity").alias("similarity"), F.min("start").alias("start"))
            .join(members, "key").groupBy("row", "item")
            .agg(F.max("similarity").alias("similarity"), F.min(F.col("start") - F.col("begin")).alias("position")))


def contaminated_documents(spark, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with each item found in them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    hits = overlaps(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return hits.select("row.doc_id", F.col("item").alias("item_id"), "similarity", F.col("position").alias("first_position"))
