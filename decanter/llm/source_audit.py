"""How far the sources of a language differ in the words they use.

A group is a language and one of its sources. How much two groups differ is a sum over all
terms of a price that depends only on the term's count in each. So it is enough to know, for
each pair of counts, how many terms have it: a joint table. One-hot columns for each group and
count, multiplied by their transpose, give all of these tables at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import stored

#: Documents of its language in which a term must occur.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
#: Different terms, added up over texts, that a task counts before it passes them on.
MAX_COUNTED = 1_000_000
#: Terms and groups whose counts meet in one block, and the one-hot columns of a single product.
BLOCK_TERMS, BLOCK_GROUPS, MAX_COLUMNS = 8192, 32, 4096

#: Lower-cases A-Z and turns every other ASCII character but a-z into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def table() -> pa.Table:
        parts = [pa.table([pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                           pa.array([*terms], pa.binary()).cast(pa.string()), pa.array([*terms.values()], pa.int64()),
                           pa.array([texts[term] for term in terms], pa.int64())],
                          ["lang", "source", "term", "count", "documents"]) for (lang, source), (terms, texts) in counts.items()]
        return pa.concat_tables(parts)

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            terms, texts = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            words = text.as_py().encode().translate(_LETTERS).split()
            different = set(words)
            terms.update(words)
            texts.update(different)
            held += len(different)
            if held > MAX_COUNTED:
                yield from table().to_batches()
                counts.clear()
                held = 0
    if counts:
        yield from table().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each ``(lang, source)``, and the documents that hold it.

    Terms are runs of letters a-z and non-ASCII characters; A-Z are lower-cased.
    """
    return (docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def _share(count: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share of all counts in units of 1 / ``SHARE_UNIT``, exact, at least 1."""
    part = (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)") + 2
    whole = F.col(total).cast("decimal(20,0)") + F.col(terms) * 2
    scaled = (part * F.lit(SHARE_UNIT).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", scaled, F.nullif(whole, F.lit(0))).cast("long") + 1


def _price(p, q):
    """For whole numbers, columns or arrays alike; the caller divides ``top`` by ``bottom``."""
    return (p - q) * (p - q), p + q


def joint_prices(levels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Summed prices over all rows of ``levels`` for each column in ``low`` with each in ``high``.

    ``levels`` has a row for each term and a column for each group. Rows are sorted, so that
    those of one product share their few levels.
    """
    prices = np.zeros((len(low), len(high)), np.int64)
    levels = levels[np.argsort(levels.sum(axis=1), kind="stable")]
    height = max(1, MAX_COLUMNS // max(len(low), len(high)))

    def one_hot(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, column = np.unique(block + (np.arange(block.shape[1]) << 32), return_inverse=True)
        hot = np.zeros((len(block), len(keys)), np.float32)
        hot[np.repeat(np.arange(len(block)), block.shape[1]), column.ravel()] = 1
        return hot, keys >> 32, keys & 0xFFFFFFFF

    for first in range(0, len(levels), height):
        left, group, p = one_hot(levels[first:first + height, low])
        right, other, q = one_hot(levels[first:first + height, high])
        joint = left.T @ right  # whole numbers up to the block's height, so exact
        i, j = np.nonzero(joint)
        top, bottom = _price(p[i], q[j])
        np.add.at(prices, (group[i], other[j]), top // bottom * joint[i, j].astype(np.int64))
    return prices


def _block_prices(groups: pa.Table, entries: pa.Table) -> pa.Table:
    groups = groups.sort_by("place")
    places, sources = np.asarray(groups["place"]), groups["source"].to_pylist()
    term = pa.chunked_array(entries["term"].chunks, pa.string()).combine_chunks().dictionary_encode()
    levels = np.tile(np.asarray(groups["absent"].fill_null(1), np.int64), (len(term.dictionary), 1))
    levels[np.asarray(term.indices), np.searchsorted(places, np.asarray(entries["place"]))] = np.asarray(entries["share"])
    block, lang = np.asarray(groups["block"]), groups["lang"][0].as_py()
    low, high = np.flatnonzero(block == block[0]), np.flatnonzero(block == block[-1])
    prices = joint_prices(levels, low, high).tolist()
    # In a block that meets itself, each pair occurs twice.
    found = [(lang, sources[a], sources[b], price) for i, row in zip(low, prices) for j, price in zip(high, row) if i < j
             for a, b in ((i, j), (j, i))]
    return pa.Table.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(
        (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame) -> DataFrame:
    """Prices of the differences between groups, and the terms that mark each group.

    ``docs`` has ``lang``, ``source`` and ``text``; null values count as empty. The result has, for
    each group, all other sources of its language (``part`` "pair") and up to ``TOP_TERMS`` terms that
    it uses more than its language does ("term"), each with ``value`` and ``rank``. Terms count if
    ``LEAST_DOCUMENTS`` documents of the language hold them.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    same_term = Window.partitionBy("lang", "term")
    entries = stored(term_counts(docs).select(
        "lang", "source", "term", "count", F.sum("count").over(same_term).alias("lang_count"),
        F.sum("documents").over(same_term).alias("documents"), (F.min("source").over(same_term) == F.col("source")).alias("first"))
        .filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    totals = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if("first").alias("first"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
    langs = sources.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("total").alias("lang_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = sources.drop("first").join(langs, "lang").withColumns(
        {"place": place, "absent": _share(F.lit(0), "total", "terms")}).withColumn(
        "block", F.floor(F.col("place") / BLOCK_GROUPS).cast("int"))
    groups = stored(groups.join(groups.groupBy("lang").agg(F.max("block").alias("last_block")), "lang").withColumn(
        "parts", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")), "groups")
    entries = entries.join(groups.toDF(*groups.columns), ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        """Each row once for every block of groups that its own block meets."""
        own = F.col("block")
        return (rows.withColumn("part", part).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("last_block"))))
                .withColumns({"low": F.least(own, "partner"), "high": F.greatest(own, "partner")}))

    keys = ["lang", "part", "low", "high"]
    tables = dealt(groups, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*keys, "source", "place", "block", "absent")
    rows = dealt(entries, F.pmod(F.xxhash64("term"), F.col("parts")).cast("int")).select(*keys, "term", "place", "share")
    pairs = (tables.groupBy(*keys).cogroup(rows.groupBy(*keys))
             .applyInArrow(_block_prices, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    top, bottom = _price(F.col("share"), _share("lang_count", "lang_total", "terms"))
    terms = entries.filter(F.col("share") > _share("lang_count", "lang_total", "terms")).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", top, bottom).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
            .unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
                         .filter(F.col("rank") <= TOP_TERMS)))


def source_divergence(spark, tables: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return divergence(spark.read.parquet(f"{tables}/documents.parquet"))
