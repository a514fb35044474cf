"""Near-duplicate texts by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.components import connected_components
from decanter.session import stored

HASH_SEED = 42
#: Fingerprints of one comparison; larger candidate groups are compared part by part.
PART = 2048
#: Candidate groups are put together until they fill a comparison of this many.
PACK = 512


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
         for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())),
        np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16), None].view(np.uint8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash (as a long) of a text's word shingles, repeats included.

    Words are lower-cased in A-Z and split at ASCII white space. A bit is set if more than
    half of the shingles' XXH64 values have it. A text of fewer words than a shingle counts
    as one shingle; a text without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return simhash(text)


def near(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of the distinct 64-bit values differ in at most ``max_distance`` bits.

    Returns a symmetric boolean matrix. The values are stored as bit planes: word w of
    plane k holds bit k of values 64 w to 64 w + 63. One pass over the planes updates the
    distances from a row's value to 64 others at a time in carry-save counters. A row is
    abandoned as soon as all others exceed the distance.
    """
    size = len(values)
    lanes = -(-size // 64) * 64
    bits = np.zeros((64, lanes), np.uint8)
    bits[:, :size] = np.unpackbits(values[:, None].view(np.uint8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    own = np.where(bits[:, :size], ~np.uint64(0), np.uint64(0))

    earlier = np.tri(size, lanes, dtype=bool)  # a pair is compared once, in its first row
    earlier[:, size:] = True
    beyond = np.packbits(earlier, axis=1, bitorder="little").view(np.uint64)
    counters = [np.zeros_like(beyond) for _ in range(max_distance.bit_length())]
    rows = np.arange(size)
    for k in range(64):
        carry = planes[k] ^ own[k, rows, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if k % 8 == 7:
            open_rows = (~(beyond | _exceeds(counters, max_distance))).any(axis=1)
            if not open_rows.all():
                rows, beyond = rows[open_rows], beyond[open_rows]
                counters = [counter[open_rows] for counter in counters]
                if not len(rows):
                    break
    linked = np.zeros((size, size), bool)
    within = ~(beyond | _exceeds(counters, max_distance))
    linked[rows] = np.unpackbits(within.view(np.uint8), axis=1, bitorder="little")[:, :size]
    return linked | linked.T


def _exceeds(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter (least significant plane first) is larger than ``limit``."""
    if not counters:
        return np.uint64(0)
    larger, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if limit >> i & 1:
            equal &= counters[i]
        else:
            larger |= equal & counters[i]
            equal &= ~counters[i]
    return larger


def _stars(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near, one for each value but the first of its component."""
    linked, seen = near(values, max_distance), np.zeros(len(values), bool)
    roots, members = [], []
    for first in np.flatnonzero(linked.any(axis=1)):
        if seen[first]:
            continue
        seen[first], frontier = True, np.array([first])
        while len(frontier):
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & ~seen)
            seen[frontier] = True
            roots.append(np.full(len(frontier), values[first]))
            members.append(frontier)
    if not roots:
        return values[:0], values[:0]
    return np.concatenate(roots), values[np.concatenate(members)]


def _compare(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            ends = np.asarray(groups.offsets)[1:] - groups.offsets[0].as_py()
            values, first = np.asarray(groups.flatten()), 0
            while first < len(values):
                at = np.searchsorted(ends, first + PACK)  # the group that fills the comparison
                last = int(ends[min(at, len(ends) - 1)])
                a, b = _stars(np.unique(values[first:last]), max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                first = last
    return compare


def links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of column ``fingerprint``
    which differ in at most ``max_distance`` bits, directly or through others.

    Cut into ``max_distance + 2`` blocks, two such fingerprints agree in two blocks or
    more, so each pair of blocks gives a candidate key. Groups of one are dropped before
    any comparison. A group of more than ``PART`` fingerprints is dealt to parts, and
    every two parts meet in a comparison of their own, so no task holds a whole group.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must be between 0 and 14")
    edges = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [mask - (1 << 64) if mask >> 63 else mask
             for mask in (a | b for a, b in combinations(blocks, 2))]
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))).alias("pair", "key"))
    shared = keyed.groupBy("pair", "key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / PART)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    groups = (keyed.join(shared, ["pair", "key"])
              .withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .groupBy("pair", "key", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high"))
              .agg(F.collect_list("fingerprint").alias("members")))
    return groups.select("members").mapInArrow(_compare(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and the component of near copies it belongs to.

    Returns ``(id_column, fingerprint, component_id)``: 16 hexadecimal digits, and the
    smallest id reachable over links of at most ``max_distance`` differing bits. One row
    comes back for each input row; repeated rows share their component, null ids never
    name one (it is null if no member has an id), and texts without words are copies of
    each other. Other columns are not read.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint(F.col(text_column), shingle).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = connected_components(links(distinct, max_distance))
    classes = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark, tables: str) -> DataFrame:
    """Near copies among ``documents``: three-word shingles, two differing bits at most."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
