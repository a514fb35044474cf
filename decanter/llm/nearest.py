"""Approximate nearest neighbours of vectors by multi-index hashing of binary codes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import stored

#: Most vectors that the rotations are fitted on.
MAX_FIT_VECTORS = 10_000
#: A code has one bit for each dimension and rotation.
ROTATIONS, FIT_STEPS = 2, 20
#: Part of a code's bits in which a neighbour may differ.
RADIUS = 0.435
SUBSTRING = 16
#: Vectors and queries that meet in one task.
BLOCK, QUERY_BLOCK = 8192, 4096


def fit_rotations(vectors: np.ndarray, seed: int = 42) -> np.ndarray:
    """Rotations, side by side, after which the signs of unit vectors lose least.

    Each starts at random and is then turned step by step towards the corners of the
    cube that its vectors are nearest to.
    """
    random, rotations = np.random.default_rng(seed), []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.normal(size=(vectors.shape[1],) * 2))[0]
        for _ in range(FIT_STEPS if len(vectors) else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(rotation)
    return np.hstack(rotations)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Signs of the rotated vectors, packed into substrings of 16 bits (the last is filled up)."""
    bits = vectors @ rotations > 0
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING))), axis=1).view(np.uint16)


def _flips(radius: int) -> np.ndarray:
    """All 16-bit masks of at most ``radius`` bits."""
    return np.array([sum(1 << bit for bit in bits) for size in range(radius + 1)
                     for bits in combinations(range(SUBSTRING), size)], np.uint16)


class CodeIndex:
    """Codes with a table from value to rows for each substring."""

    def __init__(self, rows: np.ndarray, radius: int):
        self.rows, self.radius = rows, radius
        # Of codes within the radius, one substring at least is within its share of it.
        self.flips = _flips(min(radius // rows.shape[1], SUBSTRING))
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.bounds = [np.searchsorted(rows[order, i], np.arange((1 << SUBSTRING) + 1))
                       for i, order in enumerate(self.order.T)]

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits: all of them."""
        found = np.zeros(len(self.rows), bool)
        for i, bounds in enumerate(self.bounds):
            keys = self.flips ^ code[i]
            first, count = bounds[keys], bounds[keys + np.int64(1)] - bounds[keys]
            first, count = first[count > 0], count[count > 0]
            places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found[self.order[places, i]] = True
        rows = np.flatnonzero(found)
        distance = np.bitwise_count(self.rows[rows] ^ code).sum(axis=1, dtype=np.int64)
        return rows[distance <= self.radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def _search(rotations: np.ndarray, neighbours: int):
    radius = int(RADIUS * rotations.shape[1])

    def search(table: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if table.num_rows and queries.num_rows:
            vectors, wanted = _matrix(table["vector"]), _matrix(queries["vector"])
            ids = table["ids"].to_pylist()
            lengths = np.sqrt((vectors ** 2).sum(axis=1))
            index = CodeIndex(codes(vectors, rotations), radius)
            for query, vector, code in zip(queries["id"].to_pylist(), wanted, codes(wanted, rotations)):
                rows = index.within(code)
                if len(rows) <= neighbours:  # too few are near, so all are compared
                    rows = np.arange(len(vectors))
                score = (vectors[rows] * vector).sum(axis=1) / (lengths[rows] * np.sqrt((vector ** 2).sum()))
                if len(rows) > neighbours + 1:
                    least = np.partition(score, -neighbours - 1)[-neighbours - 1]
                    rows, score = rows[score >= least], score[score >= least]
                best = sorted((-s, other) for s, row in zip(score.tolist(), rows) for other in ids[row] if other != query)
                found += [(query, other, -s) for s, other in best[:neighbours]]
        return pa.Table.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
            neighbours: int = 5) -> DataFrame:
    """The rows nearest by cosine to each row for which ``is_query`` holds, itself excluded.

    Returns ``(query_id, rank, vec_id, score)``. Vectors become binary codes under rotations
    learned from at most ``MAX_FIT_VECTORS`` of them. All codes within the radius of a query's
    are found through tables of their substrings, then ranked by the cosine of the original
    vectors; ties go to the smaller id. Codes miss few of the true neighbours. A query with
    too few codes around it is compared with everything.

    Vectors that are null, zero, hold null or non-finite components, or have another length
    than most take no part, nor do null ids. Equal vectors are compared once, and each keeps only
    as many of its smallest ids as can be among the nearest. Repeated rows count once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).filter(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("vector") == (size["size"] if size else 0)).distinct()
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(MAX_FIT_VECTORS).toArrow()
    fitted = _matrix(sample["vector"]) if size else np.zeros((0, 1))
    rotations = fit_rotations(fitted / np.sqrt((fitted ** 2).sum(axis=1, keepdims=True)))

    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = stored(rows.select("vector", "id").withColumn("place", F.row_number().over(smallest))
                      .filter(F.col("place") <= neighbours + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    queries = stored(rows.filter("is_query").select("id", "vector"), "vector-queries")
    blocks, query_blocks = -(-distinct.count() // BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    table = distinct.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")).withColumn(
        "query_block", every(query_blocks))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn(
        "block", every(blocks))
    found = table.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(
        _search(rotations, neighbours), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, tables: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
