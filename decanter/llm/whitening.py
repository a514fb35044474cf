"""Whitening of vectors by their principal components, found by an incremental eigendecomposition.

Each partition starts from an empty spectrum and adds its vectors one by one, as centred
rank-one updates. Two spectra are combined in the same way, one eigenvector after the other.
A last pass over the vectors refines the result to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import stored

#: Vectors that one task adds to its spectrum, and spectra that one task combines.
TASK_VECTORS, TASK_SPECTRA = 2048, 16
#: Eigenvalues and weights closer than this part of the largest are taken as equal.
TOLERANCE = 1e-14
#: Components with less than this part of the whole variance count as none.
LEAST_SHARE = 1e-12
#: Each step squares the relative error of a root, so the last needs no more than this.
LAST_STEP, MAX_STEPS = 1e-8, 80
#: Scaled entries beyond this can't be summed exactly in 64 bits.
LARGEST = 1 << 40


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root))``.

    Root i lies between poles i and i + 1, the last one within the sum of weights above its
    pole. It is sought as a distance from the nearer pole, so that small gaps stay exact:
    by interpolation with both poles, or by halving where that leaves the bracket.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    gap = upper - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    from_upper = (middle < 0) & (np.arange(size) < size - 1)
    origin = np.where(from_upper, upper, poles)
    distance = poles - origin[:, None]
    left, right = poles - origin, upper - origin
    low, high = np.where(middle < 0, gap / 2 + left, left), np.where(middle < 0, right, gap / 2 + left)
    root = (low + high) / 2
    weights_below = np.tri(size) * weights
    for _ in range(MAX_STEPS):
        inverse = 1 / (distance - root[:, None])
        value = 1 + inverse @ weights
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        inverse *= inverse
        slope, slope_below = inverse @ weights, np.einsum("ij,ij->i", inverse, weights_below)
        a, b = left - root, right - root
        linear, product = (a + b) * value - a * b * slope, a * b * value
        rest = value - a * slope_below - b * (slope - slope_below)
        under = np.sqrt(np.maximum(linear * linear - 4 * product * rest, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            following = root + np.where(linear <= 0, (linear - under) / (2 * rest), 2 * product / (linear + under))
        following = np.where((following >= low) & (following <= high), following, (low + high) / 2)
        step, root = np.abs(following - root), following
        if (step <= LAST_STEP * np.abs(root)).all():
            break
    return distance - root[:, None]


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of ``V diag(values) V' + direction direction'``.

    Where eigenvalues are equal, their vectors are turned so that one alone meets the new
    direction. Vectors that do not meet it stay as they are.
    """
    weight = vectors.T @ direction
    least = TOLERANCE * max(values[-1], weight @ weight)
    if least == 0:
        return values, vectors
    near = np.diff(values) <= least
    if near.any():
        vectors = vectors.copy()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
        for first, last in edges.reshape(-1, 2) + (0, 1):
            mirror = weight[first:last].copy()
            length = np.sqrt(mirror @ mirror)
            mirror[-1] += np.copysign(length, mirror[-1])
            if norm := mirror @ mirror:
                vectors[:, first:last] -= np.outer(vectors[:, first:last] @ mirror, mirror * (2 / norm))
            weight[first:last] = 0
            weight[last - 1] = -np.copysign(length, mirror[-1])
    active = weight * weight > least * TOLERANCE
    poles, squares = values[active], weight[active] ** 2
    away = _secular_roots(poles, squares)
    # Weights that have exactly these roots keep the new vectors at right angles.
    between = poles - poles[:, None]
    np.fill_diagonal(between, -1.0)
    exact = np.sqrt(np.abs(np.prod(away / between, axis=0)))
    turn = np.copysign(exact, weight[active]) / away
    turn /= np.sqrt((turn * turn).sum(axis=1, keepdims=True))
    values, moved = values.copy(), vectors[:, active] @ turn.T
    values[active] = poles - np.diagonal(away)
    vectors = vectors.copy()
    vectors[:, active] = moved
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count and exact sums of some vectors, with the eigenpairs of their summed squares around the mean."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _add(self, direction: np.ndarray) -> None:
        self.values, self.vectors = add_direction(self.values, self.vectors, direction)

    def add(self, vector: np.ndarray) -> None:
        if self.count:
            apart = (vector * self.count - self.sums) / self.count
            self._add(apart * np.sqrt(self.count / (self.count + 1)))
        self.count, self.sums = self.count + 1, self.sums + vector

    def combine(self, other: Spectrum) -> None:
        if not self.count:
            self.count, self.sums, self.values, self.vectors = other.count, other.sums, other.values, other.vectors
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._add(np.sqrt(value) * vector)
        count = self.count + other.count
        apart = other.sums / other.count - self.sums / self.count
        self._add(apart * np.sqrt(self.count * (other.count / count)))
        self.count, self.sums = count, self.sums + other.sums


_SPECTRUM = pa.schema([("part", pa.int64()), ("count", pa.int64()), ("sums", pa.list_(pa.int64())),
                       ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])
_SPECTRUM_DDL = "part long, count long, sums array<long>, values array<double>, vectors array<double>"


def _matrix(column: pa.Array | pa.ChunkedArray, kind=np.int64) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(rows.flatten(), kind).reshape(len(rows), -1)


def _record(part: int, found: Spectrum) -> pa.Table:
    return pa.Table.from_pylist([{"part": part, "count": found.count, "sums": found.sums, "values": found.values,
                                  "vectors": found.vectors.ravel()}], _SPECTRUM)


def _spectrum_of_vectors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    vectors = _matrix(table["x"])
    found = Spectrum.empty(vectors.shape[1])
    for vector in vectors:
        found.add(vector)
    return _record(key[0].as_py(), found)


def _spectrum_of_spectra(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda row: row["part"])
    size = len(rows[0]["sums"])
    found = Spectrum.empty(size)
    for row in rows:
        found.combine(Spectrum(row["count"], np.array(row["sums"], np.int64), np.array(row["values"]),
                               np.array(row["vectors"]).reshape(size, size)))
    return _record(key[0].as_py(), found)


def _covariance(points: DataFrame, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the points' coordinates in ``basis``, summed by Spark."""
    size = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                placed = (_matrix(batch["x"]) * count - sums) / count @ basis
                total += placed.T @ placed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (points.select("x").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))
    return np.asarray(cells["value"]).reshape(size, size) / count


@dataclass
class Whitening:
    """``components`` are unit columns by falling ``variances``; ``total`` is the variance over all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """``deviation``, the exact sum of ``(count * x - sum)^2``, and the ``whitened`` coordinates.

        A deviation too large for 64 bits is null.
        """
        count, sums, scaled = self.count, self.sums, self.components / np.sqrt(self.variances)

        @F.arrow_udf("deviation long, whitened array<double>")
        def placed(column: pa.Array) -> pa.Array:
            apart = _matrix(column).reshape(len(column), len(sums)) * count - sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            coordinates = pa.array((apart / count @ scaled).ravel())
            ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * scaled.shape[1])
            return pa.StructArray.from_arrays(
                [pa.array((apart * apart).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, coordinates)],
                ["deviation", "whitened"])

        return placed(vector)


def fit(points: DataFrame, vector_column: str, components: int = 16) -> Whitening | None:
    """Principal components of vectors of whole numbers, all of one length; None where there are no vectors.

    Repeated vectors count once for each row. Components without variance are left out, so
    equal vectors have none.
    """
    points = stored(points.select(F.col(vector_column).alias("x")), "whitening-points")
    rows = points.count()
    if not rows:
        return None
    parts = -(-rows // TASK_VECTORS)
    # The hash may leave a part without vectors; no step needs all of them.
    spectra = (points.withColumn("part", F.pmod(F.xxhash64("x"), F.lit(parts)))
               .repartition(parts, "part").groupBy("part")  # as many tasks as parts, however small
               .applyInArrow(_spectrum_of_vectors, _SPECTRUM_DDL))
    while parts > 1:
        parts = -(-parts // TASK_SPECTRA)
        spectra = spectra.groupBy(F.floor(F.col("part") / TASK_SPECTRA)).applyInArrow(_spectrum_of_spectra, _SPECTRUM_DDL)
    row = spectra.first()
    sums = np.array(row["sums"], np.int64)
    basis = np.linalg.qr(np.array(row["vectors"]).reshape(len(sums), -1))[0]
    inner = _covariance(points, rows, sums, basis)
    variances, turn = np.linalg.eigh((inner + inner.T) / 2)
    total = float(np.trace(inner))
    best = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * total]
    found = Whitening(rows, sums, basis @ turn[:, best], variances[best], total, 0.0)
    if best:
        white = _covariance(points, rows, sums, found.components / np.sqrt(found.variances))
        found.identity_error = float(np.abs(white - np.eye(len(best))).max())
    return found


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries rounded down to the next 1 / ``scale`` and counted in that unit from ``-offset``."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * scale) + offset).cast("long"))


def whitened_embeddings(spark, tables: str) -> DataFrame:
    """Each embedding's coordinates on the 16 main components of all different ones.

    Vectors that are null, empty, hold null, non-finite or huge entries, or have another length than
    most take no part.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / 64))
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").filter(
        usable & (F.size("embedding") > 0))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("embedding") == (size["size"] if size else 0)).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("x"))
    found = fit(rows.select("x").distinct(), "x")
    if found is None:
        found = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0, 0.0)
    explained = F.array(*(F.lit(float(v / found.total)) for v in found.variances)).cast("array<double>")
    return (rows.select("vec_id", found.apply(F.col("x")).alias("found"))
            .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
