"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm import tokens

BUCKETS = 1 << 18
#: Most labelled texts that one model is fitted on.
MAX_TRAINING_TEXTS = 4096
EPOCHS = 3
#: Follow-the-regularised-leader: learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5

_PAIR = np.uint64(0x9FB21C651E98DF25)
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, in text order, and the bounds of each text's n-grams.

    Each word gives three: itself, the pair with the word before it, and a pair that only
    says whether one of the two words before it was the same. Runs of punctuation are words.
    """
    words = tokens.words(chunk, tokens.PUNCTUATION)
    hashes = tokens.span_hashes(tokens.LOWER[chunk.data], words.starts, words.ends)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], words.counts)
    before = np.where(place > 0, np.roll(hashes, 1), np.uint64(1))
    second = np.where(place > 1, np.roll(hashes, 2), np.uint64(1))
    grams = np.empty((len(hashes), 3), np.uint64)
    grams[:, 0] = hashes
    grams[:, 1] = tokens.mix(before * _PAIR + hashes)
    grams[:, 2] = np.where((hashes == before) | (hashes == second), _REPEAT, ~_REPEAT)
    return (grams.ravel() % np.uint64(BUCKETS)).astype(np.int32), 3 * words.bounds


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sparse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their values: the count over the square root of all n-grams.
    The last bucket is the intercept."""
    index, count = np.unique(grams, return_counts=True)
    values = np.append(count / np.sqrt(max(len(grams), 1)), 1)
    return np.append(index, BUCKETS).astype(np.int32), values.astype(np.float32)


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights after ``EPOCHS`` passes over sparse rows, updated in row order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(index):
        size = np.maximum(np.abs(z[index]) - L1, 0)
        return -np.sign(z[index]) * size / ((BETA + np.sqrt(n[index])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for (index, value), label in zip(rows, labels):
            weight = weights(index)
            gradient = (_sigmoid(weight @ value) - label) * value
            step = (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / ALPHA
            z[index] += gradient - step * weight
            n[index] += gradient ** 2
    return weights(np.arange(BUCKETS + 1)).astype(np.float32)


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels.append(np.asarray(batch.column(1), np.float64))
        for chunk in tokens.chunks(batch.column(0)):
            grams, bounds = _features(chunk)
            rows.extend(_sparse(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))
    weights = fit_rows(rows, np.concatenate(labels) if labels else np.zeros(0))
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_texts: int = MAX_TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from labelled texts (label 0 or 1).

    At most ``max_texts`` labels are used, picked by a hash of their ids, which bounds
    the fit whatever the size of the corpus. Labels or ids that are null, and labels of
    absent texts, are ignored. Without any label every text scores 0.5.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
              .dropna().withColumn("order", F.xxhash64("id")).orderBy("order", "id", "label")
              .limit(max_texts))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fitted = (texts.join(F.broadcast(chosen), "id").repartition(1)  # both bounded by max_texts
              .sortWithinPartitions("order", "id", "text").select("text", F.col("label").cast("double"))
              .mapInArrow(_fit_task, "weights binary").collect())
    return np.frombuffer(fitted[0][0], np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for each whole text; null counts as an empty text."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for chunk in tokens.chunks(texts):
            grams, bounds = _features(chunk)
            total = tokens.sums(weights[grams], bounds)
            scores.append(_sigmoid(total / np.sqrt(np.maximum(np.diff(bounds), 1)) + weights[-1]))
        return pa.array(np.concatenate(scores))

    return probability(text)


def fold(id_column: str, folds: int) -> Column:
    """A repeatable fold of each id: the CRC-32 of its text form, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_quality(spark, tables: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from the labels of three folds in four."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    weights = fit(docs, labels.filter(fold("doc_id", 4) != 2))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
