"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts each word's class from the two words before it. Every frequent word is
a class of its own; all others share a few classes by their form, within which their
smoothed frequencies count. So every text has a normalised probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm import tokens
from decanter.llm.quality import fold
from decanter.session import stored

#: Words with a class of their own.
FREQUENT = 1000
#: Classes of other words: ending in a full stop, a comma or neither, with non-ASCII letters or without.
FORMS = 6
CLASSES = FREQUENT + FORMS
#: Class that stands before a text's first word.
BEFORE = CLASSES
#: Hash of the end of a text, which counts as a word.
END = np.uint64(1)
SMOOTHING = 0.1
#: Words whose counts every task holds: those with at least one in this many of all tokens.
COMMON = 1 << 18

DIMENSIONS = 16
BATCH, NOISE = 2048, 32
RATE = 0.1
#: About as many different texts, chosen by hash, give all tasks a common starting point.
PILOT_TEXTS = 2000


def _token_stream(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and form of each text's words and its end, and the bounds of the texts."""
    words, data = tokens.words(chunk), tokens.LOWER[chunk.data]
    hashes = tokens.span_hashes(data, words.starts, words.ends)
    beyond = np.concatenate([[0], np.cumsum(data > 127)])
    final = data[words.ends - 1]
    forms = np.where(final == ord("."), 1, np.where(final == ord(","), 2, 0)) + 3 * (
        beyond[words.ends] > beyond[words.starts])
    ends = words.bounds[1:]
    return (np.insert(hashes, ends, END), np.insert(forms, ends, 0).astype(np.int64),
            words.bounds + np.arange(len(words.bounds)))


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_token_stream(chunk)[:2] for chunk in tokens.chunks(batch.column(0))]
        if not parts:
            continue
        hashes, forms = map(np.concatenate, zip(*parts))
        distinct, first, count = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), pa.array(forms[first].astype(np.int32)), pa.array(count)],
            ["word", "form", "n"])


@dataclass
class Vocabulary:
    """Counts of the training tokens. ``words`` (sorted hashes), ``counts`` and ``classes`` cover
    the common words; ``totals`` and ``distinct`` are those of all tokens; ``form_sizes`` is what a
    smoothed count is divided by in each form's class; ``shares`` are the classes' frequencies."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    form_sizes: np.ndarray
    shares: np.ndarray

    def find(self, hashes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if the word is not common) and class of each token."""
        if not len(self.words):
            return np.full(len(hashes), -1), FREQUENT + forms
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        common = self.words[place] == hashes
        classes = np.where(common, self.classes[place], -1)
        return np.where(common, self.counts[place], -1), np.where(classes >= 0, classes, FREQUENT + forms)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task needs to know of the ``(word, form, n)`` table: at most ``COMMON`` words."""
    by_form = {row.form: row for row in counts.groupBy("form").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    total, distinct = (sum(row[i] for row in by_form.values()) for i in (1, 2))
    common = counts.filter(F.col("n") >= total / COMMON).orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words, n = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    classes = np.where(np.arange(len(n)) < FREQUENT, np.arange(len(n)), -1)
    shares, sizes = np.zeros(CLASSES), np.zeros(FORMS)
    shares[:min(FREQUENT, len(n))] = n[:FREQUENT]
    for form in range(FORMS):
        own = common["form"].to_numpy()[:FREQUENT] == form
        row = by_form.get(form, (form, 0, 0))
        shares[FREQUENT + form] = row[1] - n[:FREQUENT][own].sum()
        sizes[form] = shares[FREQUENT + form] + SMOOTHING * (row[2] - own.sum() + 1)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], total, distinct, sizes,
                      (shares + 1) / (shares + 1).sum())


@dataclass
class Model:
    """``target`` holds a vector and ``bias`` a number for each class; ``context`` holds vectors of
    the last and the last but one word. A class's score is its bias plus the product of its vector
    with the sum of the context's."""
    target: np.ndarray
    context: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Model:
        random = np.random.default_rng(42)
        return cls(random.normal(0, 0.1, (CLASSES, DIMENSIONS)), random.normal(0, 0.1, (2, CLASSES + 1, DIMENSIONS)),
                   np.log(shares))

    def pack(self) -> bytes:
        return np.concatenate([x.ravel() for x in (self.target, self.context, self.bias)]).astype(np.float32).tobytes()

    @classmethod
    def unpack(cls, data: np.ndarray) -> Model:
        a = CLASSES * DIMENSIONS
        b = a + 2 * (CLASSES + 1) * DIMENSIONS
        return cls(data[:a].reshape(CLASSES, DIMENSIONS).copy(), data[a:b].reshape(2, CLASSES + 1, DIMENSIONS).copy(),
                   data[b:].copy())


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes of the last and the last but one word before each token."""
    before = np.full((2, len(classes)), BEFORE)
    before[0, 1:], before[1, 2:] = classes[:-1], classes[:-2]
    starts = bounds[:-1]
    before[:, starts] = BEFORE
    before[1, np.minimum(starts + 1, len(classes) - 1)] = BEFORE
    return before


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Trainer:
    """Noise-contrastive estimation: the model learns to tell each token from words drawn by
    frequency. A batch shares its noise words, so their scores are one matrix product."""

    def __init__(self, model: Model, shares: np.ndarray):
        self.model, self.tokens = model, 0
        self.noise_odds = np.log(NOISE * shares)
        self.reach = np.cumsum(shares)
        self.random = np.random.default_rng(7)
        self.squares = [np.full(x.shape, 1e-4) for x in (model.target, model.context[0], model.context[1], model.bias)]

    def _step(self, values: np.ndarray, squares: np.ndarray, index: np.ndarray, gradient: np.ndarray) -> None:
        size = len(values)
        total = np.bincount(index, gradient, size) if gradient.ndim == 1 else np.stack(
            [np.bincount(index, column, size) for column in gradient.T], axis=1)
        squares += total ** 2
        values += RATE * total / np.sqrt(squares)

    def learn(self, word: np.ndarray, before: np.ndarray) -> None:
        model, size = self.model, len(word)
        noise = np.minimum(np.searchsorted(self.reach, self.random.random(NOISE)), CLASSES - 1)
        hidden = model.context[0][before[0]] + model.context[1][before[1]]
        own, drawn = model.target[word], model.target[noise]
        right = 1 - _sigmoid((hidden * own).sum(axis=1) + model.bias[word] - self.noise_odds[word])
        wrong = -_sigmoid(hidden @ drawn.T + model.bias[noise] - self.noise_odds[noise])
        change = right[:, None] * own + wrong @ drawn
        index = np.concatenate([word, noise])
        self._step(model.target, self.squares[0], index, np.concatenate([right[:, None] * hidden, wrong.T @ hidden]))
        self._step(model.bias, self.squares[3], index, np.concatenate([right, wrong.sum(axis=0)]))
        for i in range(2):
            self._step(model.context[i], self.squares[1 + i], before[i], change)
        self.tokens += size


def _train_task(words: Vocabulary, start: bytes | None):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model.start(words.shares) if start is None else Model.unpack(np.frombuffer(start, np.float32).astype(float))
        trainer = Trainer(model, words.shares)
        for batch in batches:
            for chunk in tokens.chunks(batch.column(0)):
                hashes, forms, bounds = _token_stream(chunk)
                classes = words.find(hashes, forms)[1]
                before = _contexts(classes, bounds)
                for first in range(0, len(classes), BATCH):
                    trainer.learn(classes[first:first + BATCH], before[:, first:first + BATCH])
        yield pa.RecordBatch.from_arrays([pa.array([trainer.tokens]), pa.array([model.pack()])], ["tokens", "model"])
    return train


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of models, weighted by the tokens that each has seen."""
    seen, total = 0, 0.0
    for batch in batches:
        for count, model in zip(*(column.to_pylist() for column in batch.columns)):
            seen, total = seen + count, total + count * np.frombuffer(model, np.float32).astype(float)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(total / seen).astype(np.float32).tobytes()])],
                                         ["tokens", "model"])


def fit(texts: DataFrame, words: Vocabulary) -> bytes:
    """Model learned from all ``texts`` (one column). A pilot on a few gives the tasks a common
    start; each then learns from its share, and their models are averaged."""
    schema = "tokens long, model binary"
    text = texts.columns[0]
    one_in = max(1, texts.count() // PILOT_TEXTS)
    pilot = (texts.filter(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0).distinct()
             .repartition(1).sortWithinPartitions(F.xxhash64(text), text))
    start = pilot.mapInArrow(_train_task(words, None), schema).filter("tokens > 0").collect()
    if not start:
        return Model.start(words.shares).pack()
    learned = (texts.mapInArrow(_train_task(words, bytes(start[0].model)), schema)
               .repartition(16).mapInArrow(_average, schema).toArrow().to_batches())
    return next(iter(_average(iter(learned)))).column(1)[0].as_py()


@lru_cache(maxsize=1)
def log_probabilities(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each class after each last word, with its bias, and after each last but one; and,
    for each pair of context words, the logarithm that normalises them. The sum over all classes
    for all pairs is one matrix product, since the context's vectors only add up."""
    model = Model.unpack(np.frombuffer(packed, np.float32))
    last, second = model.context[0] @ model.target.T + model.bias, model.context[1] @ model.target.T
    highest = last.max(axis=1, keepdims=True), second.max(axis=1, keepdims=True)
    norm = np.log(np.exp(last - highest[0]) @ np.exp(second - highest[1]).T) + highest[0] + highest[1].T
    return np.stack([last, second]), norm


_SCORED = ("row long, held_out boolean, n_tokens long, n_known long, base double, score double, "
           "rare array<struct<word: long, n: int>>")


def _score_task(words: Vocabulary, packed: bytes):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, norm = log_probabilities(packed)
        rare_type = pa.struct([("word", pa.int64()), ("n", pa.int32())])
        for batch in batches:
            for chunk in tokens.chunks(batch.column("text")):
                hashes, forms, bounds = _token_stream(chunk)
                counts, classes = words.find(hashes, forms)
                last, second = _contexts(classes, bounds)
                known = counts >= 0
                smoothed = np.where(known, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
                chance = (scores[0][last, classes] + scores[1][second, classes] - norm[last, second]) / np.log(10)
                shared = classes >= FREQUENT
                chance[shared] += smoothed[shared] - np.log10(words.form_sizes[classes[shared] - FREQUENT])

                texts = np.repeat(np.arange(chunk.size), np.diff(bounds))[~known]
                rare = np.rec.fromarrays([texts, hashes[~known]], names="text,word")
                rare, times = np.unique(rare, return_counts=True)
                offsets = np.searchsorted(rare["text"], np.arange(chunk.size + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(rare["word"]).view(np.int64)), pa.array(times.astype(np.int32))],
                    fields=list(rare_type)))
                part = batch.slice(chunk.first, chunk.size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("held_out"), pa.array(np.diff(bounds)),
                     pa.array(tokens.sums(known, bounds).astype(np.int64)), pa.array(tokens.sums(smoothed, bounds)),
                     pa.array(tokens.sums(chance, bounds)), lists],
                    ["row", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
    return score


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probability (base 10) of every whole text, learned from those not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` by smoothed word frequencies alone, and ``score`` by
    the neural model. Words are lower-cased in A-Z and split at ASCII white space. Common words'
    counts are held by every task; those of all others come from a join. Null and empty texts hold
    only an end. One row comes back for each row, repeated or not; ids may be null.
    """
    rows = docs.select(F.col(id_column).alias("row"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_column).alias("text"))
    training = rows.filter(~F.col("held_out")).select("text")
    counts = stored(training.mapInArrow(_count_task, "word long, form int, n long")
                    .groupBy("word").agg(F.first("form").alias("form"), F.sum("n").alias("n")), "word-counts")
    words = vocabulary(counts)
    packed = fit(training, words)

    scored = stored(rows.mapInArrow(_score_task(words, packed), _SCORED), "scored-texts").withColumn(
        "place", F.monotonically_increasing_id())  # one number for each row of the stored table
    rare = scored.select("place", F.inline("rare")).join(counts.select("word", F.col("n").alias("count")), "word", "left")
    known = F.coalesce("count", F.lit(0))
    rest = rare.groupBy("place").agg(
        F.sum(F.when(known > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(known + SMOOTHING)).alias("more"))
    size = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "place", "left").select(
        F.col("row").alias(id_column), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * size).alias("base_score"), (F.col("score") + more).alias("score"))


def document_log_probabilities(spark, tables: str) -> DataFrame:
    """Scores of every document under a model of nine in ten of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(docs, fold("doc_id", 10) == 0)
