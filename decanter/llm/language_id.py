"""Language of texts from Bayesian fusion of several kinds of evidence.

Four kinds count: what the text looks like, the language its markup declares, the
language suffix of its address, and what its host usually publishes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm import tokens
from decanter.llm.quality import fold
from decanter.session import stored

BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so each counts as this part of an independent one.
TRIGRAM_WEIGHT = 0.3
#: Texts of a parent domain, or of the whole corpus, that a host's own texts weigh against.
PRIOR_STRENGTH = 10.0
UNKNOWN = "und"

#: ASCII letters in lower case, non-ASCII bytes as they are, all else white space.
_LETTERS = np.where(tokens.ALPHANUMERIC == 1, tokens.LOWER, 32).astype(np.uint8)
_LETTERS[48:58] = 32


@dataclass
class TextModel:
    """``log_odds[l, b]``: log-likelihood of trigram bucket b in language l against a
    uniform distribution over all buckets."""
    languages: list[str]
    log_odds: np.ndarray


def _trigrams(chunk: tokens.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, and where each text's trigrams start and end."""
    data = np.zeros(len(chunk.data) + 2, np.uint32)
    data[:-2] = _LETTERS[chunk.data]
    code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    starts = chunk.offsets[:-1]
    return (code >> np.uint32(16)).astype(np.int32), starts, np.maximum(chunk.offsets[1:] - 2, starts)


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(1).to_pylist()
        for chunk in tokens.chunks(batch.column(0)):
            code, starts, ends = _trigrams(chunk)
            for name, a, b in zip(names[chunk.first:chunk.last], starts, ends):
                counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                if b - a > BUCKETS:
                    counts[name] += np.bincount(code[a:b], minlength=BUCKETS)
                else:
                    np.add.at(counts[name], code[a:b], 1)
    for name, count in counts.items():
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(count[used])],
            ["language", "bucket", "n"])


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> TextModel:
    """Trigram frequencies of every language named in ``language_column``, over all rows
    that have one. Only counts per language and bucket reach the driver."""
    labelled = docs.select(F.col(text_column).alias("text"),
                           F.col(language_column).alias("language")).filter("language IS NOT NULL")
    counts = (labelled.mapInArrow(_count_task, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["language"]), counts["bucket"]] += counts["n"]
    table /= table.sum(axis=1, keepdims=True)
    return TextModel(languages, np.log(table * BUCKETS).astype(np.float32))


def text_evidence(text: Column, model: TextModel) -> Column:
    """Log-likelihood of each whole text in each language, in the model's order, against
    text that is in none of them. Texts of fewer than three bytes, and null, give zeros."""
    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((0, len(model.languages)))]
        for chunk in tokens.chunks(texts):
            code, starts, ends = _trigrams(chunk)
            found = np.empty((chunk.size, len(model.languages)))
            for i, odds in enumerate(model.log_odds):
                total = np.concatenate([[0.0], np.cumsum(odds[code], dtype=np.float64)])
                found[:, i] = total[ends] - total[starts]
            rows.append(found)
        flat = np.concatenate(rows)
        offsets = np.arange(len(flat) + 1, dtype=np.int32) * len(model.languages)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel() * TRIGRAM_WEIGHT))

    return likelihoods(text)


def declared_language(html: Column) -> Column:
    """Two-letter language that the markup's html element declares, else null."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})\b", 1)
    return F.when(found != "", F.lower(found))


def address_suffix(url: Column) -> Column:
    """Two-letter first folder of an address, else its two-letter top-level domain, else null."""
    folder = F.regexp_extract(url, r"(?i)^\w+://[^/?#]+/([a-z]{2})(?=[/?#]|$)", 1)
    domain = F.regexp_extract(url, r"(?i)^\w+://[^/?#:]+\.([a-z]{2})(?=[/?#:]|$)", 1)
    return F.when(folder != "", F.lower(folder)).when(domain != "", F.lower(domain))


def address_host(url: Column) -> Column:
    """Host name of an address in lower case, else null."""
    found = F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1)
    return F.when(found != "", F.lower(found))


def _total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def identify(docs: DataFrame, model: TextModel, text: Column, host: Column | None = None,
             declared: Column | None = None, suffix: Column | None = None) -> DataFrame:
    """``docs`` with its likeliest ``language`` and ``language_score``, its posterior probability.

    The evidence comes from columns of ``docs``; what is absent or null doesn't count. How
    often a language is declared as another, has an address suffix, or is published by a host
    is counted over all of ``docs``, by the languages that the texts alone suggest. A host's
    frequencies are smoothed towards those of its parent domain, and those towards the whole
    corpus. Texts without letters, and those that no language explains as well as chance,
    are ``und`` with score 0. Columns of these two names are replaced; rows are kept as they are.
    """
    none, languages = F.lit(None).cast("string"), model.languages
    docs = docs.drop("language", "language_score")
    if not languages:
        return docs.withColumns({"language": F.lit(UNKNOWN), "language_score": F.lit(0.0)})
    evidence = F.struct(
        text_evidence(text, model).alias("text"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"), *(F.coalesce(column if column is not None else none, F.lit("")).alias(name)
        for name, column in (("host", host), ("declared", declared), ("suffix", suffix))))
    scored = docs.select(F.struct("*").alias("row"), evidence.alias("of")).select(
        "row", *(F.col(f"of.{name}").alias(name) for name in ("text", "lettered", "host", "declared", "suffix")))

    best = F.array_max("text")
    guess = F.when(best > 0, F.array_position("text", best))
    number = [F.sum(F.when(F.col("guess") == i + 1, F.col("count")).otherwise(0)) for i in range(len(languages))]
    counted = stored(scored.select(guess.alias("guess"), "host", "declared", "suffix").dropna(subset=["guess"])
                     .groupBy("guess", "host", "declared", "suffix").count(), "language-evidence")
    overall = counted.agg(*number).first()
    overall = [(n or 0) + 1 for n in overall]

    parent = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    names = [f"n{i}" for i in range(len(languages))]
    by_host = counted.groupBy("host").agg(*(n.alias(name) for n, name in zip(number, names)))
    by_parent = by_host.groupBy(parent.alias("parent")).agg(
        *(F.sum(name).alias(f"p{i}") for i, name in enumerate(names)))

    def smoothed(counts: list[str], towards: list[Column]) -> list[Column]:
        n = _total([F.coalesce(c, F.lit(0)) for c in map(F.col, counts)])
        return [(F.coalesce(c, F.lit(0)) + PRIOR_STRENGTH * t) / (n + PRIOR_STRENGTH)
                for c, t in zip(map(F.col, counts), towards)]

    corpus = [F.lit(n / sum(overall)) for n in overall]
    shares = smoothed([f"p{i}" for i in range(len(languages))], corpus)
    priors = stored(by_host.withColumn("parent", parent).join(by_parent, "parent").select(
        "host", F.array(*map(F.log, smoothed(names, shares))).alias("prior")), "language-priors")
    scored = scored.join(priors, "host", "left")

    # Declared languages and suffixes are two letters, so these tables have 677 rows at most.
    for kind in ("declared", "suffix"):
        by_value = counted.filter(F.col(kind) != "").groupBy(kind).agg(
            *(n.alias(name) for n, name in zip(number, names)))
        rates = by_value.select(kind, F.array(*(
            F.log((F.col(name) + 0.5) / (total + 1.0)) for name, total in zip(names, overall))).alias(f"{kind}_rate"))
        scored = scored.join(F.broadcast(rates), kind, "left")

    zero = F.array(*[F.lit(0.0)] * len(languages))
    fused = [_total([F.get(F.coalesce(part, default), F.lit(i)) for part, default in (
        (F.col("text"), zero), (F.col("prior"), F.array(*map(F.log, corpus))),
        (F.col("declared_rate"), zero), (F.col("suffix_rate"), zero))]) for i in range(len(languages))]
    scored = scored.select("row", "text", "lettered", F.array(*fused).alias("fused"))
    top = F.array_max("fused")
    known = F.col("lettered") & (best >= 0)
    posterior = 1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    return scored.select("row.*", F.when(known, F.get(F.array(*map(F.lit, languages)), F.array_position(
        "fused", top).cast("int") - 1)).otherwise(UNKNOWN).alias("language"),
        F.when(known, posterior).otherwise(0.0).alias("language_score"))


def corpus_languages(spark, tables: str) -> DataFrame:
    """Language of every document and every web page.

    The text model learns from the stated languages of three folds in four of the
    documents, which count for nothing else. Documents have their source as host; pages
    have an address and declared markup. Rows of documents have a ``doc_id``, those of
    pages a ``page_id``.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    model = fit(docs.filter(fold("doc_id", 4) != 2))
    none = F.lit(None).cast("string")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text",
                        F.col("source").alias("host"), none.alias("declared"), none.alias("suffix")).union(
        pages.select(F.lit(None).cast("long"), "page_id",
                     F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " "),
                     address_host(F.col("url")), declared_language(F.col("html")), address_suffix(F.col("url"))))
    return identify(texts, model, F.col("text"), F.col("host"), F.col("declared"), F.col("suffix")).select(
        "doc_id", "page_id", "language", "language_score")
