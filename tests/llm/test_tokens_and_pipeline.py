"""Byte-pair encoding against its library, and the whole pipeline on a small table."""

from __future__ import annotations

import os

import corpus_pipeline
from decanter.llm import bpe
from pyspark.sql import functions as F

TEXTS = ["It's 12 o'clock!!", "Ça va? ΑΣ İ é", "a<|endoftext|>B <|startoftext|", None, "", "\x1c \x85x　y", "日本語 😀",
         "we'll''s ²½ _a_", "the " * 5000]


def test_ids_and_text_equal_those_of_the_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.read_definition()
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    for row in ids.select("doc_id", "ids", bpe.decode(F.col("ids"), definition).alias("back")).collect():
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected, TEXTS[row.doc_id]
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_pipeline_keeps_columns_and_good_documents(spark, small_dir, tmp_path):
    for name in ("labels", "benchmark"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    null = spark.createDataFrame([(None, None, None, None, None)], docs.schema)
    docs.union(docs.limit(5)).union(null).write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > 100
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_a_column_named_as_a_result_keeps_its_values(spark):
    docs = spark.createDataFrame([(i, text, lang, "host", "as it came") for i in range(20) for text, lang in (
        ("the river and the hill are near the town", "en"), ("der fluss und die berge sind nahe der stadt", "de"))],
        "doc_id long, text string, lang string, source string, language string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.language for r in kept.collect()} == {"as it came"}


def test_one_row_of_each_group_of_copies_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc")
    rows = [(3, a), (5, a), (1, b), (3, b), (None, b), (None, c), (None, c), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (1, b), (None, c), (7, None)], key=str)
