"""Query results against plain counting and hashing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from decanter.llm import chat, neural_lm, quality


def _write_documents(spark, tmp_path):
    choose = random.Random(8)
    words = "the river and a hill by Town É-1 İ".split()
    texts = [" ".join(choose.choices(words, k=choose.randrange(1, 40))) for _ in range(150)] + [None, "", "\t one\x0btwo \n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return texts


def test_word_frequencies_of_the_language_model(spark, tmp_path):
    texts = _write_documents(spark, tmp_path)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(token for row, out in zip(tokens, held) if not out for token in row)
    total, kinds = sum(counts.values()), len(counts)
    rows = neural_lm.document_log_probabilities(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in found)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[row.doc_id], len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_quality_of_every_document(spark, tmp_path):
    texts = _write_documents(spark, tmp_path)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_digests_of_conversations(spark):
    turns = {1: [("user", "Hi <</turn>"), ("assistant", "\\### Assistant: ok"), ("user", ""), ("assistant", "é\n")], 2: [("user", "x")]}
    events = [(c, m, k, kind, role if kind == "start" else None, text if kind == "delta" else None)
              for c, rows in turns.items() for m, (role, text) in enumerate(rows) for k, kind in enumerate(("start", "delta"))]
    frame = spark.createDataFrame(events, "conversation long, message long, sequence int, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat.conversation_digests(frame.repartition(5)).collect()}
    assert rows.keys() == turns.keys()
    for conversation, messages in turns.items():
        row, loss = rows[conversation], "".join(text for role, text in messages if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert (row.n_turns, row.turns_sha256) == (len(messages), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars > len(loss)


def test_the_pilot_does_not_depend_on_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "PILOT_TEXTS", 20)
    texts = spark.createDataFrame([(f"word{i % 7} and word{i % 5} again.",) for i in range(300)] + [(None,), ("",)], "text string")
    words = neural_lm.vocabulary(texts.mapInArrow(neural_lm._count_task, "word long, form int, n long")
                                 .groupBy("word").agg(F.first("form").alias("form"), F.sum("n").alias("n")))
    one, other = (neural_lm.fit(rows.coalesce(1).sortWithinPartitions(F.col("text").desc()), words)
                  for rows in (texts, texts.orderBy("text").repartition(5)))
    assert one == other
