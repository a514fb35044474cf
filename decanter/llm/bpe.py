"""Byte-pair encoding of texts through a table of their distinct words, and decoding.

For tokenizer files of the ``tokenizers`` library whose model joins byte-level pieces
within words, in lower case, and which have no decoder: decoded pieces are joined by spaces.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm import tokens

#: Distinct words that a task remembers; the table starts anew when it is full.
MAX_WORDS = 1 << 17
TEXT_BYTES = 1 << 20

#: White space as Unicode defines it (without the ASCII separators 1C to 1F).
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
#: The same words in lower-case text up to U+024F, where all characters are composed and
#: str.lower() changes each by itself (but for U+0130).
_UNUSUAL = re.compile(r"[^\x00-\u012F\u0131-\u024F]")
_LETTERS, _NUMBERS = r"a-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u024F", r"0-9\xB2\xB3\xB9\xBC-\xBE"
_LATIN_WORDS = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^\t-\r \x85\xA0{_LETTERS}{_NUMBERS}]+")

#: The printable character that stands for each byte in byte-level pieces.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordTable:
    """Ids of each distinct word that a task has met."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.first = list(added), pa.array([[number] for number in added.values()], pa.list_(pa.int32()))
        self.clear()

    def clear(self) -> None:
        self.rows, self.ids = {word: row for row, word in enumerate(self.first[0])}, self.first[1]

    def split(self, text: str) -> list[str]:
        """Words in the order of the text; added tokens, such as the end mark, are words."""
        parts = self.added.split(text) if self.added else [text]
        return list(chain.from_iterable([part] if i % 2 else self._words(part) for i, part in enumerate(parts)))

    def _words(self, text: str) -> list[str]:
        if _UNUSUAL.search(text):
            return _WORDS.findall(self.tokenizer.normalizer.normalize_str(text))
        return _LATIN_WORDS.findall(text.lower())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and the number of ids of each text. New words are encoded once."""
        split = [self.split(text) for text in texts]
        distinct = set().union(*split)
        if len(self.rows) + len(distinct) > MAX_WORDS:
            self.clear()
        tokenize, new = self.tokenizer.model.tokenize, list(distinct.difference(self.rows))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.ids = pa.concat_arrays([self.ids, pa.array(
            [[piece.id for piece in tokenize(word.encode().decode("latin-1").translate(_BYTES))] for word in new],
            pa.list_(pa.int32()))])
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), np.int64)
        found = self.ids.take(pa.array(rows))
        ends = np.asarray(found.offsets)[np.cumsum([0, *map(len, split)])]
        return np.asarray(found.flatten()), np.diff(ends)


@lru_cache(maxsize=1)
def _table(definition: str) -> WordTable:
    return WordTable(definition)


def encode(text: Column, definition: str) -> Column:
    """Token ids of each whole text, as the tokenizer gives them without added tokens.

    ``definition`` is the content of a tokenizer file. Null and empty texts have no ids.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table, found, sizes = _table(definition), [np.zeros(0, np.int32)], [np.zeros(1, np.int32)]
        for chunk in tokens.chunks(texts, TEXT_BYTES):
            part = table.encode(texts.slice(chunk.first, chunk.size).fill_null("").to_pylist())
            found.append(part[0])
            sizes.append(part[1])
        offsets = np.cumsum(np.concatenate(sizes), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Pieces of each row's ids, special tokens included, joined by spaces."""
    vocabulary = json.loads(definition)
    pieces = vocabulary["model"]["vocab"] | {x["content"]: x["id"] for x in vocabulary["added_tokens"]}
    table = [None] * (max(pieces.values()) + 1)
    for piece, number in pieces.items():
        table[number] = piece

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        by_id = pa.array(table, pa.string())
        joined = [pc.binary_join(pa.ListArray.from_arrays(
            pc.subtract(part.offsets, part.offsets[0]), by_id.take(part.flatten())), " ")
            for part in (rows.slice(first, 256) for first in range(0, len(rows), 256))]
        return pa.concat_arrays(joined) if joined else pa.array([], pa.string())

    return text(ids)


def read_definition(tokenizer_file: str | None = None) -> str:
    """Content of a tokenizer file; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def encoded_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Length and digest of each document's ids, and digest of the text decoded from them."""
    # A generated column keeps the ids from being computed anew for the decoder.
    encoded = docs.select("doc_id", F.explode(F.array(encode(F.col("text"), definition))).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), definition).cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark, tables: str) -> DataFrame:
    """Every document encoded and decoded with the default tokenizer file."""
    return encoded_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_definition())
