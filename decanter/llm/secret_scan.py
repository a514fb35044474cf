"""Secrets in texts: by known forms, and by the entropy of a window that slides over long strings."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

#: Characters over which the window slides, and its least entropy in bits a character.
WINDOW = 20
#: Strings of each class with the entropy from which they count as random.
CLASSES = {
    "random_hex": (re.compile(r"(?<![0-9A-Za-z+/_-])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z+/_-])"), 3.0),
    "random_text": (re.compile(r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}={0,2}"), 3.7),
}
KINDS = ("assign", "access", "hex", *CLASSES)

#: Strings that are no secrets however mixed they look: words and numbers, also joined to
#: names, dates or paths; identifiers in UUID form; the alphabet and digits in order.
ALLOWED = (
    r"[+/_-]*(?:[A-Za-z]+[0-9]{0,4}|[0-9]+)(?:[+/_-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]+))*[+/_-]*=*",
    r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",
    r".*(?:abcdefghij|ABCDEFGHIJ|0123456789).*",
)

#: What the c-th equal character in a window adds to the sum of c * log2(c).
_GAIN = [0.0, *(c * math.log2(c) - (c - 1) * math.log2(c - 1) if c > 1 else 0.0 for c in range(1, WINDOW + 2))]


def is_random(text: str, least: float) -> bool:
    """Whether some ``WINDOW`` characters in a row have an entropy of ``least`` bits or more.

    The counts of the characters are kept up to date while the window moves on.
    """
    counts: Counter[str] = Counter()
    repeats, most = 0.0, WINDOW * (math.log2(WINDOW) - least) + 1e-9
    for i, character in enumerate(text):
        counts[character] += 1
        repeats += _GAIN[counts[character]]
        if i >= WINDOW:
            left = text[i - WINDOW]
            repeats -= _GAIN[counts[left]]
            counts[left] -= 1
        if i >= WINDOW - 1 and repeats <= most:
            return True
    return False


def spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret, by start and then in the order of ``KINDS``."""
    found = [(*m.span(), "assign") for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(*m.span(), "access") for m in _ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    for kind, (pattern, least) in CLASSES.items():
        found.sort()
        starts, reach = [first for first, _, _ in found], [*accumulate((last for _, last, _ in found), max)]
        for match in pattern.finditer(text):
            start, end = match.span()
            before = bisect_left(starts, end)
            known = before and reach[before - 1] > start
            if not known and not allowed.fullmatch(match[0]) and is_random(match[0], least):
                found.append((start, end, kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Secrets of each whole text: an array of ``kind``, ``start`` and ``end`` in characters.

    * ``assign``: a name such as "password" with a value of six or more characters,
    * ``access``: cloud access keys, ``hex``: 24 or more lower-case hexadecimal digits,
    * ``random_hex`` and ``random_text``: other strings with a window of high entropy, unless one
      of the ``allowed`` patterns matches the whole string.

    Null and empty texts have none.
    """
    pattern = re.compile("|".join(f"(?:{part})" for part in allowed) or r"(?!)")

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "start": start, "end": end}
                          for start, end, kind in spans(text.as_py() or "", pattern)] for text in texts], _SPANS)

    return scanned(text)


def document_secrets(spark, tables: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of known form, and all spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", scan(F.col("text")).alias("found"))

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
