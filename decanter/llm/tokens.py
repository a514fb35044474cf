"""Words of Arrow text columns, found and hashed on the UTF-8 buffer with numpy.

A column is handled in chunks of whole texts, so memory follows the chunk and not
the batch. Texts may be null (no words), empty, or longer than a chunk (then the
chunk is that one text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Byte classes: 0 separates words; a word is a run of bytes of one other class.
WHITESPACE = np.ones(256, np.uint8)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = 0

#: As above, with runs of ASCII punctuation as words of their own.
PUNCTUATION = WHITESPACE.copy()
for _first, _last in ((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)):
    PUNCTUATION[_first:_last + 1] = 2

#: Only ASCII letters and digits and non-ASCII characters form words.
ALPHANUMERIC = np.where(PUNCTUATION == 1, 1, 0).astype(np.uint8)
ALPHANUMERIC[[*range(0x20), 0x7F]] = 0


@dataclass
class Chunk:
    """Texts ``first`` to ``last`` (exclusive) of a column; text i spans
    ``data[offsets[i - first]:offsets[i - first + 1]]``."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    """Byte spans of words, in order; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the position of its text in the chunk."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts in chunks of at most ``max_bytes``, or of one longer text."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def words(chunk: Chunk, classes: np.ndarray = WHITESPACE) -> Words:
    """Words of each text: maximal runs of bytes of one class other than 0."""
    kind = np.zeros(len(chunk.data) + 1, np.uint8)
    kind[:-1] = classes[chunk.data]
    change = np.ones(len(kind), bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change[chunk.offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) >= size:
        return _powers
    tables = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
                   for base in (_BASE, _BASE_INVERSE))
    if size <= 4 * CHUNK_BYTES:
        _powers = tables
    return tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the data."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def hash_word(word: str) -> int:
    """The hash ``span_hashes`` gives to a word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, in double precision."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
