"""The k-th smallest value of a column of any size, exactly and in bounded memory.

Each pass counts the values below, at and between two pivots around every wanted rank, and takes
quantiles of those between as the next pivots. Values that equal a pivot are settled by the
counts, so neither heavy values nor skewed ones hold up the search. When few values are left
between the pivots, they are sorted. A pass leaves about one value in 200 of the one before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values between two pivots that are few enough to be sorted by one task.
MAX_SORTED = 20_000
#: Quantiles taken of the values between two pivots, and the accuracy of Spark's sketch of them.
GRID, ACCURACY = 500, 5000


@dataclass(frozen=True)
class _Range:
    """Values of a column strictly between two bounds; None stands for no bound."""

    column: str
    low: object = None
    high: object = None

    def holds(self) -> Column:
        value = F.col(self.column)
        inside = value.isNotNull()
        if self.low is not None:
            inside &= value > F.lit(self.low)
        return inside if self.high is None else inside & (value < F.lit(self.high))


def kth_smallest(df: DataFrame, ranks: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], object]:
    """The non-NULL value at each rank, counted from 0, of each numeric column: ``(column, rank) -> value``.

    Ranks must be below the column's count. ``df`` is read once for each pass.
    """
    found: dict[tuple[str, int], object] = {}
    # Each wanted value: the range it lies in, and how many values of the range are smaller.
    open_ranks = {(column, rank): (_Range(column), rank) for column, wanted in ranks.items() for rank in wanted}
    while open_ranks:
        ranges = [*dict.fromkeys(part for part, _ in open_ranks.values())]
        fractions = F.array(*(F.lit(i / GRID) for i in range(GRID + 1)))
        sizes = df.agg(*(F.count_if(part.holds()).alias(f"n{i}") for i, part in enumerate(ranges)),
                       *(F.percentile_approx(F.when(part.holds(), F.col(part.column)), fractions, ACCURACY).alias(f"q{i}")
                         for i, part in enumerate(ranges))).first()
        sorted_ranges = [(i, part) for i, part in enumerate(ranges) if sizes[f"n{i}"] <= MAX_SORTED]
        if sorted_ranges:
            values = df.agg(*(F.sort_array(F.collect_list(F.when(part.holds(), F.col(part.column)))).alias(f"v{i}")
                              for i, part in sorted_ranges)).first()
        pivots = {}
        for wanted, (part, rank) in open_ranks.items():
            i = ranges.index(part)
            size, grid = sizes[f"n{i}"], sizes[f"q{i}"]
            if size <= MAX_SORTED:
                found[wanted] = values[f"v{i}"][rank]
            else:
                cell = int(rank / size * GRID)
                pivots[wanted] = grid[max(cell - 1, 0)], grid[min(cell + 2, GRID)]
        if not pivots:
            break
        tests = [*dict.fromkeys((open_ranks[wanted][0], *pair) for wanted, pair in pivots.items())]
        counts = df.agg(*(F.count_if(part.holds() & condition).alias(f"{name}{i}") for i, (part, low, high) in enumerate(tests)
                          for name, condition in (("below", F.col(part.column) < F.lit(low)),
                                                  ("low", F.col(part.column) == F.lit(low)),
                                                  ("between", (F.col(part.column) > F.lit(low)) & (F.col(part.column) < F.lit(high))),
                                                  ("high", F.col(part.column) == F.lit(high))))).first()
        following = {}
        for wanted, (low, high) in pivots.items():
            part, rank = open_ranks[wanted]
            i = tests.index((part, low, high))
            start = counts[f"below{i}"]
            inner = start + counts[f"low{i}"]
            end = inner + counts[f"between{i}"]
            if rank < start:
                following[wanted] = _Range(part.column, part.low, low), rank
            elif rank < inner:
                found[wanted] = low
            elif rank < end:
                following[wanted] = _Range(part.column, low, high), rank - inner
            elif low != high and rank < end + counts[f"high{i}"]:
                found[wanted] = high
            else:
                above = end + (counts[f"high{i}"] if low != high else 0)
                following[wanted] = _Range(part.column, high, part.high), rank - above
        open_ranks = following
    return found


def exact_percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated percentiles of numeric columns; None for columns without values."""
    values = df.select(*(F.col(c).cast("double").alias(c) for c in columns))
    sizes = values.agg(*(F.count(c).alias(c) for c in columns)).first().asDict()
    places = {c: [p * (sizes[c] - 1) for p in probs] for c in columns if sizes[c]}
    ranks = {c: sorted({r for at in places[c] for r in (int(at), min(int(at) + 1, sizes[c] - 1))}) for c in places}
    found = kth_smallest(values, ranks)

    def between(column: str, at: float) -> float:
        first = int(at)
        low, high = found[column, first], found[column, min(first + 1, sizes[column] - 1)]
        return low if low == high or at == first else (first + 1 - at) * low + (at - first) * high

    return {c: [between(c, at) for at in places[c]] if c in places else [None] * len(probs) for c in columns}
