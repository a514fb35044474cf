"""Joins to derived dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import stored


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` to a derived table ``small`` that is usually much smaller.

    ``small`` is stored in the shared folder first, so Spark knows its size in bytes: it is
    broadcast if it fits the session's threshold, and otherwise joined by a shuffle whose
    skewed partitions adaptive execution splits.
    """
    return big.join(stored(small, "lookup"), on, how)


def join_fixed(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join to a table whose size is bounded by construction (a calendar, a top-k list,
    one row of statistics per group of a fixed parameter list): always broadcast."""
    return big.join(F.broadcast(small), on, how)
