"""Plan helpers: broadcasting behind a size bound and fanning rows out over a small bounded list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count we hand to a broadcast join on the strength of a proven bound.
MAX_BROADCAST_ROWS = 2_000_000

# Rows that one task sorts or groups at once.
TASK_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` (a proven upper bound on its rows) is small enough.

    Otherwise the join stays a shuffle join, where adaptive execution still splits skewed keys and
    may switch to a broadcast from runtime statistics.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def dealt_by_key(table: DataFrame, key: str, rows: int = TASK_ROWS) -> DataFrame:
    """``table`` with equal keys together, in tasks of about ``rows`` rows however large it is.

    Grouping by ``key`` then needs no further shuffle. ``table`` is counted first, so pass one that is stored.
    """
    return table.repartition(max(1, -(-table.count() // rows)), key)


def literal_array(values: list, element_type: str) -> Column:
    """A literal array column from a short, bounded list of values."""
    if not values:
        return F.array().cast(f"array<{element_type}>")
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
