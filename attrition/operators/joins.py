"""Joins against small lookup tables.

A lookup side is broadcast only after its size is checked: per-class totals
or weights are tiny in practice, but they are derived from data, so the join
counts the (already reduced) side first and falls back to a shuffle join when
it is larger than expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast.
BROADCAST_MAX_ROWS = 100_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``; broadcast ``small`` only when it has at most
    ``max_rows`` rows, otherwise let Spark shuffle both sides."""
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
