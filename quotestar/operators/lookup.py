"""Left lookups of dimension keys with a size-checked broadcast.

A dimension is broadcast only after counting it (dimensions are stored before the fact
reads them, so the count is cheap) and only under ``max_rows``. Larger dimensions use a
shuffled join; adaptive execution then splits skewed partitions, including the one that
collects NULL keys, which can never match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def left_lookup(facts: DataFrame, dim: DataFrame, on: list[tuple[str, str]],
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``facts`` LEFT JOIN ``dim`` on plain equality of each (fact column, dim column) pair.

    NULL never matches. A fact row gives one row per matching dimension row, or one row
    with NULL dimension columns. Dimension columns keep their names; rename clashing ones
    before calling.
    """
    right = bounded_broadcast(dim, max_broadcast_rows)
    cond = reduce(lambda a, b: a & b, [facts[f] == right[d] for f, d in on])
    return facts.join(right, cond, "left")
