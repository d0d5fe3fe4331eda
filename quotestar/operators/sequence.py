"""Previous and next rows in time order within a key, without one task per key.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task; a
hot key (the top coin is polled hundreds of times an hour) then serialises the job. Here
each key's timeline is cut into buckets (days by default). ``lag``/``lead`` run inside
``(key, bucket)`` windows, and the rows at bucket edges take their neighbour from a
per-bucket summary (one row per key and bucket), whose own window is tiny: a year of daily
buckets is 365 rows even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Bucketer = Callable[[Column], Column]


def by_day(order: Column) -> Column:
    return F.to_date(order)


def neighbor(df: DataFrame, keys: list[str], order: str, value: str, out: str,
             direction: str = "prev", bucket: Bucketer = by_day) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row by ``order`` within ``keys``.

    ``order`` must be non-NULL and unique within a key. Rows without a neighbour get NULL.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    b = "_seq_bucket"
    edge = "_seq_edge"
    carry = "_seq_carry"
    staged = df.withColumn(b, bucket(F.col(order)))
    inner = Window.partitionBy(*keys, b).orderBy(order)
    shift = F.lag if direction == "prev" else F.lead
    staged = (staged
              .withColumn(out, shift(F.col(value)).over(inner))
              .withColumn(edge, shift(F.col(order)).over(inner).isNull()))

    # One row per (key, bucket): the value at the bucket's far edge, then shifted by bucket.
    # Grouping the windowed rows on the window's own partitioning needs no new shuffle,
    # and the main branch and this one share that exchange, so the input is read once.
    pick = F.max_by if direction == "prev" else F.min_by
    summary = staged.groupBy(*keys, b).agg(pick(F.col(value), F.col(order)).alias("_seq_edge_value"))
    outer = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(*keys, b, shift(F.col("_seq_edge_value")).over(outer).alias(carry))

    joined = staged.join(summary, [*keys, b], "left")
    return (joined
            .withColumn(out, F.when(F.col(edge), F.col(carry)).otherwise(F.col(out)))
            .drop(b, edge, carry))
