"""Text helpers shared by the loaders: NULL-for-empty, strict typing, CSV quoting and batch names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_PREFIX = "crypto-prices-"
BATCH_FORMAT = "yyyy-MM-dd-HHmmss"
# An ISO-8601 instant with its zone, and an id as plain digits; nothing else is taken for one.
INSTANT = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)\z"
WHOLE_NUMBER = r"\A[+-]?\d+\z"


def instant(text: Column) -> Column:
    """The instant that a text states with its zone, or NULL."""
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))


def whole_number(text: Column) -> Column:
    """The BIGINT that a text spells in plain digits, or NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))


def null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def batch_name(request_time: Column) -> Column:
    """``crypto-prices-<yyyy-MM-dd-HHmmss>`` of the request time in UTC (milliseconds dropped)."""
    return F.concat(F.lit(BATCH_PREFIX), F.date_format(request_time, BATCH_FORMAT))


def csv_field(c: Column) -> Column:
    """One CSV field with minimal quoting: NULL is empty; a field holding a comma, quote,
    CR or LF is wrapped in quotes with its quotes doubled."""
    v = F.coalesce(c, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


def csv_line(fields: list[Column]) -> Column:
    return F.concat_ws(",", *[csv_field(f) for f in fields])
