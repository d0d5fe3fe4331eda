"""Calendar attributes of an instant: date, year, month, day, weekday and hour.

All parts are taken from the instant's wall-clock time in ``tz`` (UTC by default). The jobs
pin the session time zone to UTC, so shifting the instant with ``from_utc_timestamp`` gives
the wall clock of any other zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["date", "year", "month", "day", "dayofweek", "dayofweek_name", "hour"]


def wall_clock(ts: Column, tz: str = "UTC") -> Column:
    """The instant as wall-clock time in ``tz``, expressed in the (UTC) session zone."""
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def extract_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date; 23:59:59.999 stays on its day, midnight starts the next."""
    return F.to_date(wall_clock(ts, tz))


def extract_year(ts: Column, tz: str = "UTC") -> Column:
    return F.year(wall_clock(ts, tz)).cast("long")


def extract_month(ts: Column, tz: str = "UTC") -> Column:
    return F.month(wall_clock(ts, tz)).cast("long")


def extract_day(ts: Column, tz: str = "UTC") -> Column:
    return F.dayofmonth(wall_clock(ts, tz)).cast("long")


def extract_hour(ts: Column, tz: str = "UTC") -> Column:
    return F.hour(wall_clock(ts, tz)).cast("long")


def day_of_week(ts: Column, tz: str = "UTC") -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(wall_clock(ts, tz)).cast("long")


def day_name(ts: Column, tz: str = "UTC") -> Column:
    """Full English weekday name, 'Sunday' to 'Saturday'; NULL stays NULL."""
    return F.date_format(wall_clock(ts, tz), "EEEE")


def calendar_columns(ts: Column, tz: str = "UTC") -> list[Column]:
    """The seven calendar attributes, named as in :data:`CALENDAR_COLUMNS`."""
    return [
        extract_date(ts, tz).alias("date"),
        extract_year(ts, tz).alias("year"),
        extract_month(ts, tz).alias("month"),
        extract_day(ts, tz).alias("day"),
        day_of_week(ts, tz).alias("dayofweek"),
        day_name(ts, tz).alias("dayofweek_name"),
        extract_hour(ts, tz).alias("hour"),
    ]
