"""Staging models over the price and holiday tables.

They are thin projections: Catalyst inlines them into whatever reads them, prunes the
Parquet columns they do not use and pushes their filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions import calendar

# Reference SQL (DuckDB, tables registered as views under their names) for each model.
STG_PRICE_SQL = """
SELECT id AS coin_id, name, symbol, currency, price, market_cap, price_updated_time AS price_date
FROM latest_prices
"""

STG_CURRENCY_SQL = "SELECT currency FROM latest_prices"

STG_HOLIDAYS_SQL = "SELECT holiday AS date, description FROM holidays"

STG_DATE_SQL = """
SELECT price_updated_time,
       CAST(timezone('UTC', price_updated_time) AS DATE) AS date,
       CAST(year(timezone('UTC', price_updated_time)) AS BIGINT) AS year,
       CAST(month(timezone('UTC', price_updated_time)) AS BIGINT) AS month,
       CAST(day(timezone('UTC', price_updated_time)) AS BIGINT) AS day,
       CAST(dayofweek(timezone('UTC', price_updated_time)) + 1 AS BIGINT) AS dayofweek,
       dayname(timezone('UTC', price_updated_time)) AS dayofweek_name,
       CAST(hour(timezone('UTC', price_updated_time)) AS BIGINT) AS hour
FROM latest_prices
"""

LATEST_BATCH_SQL = """
SELECT id, name, symbol, currency
FROM latest_prices
WHERE request_time = (SELECT max(request_time) FROM latest_prices)
"""

STG_COINS_SQL = """
SELECT id, name, symbol
FROM latest_prices
WHERE request_time = (SELECT max(request_time) FROM latest_prices)
"""

MAX_REQUEST_TIME_SQL = "SELECT max(request_time) AS max_time FROM latest_prices"

EXTRACT_DATE_SQL = """
SELECT price_updated_time, CAST(timezone('UTC', price_updated_time) AS DATE) AS date FROM latest_prices
"""

EXTRACT_PARTS_SQL = """
SELECT price_updated_time,
       CAST(year(timezone('UTC', price_updated_time)) AS BIGINT) AS year,
       CAST(month(timezone('UTC', price_updated_time)) AS BIGINT) AS month,
       CAST(day(timezone('UTC', price_updated_time)) AS BIGINT) AS day,
       CAST(hour(timezone('UTC', price_updated_time)) AS BIGINT) AS hour
FROM latest_prices
"""

DAY_OF_WEEK_SQL = """
SELECT price_updated_time, CAST(dayofweek(timezone('UTC', price_updated_time)) + 1 AS BIGINT) AS dayofweek
FROM latest_prices
"""

DAY_NAME_SQL = """
SELECT price_updated_time, dayname(timezone('UTC', price_updated_time)) AS dayofweek_name FROM latest_prices
"""

SOURCE_SCAN_SQL = "SELECT * FROM latest_prices"


def stg_price(prices: DataFrame) -> DataFrame:
    """Seven columns; ``id`` becomes ``coin_id`` and the quote time ``price_date`` (still a timestamp)."""
    return prices.select(
        F.col("id").alias("coin_id"), "name", "symbol", "currency", "price", "market_cap",
        F.col("price_updated_time").alias("price_date"),
    )


def stg_currency(prices: DataFrame) -> DataFrame:
    """The quote currency of every price row, duplicates kept."""
    return prices.select("currency")


def stg_holidays(holidays: DataFrame) -> DataFrame:
    """The holiday table with ``holiday`` renamed ``date``; duplicates and NULLs kept."""
    return holidays.select(F.col("holiday").alias("date"), "description")


def stg_date(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    """Calendar attributes of every price row's quote time, duplicates kept."""
    ts = F.col("price_updated_time")
    return prices.select(ts, *calendar.calendar_columns(ts, tz))


def newest_request_time(prices: DataFrame):
    """The newest ``request_time`` as a scalar subquery.

    On a price table partitioned by ``request_date`` the newest day comes first (partition
    values), and only that day's files are read for the newest time, instead of the whole
    table's ``request_time`` column.
    """
    if "request_date" in prices.columns:
        newest_day = prices.agg(F.max("request_date")).scalar()
        return prices.where(F.col("request_date") == newest_day).agg(F.max("request_time")).scalar()
    return prices.agg(F.max("request_time")).scalar()


def latest_batch(prices: DataFrame) -> DataFrame:
    """All rows whose ``request_time`` equals the table's overall maximum.

    The maximum is an uncorrelated scalar subquery that Spark evaluates once and pushes
    into the Parquet scan as a filter. A price table partitioned by ``request_date`` is
    also filtered on that column, so only the newest day's files are read.
    """
    newest = newest_request_time(prices)
    cond = F.col("request_time") == newest
    if "request_date" in prices.columns:
        cond = cond & (F.col("request_date") == F.to_date(newest))
    return prices.where(cond).select("id", "name", "symbol", "currency")


def stg_coins(prices: DataFrame) -> DataFrame:
    """The coins of the latest batch: id, name and symbol, without deduplication."""
    return latest_batch(prices).select("id", "name", "symbol")


def max_request_time(prices: DataFrame) -> DataFrame:
    """Exactly one row: the newest request time (NULL for an empty table).

    On a table partitioned by ``request_date`` only the newest day's files are read.
    """
    if "request_date" in prices.columns:
        newest_day = prices.agg(F.max("request_date")).scalar()
        prices = prices.where(F.col("request_date") == newest_day)
    return prices.agg(F.max("request_time").alias("max_time"))


def extract_date(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    ts = F.col("price_updated_time")
    return prices.select(ts, calendar.extract_date(ts, tz).alias("date"))


def extract_parts(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    ts = F.col("price_updated_time")
    return prices.select(
        ts,
        calendar.extract_year(ts, tz).alias("year"),
        calendar.extract_month(ts, tz).alias("month"),
        calendar.extract_day(ts, tz).alias("day"),
        calendar.extract_hour(ts, tz).alias("hour"),
    )


def day_of_week(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    ts = F.col("price_updated_time")
    return prices.select(ts, calendar.day_of_week(ts, tz).alias("dayofweek"))


def day_name(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    ts = F.col("price_updated_time")
    return prices.select(ts, calendar.day_name(ts, tz).alias("dayofweek_name"))


# ---- Published views -------------------------------------------------------------------

_VIEW_SQL = {
    "stg_price": """
        SELECT id AS coin_id, name, symbol, currency, price, market_cap, price_updated_time AS price_date
        FROM {prices}""",
    "stg_currency": "SELECT currency FROM {prices}",
    "stg_coins": """
        SELECT id, name, symbol FROM {prices}
        WHERE request_time = (SELECT max(request_time) FROM {prices})""",
    "stg_date": """
        SELECT price_updated_time,
               to_date(price_updated_time) AS date,
               CAST(year(price_updated_time) AS BIGINT) AS year,
               CAST(month(price_updated_time) AS BIGINT) AS month,
               CAST(day(price_updated_time) AS BIGINT) AS day,
               CAST(dayofweek(price_updated_time) AS BIGINT) AS dayofweek,
               date_format(price_updated_time, 'EEEE') AS dayofweek_name,
               CAST(hour(price_updated_time) AS BIGINT) AS hour
        FROM {prices}""",
    "stg_holidays": "SELECT holiday AS date, description FROM {holidays}",
}


def _parquet_relation(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_views(spark, prices_path: str, holidays_path: str | None = None, prefix: str = "") -> list[str]:
    """Publish the staging models as SQL views over the stored tables.

    The views hold SQL text, not a resolved plan, so every read lists the table's files
    again and sees rows appended after the view was defined. Returns the view names.
    """
    names = []
    for name, body in _VIEW_SQL.items():
        if "{holidays}" in body and holidays_path is None:
            continue
        sql = body.format(prices=_parquet_relation(prices_path),
                          holidays=_parquet_relation(holidays_path) if holidays_path else "")
        view = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {sql}")
        names.append(view)
    return names
