"""Market reports over the price table: daily candles, market shares, holiday moves, repeated loads.

Prices and market values are text in the table. Rows without an id, a quote time or a readable number
take no part in the reports. Batches that were loaded twice change nothing in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar import session
from quotestar.schemas import PRICE_COLUMNS
from quotestar.sources.tables import read_table

DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Reference SQL (DuckDB) for each report.
_DAILY = """SELECT id, currency, CAST(timezone('UTC', price_updated_time) AS DATE) AS date, price_updated_time AS t, request_time AS r,
                   TRY_CAST({value} AS DOUBLE) AS v
            FROM latest_prices
            WHERE id IS NOT NULL AND price_updated_time IS NOT NULL AND regexp_full_match({value}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')"""

DAILY_CANDLES_SQL = f"""
WITH q AS ({_DAILY.format(value='price')}),
     o AS (SELECT *, row_number() OVER (PARTITION BY id, currency, date ORDER BY t, r DESC, v DESC) AS first_no,
                     row_number() OVER (PARTITION BY id, currency, date ORDER BY t DESC, r DESC, v DESC) AS last_no FROM q)
SELECT id, currency, date, max(v) FILTER (first_no = 1) AS open, max(v) AS high, min(v) AS low,
       max(v) FILTER (last_no = 1) AS close, count(DISTINCT t) AS quotes
FROM o GROUP BY ALL
"""

DUPLICATE_BATCHES_SQL = """
WITH r AS (SELECT request_time, count(*) AS n FROM latest_prices
           GROUP BY request_time, id, name, symbol, currency, price, market_cap, price_updated_time, coin_updated_time)
SELECT request_time, min(n) AS copies, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows FROM r GROUP BY request_time HAVING min(n) > 1
"""

MARKET_RANKS_SQL = f"""
WITH q AS ({_DAILY.format(value='market_cap')}),
     o AS (SELECT *, row_number() OVER (PARTITION BY id, currency, date ORDER BY t DESC, r DESC, v DESC) AS last_no FROM q)
SELECT id, currency, date, v AS market_cap, rank() OVER (PARTITION BY currency, date ORDER BY v DESC) AS rank FROM o WHERE last_no = 1
"""

HOLIDAY_DAYS_SQL = f"""
WITH c AS (SELECT *, lag(close) OVER (PARTITION BY id, currency ORDER BY date) AS before FROM ({DAILY_CANDLES_SQL}))
SELECT currency, date IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL) AS is_thai_holiday, count(*) AS coin_days,
       count(*) FILTER (close > before) AS rising_days
FROM c WHERE before <> 0 GROUP BY ALL
"""


def _quotes(prices: DataFrame, value: str) -> DataFrame:
    """Rows with a coin, a quote time and a finite number in ``value``, which becomes ``v``."""
    number: Column = F.when(F.col(value).rlike(DECIMAL), F.col(value).try_cast("double"))
    rows = prices.select("id", "currency", F.to_date("price_updated_time").alias("date"), "price_updated_time", "request_time", number.alias("v"))
    return rows.where(F.col("id").isNotNull() & F.col("date").isNotNull() & (F.abs("v") < float("inf")))


def _last() -> Column:
    """The value quoted last; of several, that of the latest request, then the greatest."""
    return F.max(F.struct("price_updated_time", "request_time", "v"))["v"]


def daily_candles(prices: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of each coin, currency and UTC day."""
    first = F.max(F.struct(-F.unix_micros("price_updated_time"), "request_time", "v"))["v"]
    return _quotes(prices, "price").groupBy("id", "currency", "date").agg(
        first.alias("open"), F.max("v").alias("high"), F.min("v").alias("low"), _last().alias("close"),
        F.count_distinct("price_updated_time").alias("quotes"))


def daily_market_share(prices: DataFrame) -> DataFrame:
    """Rank and share of each coin's market value at the end of each UTC day, per currency."""
    ends = _quotes(prices, "market_cap").groupBy("id", "currency", "date").agg(_last().alias("market_cap"))
    market = Window.partitionBy("currency", "date")
    rank = F.rank().over(market.orderBy(F.desc("market_cap"))).cast("long")
    return ends.select("*", rank.alias("rank"), F.try_divide("market_cap", F.sum("market_cap").over(market)).alias("share"))


def holiday_effect(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """How far closing prices move from one candle to the next, on holidays and on other days."""
    before = F.lag("close").over(Window.partitionBy("id", "currency").orderBy("date"))
    moves = daily_candles(prices).select("currency", "date", "close", before.alias("before")).where("before <> 0")
    days = holidays.select(F.col("holiday").alias("date"), F.lit(True).alias("listed")).distinct()
    marked = moves.join(days, "date", "left").withColumn("is_thai_holiday", F.coalesce("listed", F.lit(False)))
    return marked.groupBy("currency", "is_thai_holiday").agg(
        F.count("*").alias("coin_days"), F.count_if(F.col("close") > F.col("before")).alias("rising_days"),
        F.avg(F.abs(F.col("close") / F.col("before") - 1)).alias("mean_abs_change"))


def duplicate_batches(prices: DataFrame) -> DataFrame:
    """Batches whose every row is in the table twice or more, with the number of whole copies."""
    rows = prices.groupBy(*PRICE_COLUMNS).agg(F.count("*").alias("n"))
    batches = rows.groupBy("request_time").agg(F.min("n").alias("copies"), (F.sum("n") - F.count("*")).alias("surplus_rows"))
    return batches.where("copies > 1")


# ---- Queries over a tables folder ----------------------------------------------------------

def _prices(spark, tables_dir):
    session.configure(spark)
    return read_table(spark, tables_dir, "latest_prices")


def run_daily_candles(spark, tables_dir):
    return daily_candles(_prices(spark, tables_dir))


def run_daily_market_share(spark, tables_dir):
    return daily_market_share(_prices(spark, tables_dir))


def run_holiday_effect(spark, tables_dir):
    return holiday_effect(_prices(spark, tables_dir), read_table(spark, tables_dir, "holidays"))


def run_duplicate_batches(spark, tables_dir):
    return duplicate_batches(_prices(spark, tables_dir))
