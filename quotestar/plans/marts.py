"""Star schema marts: the coin, currency and date dimensions, the price fact and its checks.

Join strategy of the fact: the price rows are the only large input. ``dim_coins`` and
``dim_currency`` are broadcast after a size check. ``dim_date`` grows with the facts, but it
is a function of the fact's own quote time: a price row matches its own timestamp once per
holiday row on that date (or once when there is none). The fact therefore joins the small
holiday table on the quote's date instead of shuffling every price row against the date
dimension; the result is the same as the plain join on ``datetime = price_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions import calendar
from quotestar.operators.lookup import bounded_broadcast, left_lookup
from quotestar.operators.scd2 import SCD2_REPLAY_SQL
from quotestar.operators.surrogate import number_rows
from quotestar.plans import staging

# ---- Reference SQL (DuckDB over the tables registered under their names) -------------------

_CALENDAR_SELECT = """
       CAST(timezone('{tz}', t) AS DATE) AS date,
       CAST(year(timezone('{tz}', t)) AS BIGINT) AS year,
       CAST(month(timezone('{tz}', t)) AS BIGINT) AS month,
       CAST(day(timezone('{tz}', t)) AS BIGINT) AS day,
       CAST(dayofweek(timezone('{tz}', t)) + 1 AS BIGINT) AS dayofweek,
       dayname(timezone('{tz}', t)) AS dayofweek_name,
       CAST(hour(timezone('{tz}', t)) AS BIGINT) AS hour"""

DISTINCT_CURRENCY_SQL = "SELECT DISTINCT currency FROM latest_prices"

DISTINCT_DATETIMES_SQL = f"""
SELECT t AS price_updated_time, {_CALENDAR_SELECT.format(tz='UTC')}
FROM (SELECT DISTINCT price_updated_time AS t FROM latest_prices)
"""

DIM_CURRENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY currency ASC NULLS FIRST) AS BIGINT) AS id, currency
FROM (SELECT DISTINCT currency FROM latest_prices)
"""

SURROGATE_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS FIRST) AS BIGINT) AS id, id AS coin_id
FROM (SELECT DISTINCT id FROM latest_prices)
"""

DIM_COINS_SQL = f"""
WITH history AS ({SCD2_REPLAY_SQL})
SELECT CAST(row_number() OVER (ORDER BY id, valid_from) AS BIGINT) AS id, id AS coin_id, name, symbol
FROM history
"""


def _dim_date_sql(tz: str) -> str:
    return f"""
WITH d AS (
    SELECT t AS datetime, {_CALENDAR_SELECT.format(tz=tz)}
    FROM (SELECT DISTINCT price_updated_time AS t FROM latest_prices)
)
SELECT d.*, h.holiday IS NOT NULL AS is_thai_holiday, coalesce(h.description, 'N/A') AS holiday_name
FROM d LEFT JOIN holidays h ON h.holiday = d.date
"""


DIM_DATE_SQL = _dim_date_sql("UTC")
DIM_DATE_BANGKOK_SQL = _dim_date_sql("Asia/Bangkok")

JOIN_HOLIDAYS_SQL = f"""
WITH d AS ({DISTINCT_DATETIMES_SQL})
SELECT d.price_updated_time AS datetime, d.date, h.holiday, h.description
FROM d LEFT JOIN holidays h ON h.holiday = d.date
"""

HOLIDAY_FLAG_SQL = f"""
SELECT datetime, date, holiday IS NOT NULL AS is_thai_holiday FROM ({JOIN_HOLIDAYS_SQL})
"""

HOLIDAY_NAME_SQL = f"""
SELECT datetime, date, coalesce(description, 'N/A') AS holiday_name FROM ({JOIN_HOLIDAYS_SQL})
"""

JOIN_COIN_KEY_SQL = f"""
WITH dim_coins AS ({DIM_COINS_SQL}), src AS ({staging.STG_PRICE_SQL})
SELECT src.coin_id, src.name, src.symbol, src.price_date, dim_coins.id AS coin_detail_id
FROM src LEFT JOIN dim_coins
  ON dim_coins.coin_id = src.coin_id AND dim_coins.name = src.name AND dim_coins.symbol = src.symbol
"""

JOIN_DATE_KEY_SQL = f"""
WITH dim_date AS ({DIM_DATE_SQL}), src AS ({staging.STG_PRICE_SQL})
SELECT src.price_date, dim_date.datetime AS latest_prices_datetime, dim_date.is_thai_holiday
FROM src LEFT JOIN dim_date ON dim_date.datetime = src.price_date
"""

JOIN_CURRENCY_KEY_SQL = f"""
WITH dim_currency AS ({DIM_CURRENCY_SQL})
SELECT p.currency, dim_currency.id AS currency_id
FROM latest_prices p LEFT JOIN dim_currency ON dim_currency.currency = p.currency
"""

FACT_FANOUT_SQL = f"""
WITH dim_coins AS ({DIM_COINS_SQL}),
     shared AS (
        SELECT coin_id, name, symbol, count(*) AS versions FROM dim_coins
        WHERE name IS NOT NULL AND symbol IS NOT NULL
        GROUP BY coin_id, name, symbol HAVING count(*) >= 2)
SELECT s.coin_id, s.name, s.symbol, s.versions,
       (SELECT count(*) FROM latest_prices p
         WHERE p.id = s.coin_id AND p.name = s.name AND p.symbol = s.symbol) AS price_rows
FROM shared s
"""


# ---- Dimensions ----------------------------------------------------------------------------

def dim_coins(history: DataFrame) -> DataFrame:
    """Every history version, current or closed, keyed 1..N by coin id then ``valid_from``.

    Currency and validity are dropped, so two versions can share (coin_id, name, symbol):
    after a rename that reverts, or a currency change alone. The fact then repeats the
    price rows of that key once per version; sums over such coins are inflated.
    """
    versions = history.select(F.col("id").alias("coin_id"), "name", "symbol", "valid_from")
    return number_rows(versions, ["coin_id", "valid_from"]).select("id", "coin_id", "name", "symbol")


def distinct_currency(prices: DataFrame) -> DataFrame:
    """Distinct currencies over all history; NULL is one value."""
    return prices.select("currency").distinct()


def dim_currency(prices: DataFrame) -> DataFrame:
    """Distinct currencies keyed 1..N by code point order, NULL first."""
    return number_rows(distinct_currency(prices), ["currency"]).select("id", "currency")


def surrogate_key(prices: DataFrame) -> DataFrame:
    """Distinct coin ids numbered 1..N ascending, NULL first."""
    ids = prices.select(F.col("id").alias("coin_id")).distinct()
    return number_rows(ids, ["coin_id"]).select("id", "coin_id")


def distinct_datetimes(prices: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct quote timestamps at full grain with their calendar attributes.

    The DISTINCT runs on the timestamp alone (partial aggregation before the shuffle); the
    calendar columns are derived afterwards.
    """
    ts = F.col("price_updated_time")
    return prices.select(ts).distinct().select(ts, *calendar.calendar_columns(ts, tz))


def join_holidays(prices: DataFrame, holidays: DataFrame, tz: str = "UTC") -> DataFrame:
    """Observed timestamps with their holiday rows by calendar date (NULL holiday when none)."""
    dates = distinct_datetimes(prices, tz).select(F.col("price_updated_time").alias("datetime"), "date")
    hol = bounded_broadcast(holidays.select("holiday", "description"))
    return dates.join(hol, dates["date"] == hol["holiday"], "left").select("datetime", "date", "holiday", "description")


def holiday_flag(prices: DataFrame, holidays: DataFrame, tz: str = "UTC") -> DataFrame:
    j = join_holidays(prices, holidays, tz)
    return j.select("datetime", "date", F.col("holiday").isNotNull().alias("is_thai_holiday"))


def holiday_name(prices: DataFrame, holidays: DataFrame, tz: str = "UTC") -> DataFrame:
    j = join_holidays(prices, holidays, tz)
    return j.select("datetime", "date", F.coalesce(F.col("description"), F.lit("N/A")).alias("holiday_name"))


def dim_date(prices: DataFrame, holidays: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each observed quote timestamp with calendar attributes and the Thai holiday flag and name.

    A date listed twice in ``holidays`` gives two rows per timestamp; the NULL timestamp
    gets one row, not a holiday. ``tz`` sets the wall clock of the calendar and of the
    holiday match (UTC by default).
    """
    dates = distinct_datetimes(prices, tz).withColumnRenamed("price_updated_time", "datetime")
    hol = bounded_broadcast(holidays.select(F.col("holiday").alias("_holiday"), F.col("description").alias("_description")))
    joined = dates.join(hol, dates["date"] == hol["_holiday"], "left")
    return joined.select(
        "datetime", *calendar.CALENDAR_COLUMNS,
        F.col("_holiday").isNotNull().alias("is_thai_holiday"),
        F.coalesce(F.col("_description"), F.lit("N/A")).alias("holiday_name"),
    )


# ---- Fact and lookups ----------------------------------------------------------------------

def _coin_lookup(stg: DataFrame, dim_coins_df: DataFrame) -> DataFrame:
    coins = dim_coins_df.select(
        F.col("id").alias("coin_detail_id"), F.col("coin_id").alias("_d_coin_id"),
        F.col("name").alias("_d_name"), F.col("symbol").alias("_d_symbol"))
    return left_lookup(stg, coins, [("coin_id", "_d_coin_id"), ("name", "_d_name"), ("symbol", "_d_symbol")])


def _currency_lookup(df: DataFrame, dim_currency_df: DataFrame) -> DataFrame:
    cur = dim_currency_df.select(F.col("id").alias("currency_id"), F.col("currency").alias("_d_currency"))
    return left_lookup(df, cur, [("currency", "_d_currency")])


def _holiday_fanout(df: DataFrame, holidays: DataFrame, ts: str, tz: str = "UTC") -> DataFrame:
    """One row per holiday row on the date of ``ts`` (duplicates kept), or the row itself."""
    hol = bounded_broadcast(holidays.select(F.col("holiday").alias("_h_date")))
    return df.join(hol, calendar.extract_date(df[ts], tz) == hol["_h_date"], "left")


def fct_price(stg: DataFrame, dim_coins_df: DataFrame, dim_currency_df: DataFrame,
              holidays: DataFrame) -> DataFrame:
    """Each price row with natural keys swapped for dimension keys; no filter, no dedup.

    Matches multiply: a price row whose (coin_id, name, symbol) two versions share, or
    whose date has two holiday rows, appears once per combination. NULL keys never match.
    The date dimension is the one :func:`dim_date` builds from the same price rows.
    """
    with_coin = _coin_lookup(stg, dim_coins_df)
    with_date = _holiday_fanout(with_coin, holidays, "price_date")
    with_currency = _currency_lookup(with_date, dim_currency_df)
    return with_currency.select(
        "coin_detail_id",
        F.col("price_date").alias("latest_prices_datetime"),
        "currency_id", "price", "market_cap",
    )


def join_coin_key(stg: DataFrame, dim_coins_df: DataFrame) -> DataFrame:
    return _coin_lookup(stg, dim_coins_df).select("coin_id", "name", "symbol", "price_date", "coin_detail_id")


def join_date_key(stg: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Price rows with the date dimension rows of their exact quote instant.

    The dimension grows with the prices, so it is joined as it is, without a size check that would compute it twice.
    """
    dim = dim_date_df.select(F.col("datetime").alias("latest_prices_datetime"), "is_thai_holiday")
    joined = stg.join(dim, F.col("price_date") == F.col("latest_prices_datetime"), "left")
    return joined.select("price_date", "latest_prices_datetime", "is_thai_holiday")


def join_currency_key(stg: DataFrame, dim_currency_df: DataFrame) -> DataFrame:
    return _currency_lookup(stg, dim_currency_df).select("currency", "currency_id")


def star_report(fact: DataFrame, dim_coins_df: DataFrame, dim_currency_df: DataFrame,
                holidays: DataFrame) -> DataFrame:
    """Per fact row: which coin, at what price, in which currency, and was it a holiday.

    Surrogate keys are unique in their dimensions, so the joins back add no rows. The
    holiday flag of a fact timestamp is whether its date is a holiday date (the date
    dimension holds exactly the fact's timestamps); NULL for a NULL timestamp.
    """
    coins = bounded_broadcast(dim_coins_df.select(
        F.col("id").alias("_c_id"), "coin_id", "name", "symbol"))
    cur = bounded_broadcast(dim_currency_df.select(F.col("id").alias("_cur_id"), "currency"))
    days = bounded_broadcast(holidays.where(F.col("holiday").isNotNull())
                             .select(F.col("holiday").alias("_h_date")).distinct())
    out = (fact
           .join(coins, fact["coin_detail_id"] == coins["_c_id"], "left")
           .join(cur, fact["currency_id"] == cur["_cur_id"], "left")
           .join(days, F.to_date(fact["latest_prices_datetime"]) == days["_h_date"], "left"))
    is_holiday = F.when(F.col("latest_prices_datetime").isNull(), F.lit(None).cast("boolean")) \
                  .otherwise(F.col("_h_date").isNotNull())
    return out.select("coin_id", "name", "symbol", "currency",
                      F.col("latest_prices_datetime").alias("datetime"),
                      "price", "market_cap", is_holiday.alias("is_holiday"))


def fact_fanout(stg: DataFrame, dim_coins_df: DataFrame) -> DataFrame:
    """Coin keys shared by two or more versions, with how many price rows they repeat.

    The shared keys are few (bounded by the versions), so the price rows are filtered
    against them with a broadcast join before the count, which is combined map-side.
    """
    shared = (dim_coins_df
              .where(F.col("name").isNotNull() & F.col("symbol").isNotNull())
              .groupBy("coin_id", "name", "symbol")
              .agg(F.count("*").alias("versions"))
              .where(F.col("versions") >= 2))
    keys = bounded_broadcast(shared.select(
        F.col("coin_id").alias("_k_id"), F.col("name").alias("_k_name"), F.col("symbol").alias("_k_symbol")))
    hits = (stg.join(keys, (stg["coin_id"] == keys["_k_id"]) & (stg["name"] == keys["_k_name"])
                     & (stg["symbol"] == keys["_k_symbol"]), "inner")
            .groupBy("coin_id", "name", "symbol").agg(F.count("*").alias("price_rows")))
    return (shared.join(hits, ["coin_id", "name", "symbol"], "left")
            .select("coin_id", "name", "symbol", "versions",
                    F.coalesce(F.col("price_rows"), F.lit(0)).cast("long").alias("price_rows")))


def orphan_facts(fact: DataFrame) -> DataFrame:
    """Fact rows missing their coin or date key, and which one."""
    coin = F.col("coin_detail_id").isNull()
    date = F.col("latest_prices_datetime").isNull()
    missing = F.when(coin & date, "both").when(coin, "coin").otherwise("date")
    return fact.where(coin | date).withColumn("missing", missing)


# ---- Point-in-time fact --------------------------------------------------------------------

FCT_PRICE_AS_OF_SQL = f"""
WITH history AS ({SCD2_REPLAY_SQL}),
     versions AS (SELECT CAST(row_number() OVER (ORDER BY id, valid_from) AS BIGINT) AS vid, id, valid_from, valid_to
                  FROM history),
     dim_currency AS ({DIM_CURRENCY_SQL})
SELECT v.vid AS coin_detail_id, p.request_time, p.price_updated_time AS latest_prices_datetime,
       c.id AS currency_id, p.price, p.market_cap
FROM latest_prices p
LEFT JOIN versions v ON v.id = p.id AND p.request_time >= v.valid_from
                    AND (v.valid_to IS NULL OR p.request_time < v.valid_to)
LEFT JOIN dim_currency c ON c.currency = p.currency
"""


def fct_price_as_of(prices: DataFrame, history: DataFrame, dim_currency_df: DataFrame) -> DataFrame:
    """Each price row keyed to the coin version valid at its request time.

    Versions are numbered exactly as :func:`dim_coins` numbers them, so ``coin_detail_id``
    points into that dimension. Unlike :func:`fct_price` there is one row per price row:
    validity decides the version, so shared (coin_id, name, symbol) keys and doubled
    holidays do not repeat rows. The versions are broadcast after a size check; a larger
    history falls back to a shuffled join on the coin id whose hot partitions adaptive
    execution splits.
    """
    numbered = number_rows(history.select(F.col("id").alias("coin_id"), "valid_from", "valid_to"),
                           ["coin_id", "valid_from"])
    v = bounded_broadcast(numbered.select(
        F.col("id").alias("coin_detail_id"), F.col("coin_id").alias("_v_id"),
        F.col("valid_from").alias("_v_from"), F.col("valid_to").alias("_v_to")))
    valid = ((prices["id"] == v["_v_id"]) & (prices["request_time"] >= v["_v_from"])
             & (v["_v_to"].isNull() | (prices["request_time"] < v["_v_to"])))
    keyed = _currency_lookup(prices.join(v, valid, "left"), dim_currency_df)
    return keyed.select("coin_detail_id", "request_time",
                        F.col("price_updated_time").alias("latest_prices_datetime"),
                        "currency_id", "price", "market_cap")
