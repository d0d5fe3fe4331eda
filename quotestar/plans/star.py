"""The transformation job and the mart queries over a folder of landed tables.

:func:`build_star` is the refresh the hourly schedule runs: staging views, the coin
history, the three dimensions and the fact, each stored as a new table version that
replaces the previous one. The ``run_*`` functions answer one model each over a tables
folder (``<folder>/<table>.parquet``) and return a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotestar import session
from quotestar.operators import scd2
from quotestar.plans import marts, staging
from quotestar.schemas import PRICE_COLUMNS
from quotestar.sources import lake
from quotestar.sources.tables import read_table, table_path


@dataclass
class StarTables:
    """Folders of one star build, each a versioned table."""
    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/coins_snapshot"

    @property
    def dim_coins(self) -> str:
        return f"{self.root}/dim_coins"

    @property
    def dim_currency(self) -> str:
        return f"{self.root}/dim_currency"

    @property
    def dim_date(self) -> str:
        return f"{self.root}/dim_date"

    @property
    def fct_price(self) -> str:
        return f"{self.root}/fct_price"


def _stored(df: DataFrame, root: str) -> DataFrame:
    lake.write_version(df, root)
    return lake.read_latest(df.sparkSession, root)


def build_star(spark: SparkSession, prices_path: str, holidays_path: str, out_root: str,
               view_prefix: str = "") -> StarTables:
    """Rebuild staging views, history, dimensions and fact from the stored sources.

    Order follows the model dependencies: views, history, the dimensions, then the fact,
    which reads the stored dimensions back (so their size checks are cheap counts).
    """
    session.configure(spark)
    tables = StarTables(out_root)
    staging.publish_views(spark, prices_path, holidays_path, prefix=view_prefix)
    prices = spark.read.parquet(prices_path)
    holidays = spark.read.parquet(holidays_path)

    history = _stored(scd2.replay(prices), tables.history)
    coins = _stored(marts.dim_coins(history), tables.dim_coins)
    currency = _stored(marts.dim_currency(prices), tables.dim_currency)
    _stored(marts.dim_date(prices, holidays), tables.dim_date)
    stg = spark.table(f"{view_prefix}stg_price")
    _stored(marts.fct_price(stg, coins, currency, holidays), tables.fct_price)
    return tables


# ---- Queries over a tables folder ----------------------------------------------------------

def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "latest_prices")


def _holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holidays")


def run_source_scan(spark, tables_dir):
    return _prices(spark, tables_dir).select(*PRICE_COLUMNS)


def run_stg_price(spark, tables_dir):
    return staging.stg_price(_prices(spark, tables_dir))


def run_stg_currency(spark, tables_dir):
    return staging.stg_currency(_prices(spark, tables_dir))


def run_stg_date(spark, tables_dir):
    return staging.stg_date(_prices(spark, tables_dir))


def run_stg_holidays(spark, tables_dir):
    session.configure(spark)
    return staging.stg_holidays(_holidays(spark, tables_dir))


def run_latest_batch(spark, tables_dir):
    return staging.latest_batch(_prices(spark, tables_dir))


def run_stg_coins(spark, tables_dir):
    return staging.stg_coins(_prices(spark, tables_dir))


def run_max_request_time(spark, tables_dir):
    return staging.max_request_time(_prices(spark, tables_dir))


def run_extract_date(spark, tables_dir):
    return staging.extract_date(_prices(spark, tables_dir))


def run_extract_parts(spark, tables_dir):
    return staging.extract_parts(_prices(spark, tables_dir))


def run_day_of_week(spark, tables_dir):
    return staging.day_of_week(_prices(spark, tables_dir))


def run_day_name(spark, tables_dir):
    return staging.day_name(_prices(spark, tables_dir))


def run_distinct_currency(spark, tables_dir):
    return marts.distinct_currency(_prices(spark, tables_dir))


def run_distinct_datetimes(spark, tables_dir):
    return marts.distinct_datetimes(_prices(spark, tables_dir))


def run_surrogate_key(spark, tables_dir):
    return marts.surrogate_key(_prices(spark, tables_dir))


def run_dim_currency(spark, tables_dir):
    return marts.dim_currency(_prices(spark, tables_dir))


def run_dim_coins(spark, tables_dir):
    return marts.dim_coins(scd2.replay(_prices(spark, tables_dir)))


def run_dim_date(spark, tables_dir):
    return marts.dim_date(_prices(spark, tables_dir), _holidays(spark, tables_dir))


def run_dim_date_bangkok(spark, tables_dir):
    return marts.dim_date(_prices(spark, tables_dir), _holidays(spark, tables_dir), tz="Asia/Bangkok")


def run_join_holidays(spark, tables_dir):
    return marts.join_holidays(_prices(spark, tables_dir), _holidays(spark, tables_dir))


def run_holiday_flag(spark, tables_dir):
    return marts.holiday_flag(_prices(spark, tables_dir), _holidays(spark, tables_dir))


def run_holiday_name(spark, tables_dir):
    return marts.holiday_name(_prices(spark, tables_dir), _holidays(spark, tables_dir))


def _dims(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    coins = marts.dim_coins(scd2.replay(prices))
    currency = marts.dim_currency(prices)
    return prices, coins, currency


def run_fct_price(spark, tables_dir):
    prices, coins, currency = _dims(spark, tables_dir)
    return marts.fct_price(staging.stg_price(prices), coins, currency, _holidays(spark, tables_dir))


def run_join_coin_key(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    return marts.join_coin_key(staging.stg_price(prices), marts.dim_coins(scd2.replay(prices)))


def run_join_date_key(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    return marts.join_date_key(staging.stg_price(prices), marts.dim_date(prices, _holidays(spark, tables_dir)))


def run_join_currency_key(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    return marts.join_currency_key(staging.stg_price(prices), marts.dim_currency(prices))


def run_star_report(spark, tables_dir):
    prices, coins, currency = _dims(spark, tables_dir)
    holidays = _holidays(spark, tables_dir)
    fact = marts.fct_price(staging.stg_price(prices), coins, currency, holidays)
    return marts.star_report(fact, coins, currency, holidays)


def run_fact_fanout(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    return marts.fact_fanout(staging.stg_price(prices), marts.dim_coins(scd2.replay(prices)))


def run_orphan_facts(spark, tables_dir):
    return marts.orphan_facts(run_fct_price(spark, tables_dir))


def run_build_star(spark, tables_dir):
    """Run the refresh into a fresh folder under the work root; return the stored fact."""
    out = session.new_work_dir(spark, "build_star")
    tables = build_star(spark, table_path(tables_dir, "latest_prices"), table_path(tables_dir, "holidays"), out)
    return lake.read_latest(spark, tables.fct_price)


def hourly_cycle(spark: SparkSession, payloads: DataFrame, prices_path: str, holidays_path: str,
                 out_root: str) -> StarTables:
    """The full hourly cycle: ingest landed listings into the price table, then rebuild the star.

    Rejected payloads add no rows and are listed under ``<out_root>/ingest/rejects``.
    """
    from quotestar.plans.ingest import IngestFolders, ingest_payloads

    ingest_payloads(payloads, prices_path, IngestFolders(f"{out_root}/ingest"))
    return build_star(spark, prices_path, holidays_path, f"{out_root}/star")


def materialize(df: DataFrame, table_root: str) -> DataFrame:
    """Store ``df`` as the new full content of the table at ``table_root`` and read it back."""
    return _stored(df, table_root)


def run_materialize_table(spark, tables_dir):
    """Store dim_currency, store it again from the same input, and read the table back."""
    root = f"{session.new_work_dir(spark, 'materialize_table')}/dim_currency"
    prices = _prices(spark, tables_dir)
    materialize(marts.dim_currency(prices), root)
    return materialize(marts.dim_currency(prices), root)


def run_fct_price_as_of(spark, tables_dir):
    prices = _prices(spark, tables_dir)
    return marts.fct_price_as_of(prices, scd2.replay(prices), marts.dim_currency(prices))
