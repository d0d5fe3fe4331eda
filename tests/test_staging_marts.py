"""Staging models and marts against reference SQL over the landed tables."""

from collections import Counter, defaultdict

import pytest

from quotestar.operators import scd2
from quotestar.plans import marts, staging, star
from tests.oracle import assert_same, spark_rows

CASES = [
    ("source_scan", star.run_source_scan, staging.SOURCE_SCAN_SQL),
    ("stg_price", star.run_stg_price, staging.STG_PRICE_SQL),
    ("stg_currency", star.run_stg_currency, staging.STG_CURRENCY_SQL),
    ("stg_date", star.run_stg_date, staging.STG_DATE_SQL),
    ("stg_holidays", star.run_stg_holidays, staging.STG_HOLIDAYS_SQL),
    ("latest_batch", star.run_latest_batch, staging.LATEST_BATCH_SQL),
    ("stg_coins", star.run_stg_coins, staging.STG_COINS_SQL),
    ("max_request_time", star.run_max_request_time, staging.MAX_REQUEST_TIME_SQL),
    ("extract_date", star.run_extract_date, staging.EXTRACT_DATE_SQL),
    ("extract_parts", star.run_extract_parts, staging.EXTRACT_PARTS_SQL),
    ("day_of_week", star.run_day_of_week, staging.DAY_OF_WEEK_SQL),
    ("day_name", star.run_day_name, staging.DAY_NAME_SQL),
    ("distinct_currency", star.run_distinct_currency, marts.DISTINCT_CURRENCY_SQL),
    ("distinct_datetimes", star.run_distinct_datetimes, marts.DISTINCT_DATETIMES_SQL),
    ("surrogate_key", star.run_surrogate_key, marts.SURROGATE_KEY_SQL),
    ("dim_currency", star.run_dim_currency, marts.DIM_CURRENCY_SQL),
    ("dim_coins", star.run_dim_coins, marts.DIM_COINS_SQL),
    ("dim_date", star.run_dim_date, marts.DIM_DATE_SQL),
    ("dim_date_bangkok", star.run_dim_date_bangkok, marts.DIM_DATE_BANGKOK_SQL),
    ("join_holidays", star.run_join_holidays, marts.JOIN_HOLIDAYS_SQL),
    ("holiday_flag", star.run_holiday_flag, marts.HOLIDAY_FLAG_SQL),
    ("holiday_name", star.run_holiday_name, marts.HOLIDAY_NAME_SQL),
    ("fct_price_as_of", star.run_fct_price_as_of, marts.FCT_PRICE_AS_OF_SQL),
    ("join_coin_key", star.run_join_coin_key, marts.JOIN_COIN_KEY_SQL),
    ("join_date_key", star.run_join_date_key, marts.JOIN_DATE_KEY_SQL),
    ("join_currency_key", star.run_join_currency_key, marts.JOIN_CURRENCY_KEY_SQL),
    ("fact_fanout", star.run_fact_fanout, marts.FACT_FANOUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_history_matches_reference_sql(spark, sf01):
    history = scd2.replay(star.run_source_scan(spark, sf01))
    assert_same(history, sf01, scd2.SCD2_REPLAY_SQL)


def test_history_changes_match_reference_sql(spark, sf01):
    from quotestar.plans import history
    assert_same(history.run_history_changes(spark, sf01), sf01, scd2.HISTORY_CHANGES_SQL)


def test_fact_equals_keys_looked_up_row_by_row(spark, sf001):
    """Every price row once for each coin version with its attributes and each holiday of its day."""
    coins, dates, currencies = defaultdict(list), Counter(), {}
    for r in star.run_dim_coins(spark, sf001).collect():
        coins[r["coin_id"], r["name"], r["symbol"]].append(r["id"])
    dates.update(r["datetime"] for r in star.run_dim_date(spark, sf001).collect())
    currencies.update((r["currency"], r["id"]) for r in star.run_dim_currency(spark, sf001).collect())
    want = Counter()
    for p in star.run_source_scan(spark, sf001).collect():
        key, at = (p["id"], p["name"], p["symbol"]), p["price_updated_time"]
        for coin in coins[key] if None not in key and coins[key] else [None]:
            found = at is not None and dates[at] > 0
            row = (coin, at if found else None, currencies.get(p["currency"]) if p["currency"] is not None else None, p["price"], p["market_cap"])
            want[row] += dates[at] if found else 1
    fact = star.run_fct_price(spark, sf001)
    assert spark_rows(fact) == want
    assert spark_rows(star.run_build_star(spark, sf001)) == want
    orphans = Counter({r: n for r, n in want.items() if r[0] is None or r[1] is None})
    assert spark_rows(star.run_orphan_facts(spark, sf001).drop("missing")) == orphans


def test_snapshot_matches_reference_sql(spark, sf01):
    from quotestar.plans import history
    assert_same(history.run_scd2_snapshot(spark, sf01), sf01, history.SCD2_SNAPSHOT_SQL)
