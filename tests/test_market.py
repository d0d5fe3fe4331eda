"""Market reports and current quotes: reference SQL over the landed tables, and small rows made up here."""

import datetime as dt
from collections import Counter

import pytest

from quotestar.operators import scd2
from quotestar.plans import history, ingest, market
from quotestar.schemas import LATEST_PRICES, LISTING_PAYLOADS
from quotestar.session import new_work_dir
from quotestar.sources import listings
from quotestar.sources.tables import read_table
from quotestar.streaming import quotes
from tests import golden
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(market.run_daily_candles(spark, tables), tables, market.DAILY_CANDLES_SQL)
    assert_same(market.run_duplicate_batches(spark, tables), tables, market.DUPLICATE_BATCHES_SQL)
    assert_same(market.run_daily_market_share(spark, tables).drop("share"), tables, market.MARKET_RANKS_SQL)
    assert_same(market.run_holiday_effect(spark, tables).drop("mean_abs_change"), tables, market.HOLIDAY_DAYS_SQL)


def test_shares_add_up_and_moves_are_averaged(spark):
    day = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 4)]
    rows = [(t, i, "n", "s", "USD", p, c, t, None) for t, i, p, c in
            [(day[0], 1, "10", "3"), (day[0], 2, "0", "1"), (day[1], 1, "11", "0"), (day[1], 2, "5", "0.0"), (day[2], 1, "5.5", "1e400"), (day[2], 2, "N/A", None)]]
    prices = spark.createDataFrame(rows, LATEST_PRICES)
    assert {(r["id"], r["date"].day): (r["rank"], r["share"]) for r in market.daily_market_share(prices).collect()} == {
        (1, 1): (1, 0.75), (2, 1): (2, 0.25), (1, 2): (1, None), (2, 2): (1, None)}
    holidays = spark.createDataFrame([(day[1].date(), "x"), (day[1].date(), None)], "holiday date, description string")
    got = {r["is_thai_holiday"]: (r["coin_days"], r["rising_days"], round(r["mean_abs_change"], 9)) for r in market.holiday_effect(prices, holidays).collect()}
    assert got == {True: (1, 1, 0.1), False: (1, 0, 0.5)}


def test_current_quotes_equal_a_plain_search(spark, sf001):
    best = {}
    low = lambda v: (v is not None, v if not isinstance(v, str) else v.encode())
    order = ("price_updated_time", "request_time", "name", "symbol", "price", "market_cap")
    for r in read_table(spark, sf001, "latest_prices").collect():
        rank = [low(r[c]) if r[c] is not None else (False,) for c in order]
        if r["id"] is not None and (r["id"], r["currency"]) not in best or r["id"] is not None and rank > best[r["id"], r["currency"]][0]:
            best[r["id"], r["currency"]] = (rank, r)
    want = {(k, *(r[c] for c in order)) for k, (_, r) in best.items()}
    assert {((r["id"], r["currency"]), *(r[c] for c in order)) for r in quotes.run_current_quotes(spark, sf001).collect()} == want


def _landed(spark, landings):
    rows = [(n, f"p{n}", dt.datetime(2024, 1, 2, hour), golden.PAYLOADS[k]) for n, (k, hour) in enumerate(landings)]
    return spark.createDataFrame(rows, LISTING_PAYLOADS)


def test_replaced_batches_stay_the_same_on_a_second_run(spark):
    path = f"{new_work_dir(spark, 'test_replace')}/prices"
    old = spark.createDataFrame([(golden.T1, 9, "Old", "OLD", "USD", "1", "1", None, None), (golden.Q0, 8, "Kept", "KPT", "USD", "1", "1", None, None)] * 2, LATEST_PRICES)
    ingest.with_request_date(old).write.partitionBy("request_date").parquet(path)
    want = Counter(golden.PRICE_ROWS[:3]) + Counter({(golden.Q0, 8, "Kept", "KPT", "USD", "1", "1", None, None): 2})
    for _ in range(2):
        ingest.replace_batches(_landed(spark, [(0, 1), (0, 2)]), path, f"{path}_rejects")
        assert spark_rows(ingest.read_prices(spark, path)) == want


def test_stale_quotes_repeat_an_earlier_listing(spark):
    rows = listings.freshness(listings.decode(_landed(spark, [(0, 1), (1, 2), (2, 3), (2, 4)]))).collect()
    assert {r["payload_id"]: (r["quotes"], r["stale_quotes"], r["lag_us"]) for r in rows} == {
        0: (3, 0, 65123000), 1: (2, 0, 5000000), 2: (2, 1, 65000000), 3: (2, 1, 65000000)}


def test_history_as_run_never_sees_late_batches(spark):
    landed = listings.landed_rows(listings.decode(_landed(spark, [(0, 1), (2, 2), (1, 3)])))
    got = spark_rows(scd2.replay_runs(landed, "landed_at").select("id", "name", "currency", "valid_from", "valid_to"))
    run = [dt.datetime(2024, 1, 2, h) for h in (1, 2)]
    assert got == Counter({(1, "Alpha", "USD", run[0], None): 1, (2, "Beta", "USD", run[0], None): 1,
                           (3, "Gamma", "USD", run[0], run[1]): 1, (3, "Gamma", "THB", run[1], None): 1})


def test_history_per_currency(spark, sf001):
    two = spark.createDataFrame([*golden.PRICE_ROWS, (golden.T1, 1, "Alpha", "ALP", "EUR", "1", "1", None, None)], LATEST_PRICES)
    got = spark_rows(scd2.replay(two, ["name", "symbol"], ["id", "currency"]).select("id", "currency", "name", "valid_to"))
    assert got == Counter({(1, "USD", "Alpha", None): 1, (1, "EUR", "Alpha", None): 1, (2, "USD", "Beta", golden.T2): 1, (2, "USD", "Beta Two", golden.T3): 1,
                           (2, "USD", "Beta", None): 1, (3, "USD", "Gamma", None): 1, (3, "THB", "Gamma", None): 1})
    assert history.run_quote_history(spark, sf001).columns == ["id", "currency", "name", "symbol", "valid_from", "valid_to", "updated_at", "scd_id"]
