"""Type-2 history: golden versions, stepwise merges, idempotence, conflicts, faults."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotestar.operators import scd2
from quotestar.plans import history, marts, staging
from quotestar.plans.history import HistoryStore, backfill, fold, snapshot
from quotestar.schemas import HOLIDAYS, LATEST_PRICES
from quotestar.session import new_work_dir
from tests import golden
from tests.oracle import spark_rows


@pytest.fixture()
def prices(spark):
    return spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES)


def _versions(df):
    return spark_rows(df.select("id", "name", "symbol", "currency", "valid_from", "valid_to"))


def test_golden_replay(prices):
    assert _versions(scd2.replay(prices)) == Counter(golden.HISTORY)


def test_states_are_moved_once_to_compare_them_across_days(prices):
    """Each use of the changes moves the states by coin; all that is moved after it are the changes."""
    plan = scd2.replay(prices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 6


def test_a_merge_of_stored_states_moves_them_twice_at_most(spark, prices):
    """Once to find the turning points and once by coin; both uses of the changes share the latter."""
    stored = scd2.batch_states(prices).select("id", "day", "request_time", "state.*").localCheckpoint()
    assert scd2.turning_points(scd2.stored_states(stored))._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    merged = scd2.advance(scd2.empty_history(spark), stored, dt.datetime(1, 1, 1), states=scd2.stored_states)
    assert _versions(merged) == Counter(golden.HISTORY)
    merged.collect()
    assert "ReusedExchange" in merged._jdf.queryExecution().executedPlan().toString()


def test_merging_batch_by_batch_equals_replay(spark, prices):
    merged = scd2.empty_history(spark)
    applied = None
    for t in (golden.T1, golden.T2, golden.T3):
        merged = scd2.merge(merged, prices.where(F.col("request_time") == t), applied_through=applied or dt.datetime(1, 1, 1))
        applied = t
    assert spark_rows(merged) == spark_rows(scd2.replay(prices))
    again = scd2.merge(merged, prices, applied_through=applied)
    assert spark_rows(again) == spark_rows(merged)


def test_store_fold_and_snapshot(spark, prices):
    store = HistoryStore(new_work_dir(spark, "test_fold"))
    fold(store, prices)
    assert _versions(store.read(spark)) == Counter(golden.HISTORY)
    before = spark_rows(store.read(spark))
    snapshot(store, prices.where(F.col("request_time") == golden.T2))
    assert spark_rows(store.read(spark)) == before


def test_a_merge_stores_only_what_it_closes(spark, prices):
    store = HistoryStore(new_work_dir(spark, "test_closed_once"))
    backfill(store, prices.where(F.col("request_time") <= golden.T2))
    closed = scd2.replay(prices.where(F.col("request_time") <= golden.T2)).where("valid_to is not null").count()
    number = snapshot(store, prices)
    stored = spark.read.parquet(f"{store.versions}/v={number:08d}")
    assert closed > 0
    assert spark_rows(stored.where("not open").select("valid_to")) == Counter({(golden.T3,): sum(v[5] == golden.T3 for v in golden.HISTORY)})
    assert _versions(store.read(spark)) == Counter(golden.HISTORY)


def test_a_state_cut_off_while_it_was_written_is_never_read(spark, prices):
    store = HistoryStore(new_work_dir(spark, "test_cut_off"))
    backfill(store, prices.where(F.col("request_time") == golden.T1))
    whole = store.state(spark)
    scd2.replay(prices).withColumn("open", F.col("valid_to").isNull()).write.partitionBy("open").parquet(f"{store.versions}/v={whole.number + 1:08d}")
    assert store.state(spark) == whole
    snapshot(store, prices)
    assert _versions(store.read(spark)) == Counter(golden.HISTORY)


def test_closed_versions_are_written_together_after_many_states(spark, prices, monkeypatch):
    monkeypatch.setattr(history, "PARTS", 2)
    store = HistoryStore(new_work_dir(spark, "test_parts"))
    for t in (golden.T1, golden.T2, golden.T3):
        snapshot(store, prices.where(F.col("request_time") == t))
    assert len(store.state(spark).parts) == 1
    assert _versions(store.read(spark)) == Counter(golden.HISTORY)


def test_snapshot_seen_once_keeps_stale_versions(spark, prices):
    store = HistoryStore(new_work_dir(spark, "test_once"))
    snapshot(store, prices.where(F.col("request_time") == golden.T3))
    assert len(store.read(spark).collect()) == 3


def test_conflicting_batch_rows_fail(spark, prices):
    extra = spark.createDataFrame([(golden.T1, 1, "Alpha", "ALP", "EUR", "1", "1", None, None)], LATEST_PRICES)
    with pytest.raises(Exception, match="two different rows for id 1"):
        scd2.replay(prices.unionByName(extra)).collect()


def test_exact_duplicates_count_once(spark, prices):
    assert spark_rows(scd2.replay(prices.unionByName(prices))) == spark_rows(scd2.replay(prices))


def test_backfill_has_no_faults(spark, prices):
    store = HistoryStore(new_work_dir(spark, "test_backfill"))
    backfill(store, prices)
    assert scd2.overlaps(store.read(spark)).count() == 0


def test_faults_are_found(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a", "A", "USD", t[0], None, t[0], "x1"), (1, "b", "B", "USD", t[1], None, t[1], "x2"),
            (2, "a", "A", "USD", t[2], t[2], t[2], "x3")]
    faults = spark_rows(scd2.overlaps(spark.createDataFrame(rows, scd2.HISTORY_SCHEMA)))
    assert faults == Counter({(1, t[0], "two_open"): 1, (1, t[1], "two_open"): 1, (1, t[0], "overlap"): 1,
                              (2, t[2], "empty"): 1})


def test_golden_fact_and_variants(spark, prices):
    holidays = spark.createDataFrame(golden.HOLIDAYS, HOLIDAYS)
    coins = marts.dim_coins(scd2.replay(prices))
    currency = marts.dim_currency(prices)
    assert spark_rows(currency) == Counter({(1, "THB"): 1, (2, "USD"): 1})
    fact = marts.fct_price(staging.stg_price(prices), coins, currency, holidays)
    assert spark_rows(fact) == Counter(golden.FACT)
    twice = holidays.unionByName(spark.createDataFrame([(dt.date(2024, 1, 1), "Bridge Day")], HOLIDAYS))
    assert marts.dim_date(prices, twice).count() == 7
    assert marts.fct_price(staging.stg_price(prices), coins, currency, twice).count() == 17
    once = marts.dim_coins(scd2.merge(scd2.empty_history(spark), prices.where(F.col("request_time") == golden.T3),
                                      applied_through=dt.datetime(1, 1, 1)))
    only_latest = marts.fct_price(staging.stg_price(prices), once, currency, holidays)
    assert only_latest.count() == 8
    assert only_latest.where(F.col("coin_detail_id").isNull() & (F.col("price") == "0.5")).count() == 1


def test_point_in_time_fact_has_one_row_per_price_row(spark, prices):
    fact = marts.fct_price_as_of(prices, scd2.replay(prices), marts.dim_currency(prices))
    keys = spark_rows(fact.select("coin_detail_id", "request_time", "price"))
    assert sum(keys.values()) == len(golden.PRICE_ROWS)
    assert keys[(3, golden.T2, "0.5")] == 1 and keys[(4, golden.T3, "0.75")] == 1 and keys[(6, golden.T3, "35.25")] == 1


def test_changes_of_the_golden_history(prices):
    got = spark_rows(scd2.changes(scd2.replay(prices)))
    assert got == Counter({
        (2, golden.T2, "Beta", "Beta Two", "BET", "BT2", "USD", "USD"): 1,
        (2, golden.T3, "Beta Two", "Beta", "BT2", "BET", "USD", "USD"): 1,
        (3, golden.T3, "Gamma", "Gamma", "GAM", "GAM", "USD", "THB"): 1,
    })
