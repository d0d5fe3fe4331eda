"""Plan shapes the library relies on at scale."""

import random
from quotestar.plans import staging, star
from quotestar.plans.ingest import with_request_date
from quotestar.schemas import LATEST_PRICES
from quotestar.session import new_work_dir
from quotestar.sources import listings
from quotestar.sources.tables import read_table
from tests import golden


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_batch_filter_reaches_the_scan(spark, sf001):
    plan = _plan(staging.latest_batch(read_table(spark, sf001, "latest_prices")))
    assert "EqualTo(request_time,ScalarSubquery" in plan


def test_latest_batch_prunes_date_partitions(spark):
    path = new_work_dir(spark, "test_pruning")
    with_request_date(spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES)).write.partitionBy("request_date").parquet(path)
    df = staging.latest_batch(spark.read.parquet(path))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(request_date" in plan
    assert df.count() == 3


def test_price_path_stays_in_the_jvm_without_shuffle(spark, sf001):
    plan = _plan(listings.price_rows(listings.decode(read_table(spark, sf001, "listing_payloads"))))
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_fact_joins_are_broadcast(spark, sf001):
    plan = _plan(star.run_fct_price(spark, sf001))
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 3


def test_partitioned_price_table_keeps_pruning_through_the_job(spark):
    root = new_work_dir(spark, "test_partitioned_tables")
    prices = with_request_date(spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES))
    prices.write.partitionBy("request_date").parquet(f"{root}/latest_prices.parquet")
    df = star.run_latest_batch(spark, root)
    assert "PartitionFilters: [isnotnull(request_date" in _plan(df)
    assert star.run_source_scan(spark, root).columns == [f.name for f in LATEST_PRICES.fields]


def test_newest_time_reads_only_the_newest_day(spark):
    root = new_work_dir(spark, "test_newest_day")
    prices = with_request_date(spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES))
    prices.write.partitionBy("request_date").parquet(f"{root}/latest_prices.parquet")
    assert star.run_max_request_time(spark, root).first().max_time == golden.T3
    assert sorted(r.id for r in star.run_latest_batch(spark, root).collect()) == [1, 2, 3]


def test_parsing_tasks_follow_the_input(spark):
    from quotestar.sources.tables import PIECES, spread

    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(1000, numPartitions=1)).rdd.getNumPartitions() == max(cores, PIECES)
    assert spread(spark.range(1000, numPartitions=3 * cores)).rdd.getNumPartitions() == 3 * cores * PIECES
    assert spread(spark.range(1000, numPartitions=3 * cores), pieces=1).rdd.getNumPartitions() == 3 * cores
