"""Streams equal their batch counterparts, also when batches arrive out of order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotestar.operators import scd2
from quotestar.schemas import LATEST_PRICES
from quotestar.session import new_work_dir
from quotestar.sources.tables import read_table, stream_folder
from quotestar.streaming import history as stream_history
from tests import golden
from tests.oracle import spark_rows


def test_history_stream_with_late_batches(spark):
    prices = spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES)
    root = new_work_dir(spark, "test_stream")
    # Land the newest batch first and the oldest last, one file each.
    for i, t in enumerate([golden.T3, golden.T1, golden.T2]):
        prices.where(prices.request_time == t).coalesce(1).write.parquet(f"{root}/landed/part{i}")
    source = spark.readStream.schema(LATEST_PRICES).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{root}/landed")
    folders = stream_history.HistoryStreamFolders(f"{root}/stream")
    stream_history.start_history(source, folders).awaitTermination()
    assert spark_rows(folders.store.read(spark)) == spark_rows(scd2.replay(prices))
    # Running the stream again on the same checkpoint adds nothing.
    stream_history.start_history(source, folders).awaitTermination()
    assert spark_rows(folders.store.read(spark)) == spark_rows(scd2.replay(prices))


def test_history_of_rows_split_at_random(spark, sf001):
    """Parts of batches arrive in any order, some of them twice; every state equals a backfill of what came so far."""
    prices = read_table(spark, sf001, "latest_prices").where("request_time < '2024-03-01'")
    folders = stream_history.HistoryStreamFolders(new_work_dir(spark, "test_split_stream"))
    part = F.pmod(F.xxhash64("request_time", "id"), F.lit(5))
    parts = [prices.where(part == k) for k in (3, 0, 4)] + [prices.where(part.isin(0, 1)), prices.where(part == 2)]
    seen = None
    for i, rows in enumerate(parts):
        seen = rows if seen is None else seen.unionByName(rows)
        assert stream_history.apply_history_batch(rows, i, folders)
        if i in (1, 4):
            assert spark_rows(folders.store.read(spark)) == spark_rows(scd2.replay(seen))
    assert not stream_history.apply_history_batch(parts[-1], 4, folders)


def test_a_late_row_reads_its_own_day_only(spark):
    """Made-up prices: one coin over many days, then a row that arrives late."""
    day = [(dt.datetime(2024, 1, d, h), 1, "A" if d % 7 else "B", "A", "USD", "1", "1", None, None) for d in range(1, 29) for h in range(8)]
    late = [(dt.datetime(2024, 1, 10, 3, 30), 1, "C", "A", "USD", "1", "1", None, None)]
    folders = stream_history.HistoryStreamFolders(new_work_dir(spark, "test_late_row"))
    for i, rows in enumerate((day, late)):
        stream_history.apply_history_batch(spark.createDataFrame(rows, LATEST_PRICES), i, folders)
    points = spark.read.parquet(folders.points)
    assert points.where("batch_id = 1").select("day").distinct().count() == 1 and points.count() < 28 + 5
    assert spark_rows(folders.store.read(spark)) == spark_rows(scd2.replay(spark.createDataFrame(day + late, LATEST_PRICES)))


def test_late_rows_beside_repeated_rows_and_rows_without_id(spark):
    """Made-up prices: rows come again in later micro-batches, change within a day, or name no coin."""
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    row = lambda t, i, name: (t, i, name, None, "USD", "1", "1", None, None)
    parts = [[row(at(3, 5), 1, "A"), row(at(3, 5), 1, "A"), row(at(3, 9), 1, "A"), row(at(5, 1), 2, None), row(at(4, 1), None, "X")],
             [row(at(3, 7), 1, "B"), row(at(3, 9), 1, "A"), row(at(1, 2), 3, "C"), row(at(2, 1), None, "Y")],
             [row(at(6, 1), 1, "A"), row(at(6, 2), 2, "D"), row(at(6, 3), 2, None)],
             [row(at(6, 2), 1, "E"), row(at(4, 8), 2, "D"), row(at(5, 1), 2, None)]]
    folders = stream_history.HistoryStreamFolders(new_work_dir(spark, "test_late_odd_rows"))
    seen = []
    for i, rows in enumerate(parts):
        seen += rows
        stream_history.apply_history_batch(spark.createDataFrame(rows, LATEST_PRICES), i, folders)
        assert spark_rows(folders.store.read(spark)) == spark_rows(scd2.replay(spark.createDataFrame(seen, LATEST_PRICES)))
    with pytest.raises(Exception, match="two different rows for id 1 "):
        stream_history.apply_history_batch(spark.createDataFrame([row(at(3, 7), 1, "F")], LATEST_PRICES), 4, folders)


def test_stream_folder_reads_landed_files(spark):
    root = new_work_dir(spark, "test_stream_folder")
    spark.createDataFrame(golden.PRICE_ROWS, LATEST_PRICES).write.parquet(f"{root}/landed")
    q = stream_folder(spark, f"{root}/landed", "latest_prices").writeStream.format("memory") \
        .queryName("landed_prices").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("landed_prices").count() == len(golden.PRICE_ROWS)
