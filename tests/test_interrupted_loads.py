"""Loads that are cut off at any of their writes, and then repeated."""

import datetime as dt
from collections import Counter

import pytest

from quotestar.plans import ingest, loads
from quotestar.schemas import CSV_EXPORTS, LATEST_PRICES
from quotestar.session import new_work_dir
from quotestar.sources import lake
from tests import golden
from tests.oracle import spark_rows
from tests.test_market import _landed

HEADER = "request_time,id,name,symbol,currency,price,market_cap,price_updated_time,coin_updated_time\r\n"


class Cut(Exception):
    pass


def _cut_at(monkeypatch, name, calls):
    """Let a step of the lake fail at its ``calls``-th call, before it does anything."""
    step, left = getattr(lake, name), [calls]

    def failing(*args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise Cut
        return step(*args, **kwargs)

    monkeypatch.setattr(lake, name, failing)


def _exports(spark, numbers):
    """Export files made up for the test: one row each, on different days; the last can't load."""
    rows = [(i, f"f{i}.csv", dt.datetime(2025, 9, 1), HEADER + (f"2025-09-0{i}T03:00:00Z,{i},A,A,USD,1,1,2025-09-01T03:00:00Z,\r\n" if i < 4 else "N/A,,,,,,,,\r\n"))
            for i in numbers]
    return spark.createDataFrame(rows, CSV_EXPORTS)


@pytest.mark.parametrize("step,calls", [("append", 1), ("rename", 1), ("rename", 2), ("rename", 3)])
def test_each_path_loads_once_however_a_run_ends(spark, monkeypatch, step, calls):
    path = f"{new_work_dir(spark, 'test_interrupted_load')}/prices"
    loads.idempotent_load(_exports(spark, [1]), path)
    with monkeypatch.context() as patched:
        _cut_at(patched, step, calls)
        with pytest.raises(Cut):
            loads.idempotent_load(_exports(spark, [1, 2, 3, 4]), path)
    loads.idempotent_load(_exports(spark, [1, 2, 3, 4]), path)
    assert sorted(r.id for r in ingest.read_prices(spark, path).collect()) == [1, 2, 3]
    assert loads.idempotent_load(_exports(spark, [1, 2, 3, 4]), path).count() == 0


def test_a_cut_off_replacement_is_finished_by_the_next_run(spark, monkeypatch):
    """The first run ends while the table's day holds neither its old rows nor all new ones."""
    path = f"{new_work_dir(spark, 'test_interrupted_replacement')}/prices"
    kept = (golden.T1 + dt.timedelta(minutes=1), 8, "Kept", "KPT", "USD", "1", "1", None, None)
    table = ingest.with_request_date(spark.createDataFrame([kept, (golden.T1, 9, "Old", "OLD", "USD", "1", "1", None, None)], LATEST_PRICES))
    table.write.partitionBy("request_date").parquet(path)
    with monkeypatch.context() as patched:
        _cut_at(patched, "mark", 1)
        with pytest.raises(Cut):
            ingest.replace_batches(_landed(spark, [(0, 1)]), path, f"{path}_rejects")
    (table.where("id = 9").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_date").parquet(path))
    ingest.replace_batches(_landed(spark, [(0, 1)]), path, f"{path}_rejects")
    assert spark_rows(ingest.read_prices(spark, path)) == Counter(golden.PRICE_ROWS[:3]) + Counter([kept])
