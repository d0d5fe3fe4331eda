"""Lake files: landed JSON and CSV files read as rows, and the archive/CSV writers."""

import datetime as dt
import os
from collections import Counter

import pytest
from quotestar.session import new_work_dir
from quotestar.sources import listings
from tests import golden
from tests.oracle import spark_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_landed_json_files_decode_like_table_rows(spark):
    root = _local(new_work_dir(spark, "test_landed"))
    os.makedirs(f"{root}/2024-01-01")
    for i, doc in enumerate(golden.PAYLOADS):
        with open(f"{root}/2024-01-01/listing-{i}.json", "w", encoding="utf-8") as fh:
            fh.write(doc)
    rows = listings.read_landed_files(spark, root)
    assert rows.count() == 3
    assert spark_rows(listings.price_rows(listings.decode(rows))) == Counter(golden.PRICE_ROWS)
