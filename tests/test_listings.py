"""Listing payload decoding: the golden payloads, edge cases, and a brute-force Python
parse of the landed payload tables."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from quotestar.schemas import LISTING_PAYLOADS
from quotestar.sources import listings
from quotestar.sources.tables import read_table
from tests import golden
from tests.oracle import spark_rows


def _payloads(spark, docs):
    rows = [(i + 1, f"p{i}", dt.datetime(2024, 1, 1), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, LISTING_PAYLOADS)


def test_golden_price_rows(spark):
    decoded = listings.decode(_payloads(spark, golden.PAYLOADS))
    assert spark_rows(listings.price_rows(decoded)) == Counter(golden.PRICE_ROWS)


# Made-up payloads covering the dirty shapes the loader must tell apart.
EDGE = [
    '{"status":{"error_code":1002,"error_message":"bad key"}}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[]}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"}}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"id":1,"quote":null}]}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"id":1}]}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"id":1,"quote":{"USD":null}}]}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"name":"x","quote":{"USD":{"last_updated":null}}}]}',
    '{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"id":1,"quote":{"USD":{"price":1}}}]}',
    '{\n  "status": {"timestamp": "2024-01-01T00:00:00Z"},\n  "data": [{"id": 7, "name": "\\u00c9t\\u00e9, \\"q\\"", "symbol": "", '
    '"quote": {"EUR": {"price": "12.5", "market_cap": 1.200000E-05, "last_updated": "2024-01-01T00:00:00Z"}}}]\n}',
]


def test_edge_rejects(spark):
    rejects = dict(spark_rows(listings.payload_rejects(listings.decode(_payloads(spark, EDGE)))))
    assert rejects == {(1, "no_timestamp"): 1, (3, "no_data"): 1, (4, "bad_quote"): 1, (5, "bad_quote"): 1,
                       (6, "bad_quote"): 1, (7, "no_id"): 1, (8, "no_quote_time"): 1}


def test_edge_rows_keep_spelling_and_text(spark):
    rows = listings.price_rows(listings.decode(_payloads(spark, EDGE))).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.id, row.name, row.symbol, row.price, row.market_cap) == (7, 'Été, "q"', None, "12.5", "1.200000E-05")


def test_absent_and_null_differ(spark):
    decoded = listings.decode(_payloads(spark, EDGE))
    fields = {(r.payload_id, r.currency): r for r in listings.default_absent_fields(decoded).collect()}
    assert fields[(7, "USD")].id == "N/A" and fields[(7, "USD")].quote_time is None
    assert fields[(8, "USD")].quote_time == "N/A" and fields[(8, "USD")].market_cap == "N/A"


def test_outer_flatten_keeps_every_coin(spark):
    decoded = listings.decode(_payloads(spark, golden.PAYLOADS))
    rows = spark_rows(listings.flatten_quotes_outer(decoded))
    assert (2, 3, "N/A", "N/A", "N/A", None) in rows
    assert sum(rows.values()) == 9


# ---- brute force over the landed tables ----------------------------------------------------

def _time(text):
    if text is None:
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def _text(m, key):
    if key not in m:
        return "N/A"
    value = m[key]
    return None if value in (None, "") else value


def _brute_force(payload):
    """(reason, rows) for one payload, read with numbers kept as spelled."""
    try:
        doc = json.loads(payload, parse_float=str, parse_int=str)
    except ValueError:
        return "no_timestamp", []
    status = doc.get("status") if isinstance(doc, dict) else None
    ts = _time(status.get("timestamp")) if isinstance(status, dict) else None
    if ts is None:
        return "no_timestamp", []
    data = doc.get("data")
    if not isinstance(data, list) or not all(isinstance(e, dict) or e is None for e in data):
        return "no_data", []
    elements = [e or {} for e in data]
    quotes = [e.get("quote") for e in elements]
    if any(not isinstance(q, dict) or any(not isinstance(v, dict) for v in q.values()) for q in quotes):
        return "bad_quote", []
    if any("id" not in e for e in elements):
        return "no_id", []
    if any("last_updated" not in v for q in quotes for v in q.values()):
        return "no_quote_time", []
    rows = []
    for e, q in zip(elements, quotes):
        for currency, v in q.items():
            rows.append((ts, int(e["id"]) if e["id"] is not None else None, _text(e, "name"), _text(e, "symbol"),
                         currency, _text(v, "price"), _text(v, "market_cap"), _time(v["last_updated"]),
                         _time(e.get("last_updated"))))
    return None, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    payloads = read_table(spark, tables, "listing_payloads")
    want_rows, want_rejects = Counter(), Counter()
    for r in payloads.select("payload_id", "payload").collect():
        reason, rows = _brute_force(r.payload)
        want_rows.update(rows)
        if reason:
            want_rejects[(r.payload_id, reason)] += 1
    decoded = listings.decode(payloads)
    assert spark_rows(listings.payload_rejects(decoded)) == want_rejects
    assert spark_rows(listings.price_rows(decoded)) == want_rows


@pytest.mark.parametrize("name,sql", [("listing_scan", listings.LISTING_SCAN_SQL), ("batch_name", listings.BATCH_NAME_SQL),
                                      ("flatten_coins", listings.FLATTEN_COINS_SQL),
                                      ("payload_rejects", listings.PAYLOAD_REJECTS_SQL),
                                      ("flatten_quotes", listings.FLATTEN_QUOTES_SQL),
                                      ("default_absent_fields", listings.DEFAULT_ABSENT_FIELDS_SQL),
                                      ("listing_top_n", listings.LISTING_TOP_N_SQL),
                                      ("raw_archive", listings.RAW_ARCHIVE_SQL),
                                      ("price_ingest", listings.PRICE_INGEST_SQL),
                                      ("flatten_quotes_outer", listings.FLATTEN_QUOTES_OUTER_SQL),
                                      ("load_quarantine", listings.LOAD_QUARANTINE_SQL),
                                      ("csv_export", listings.CSV_EXPORT_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_matches_reference_sql(spark, data_root, folder, name, sql):
    from quotestar.plans import ingest
    from tests.oracle import assert_same
    tables = os.path.join(data_root, folder)
    assert_same(getattr(ingest, f"run_{name}")(spark, tables), tables, sql)


def test_quarantine_splits_untypable_rows(spark):
    from quotestar.plans import ingest
    from quotestar.session import new_work_dir
    root = new_work_dir(spark, "test_quarantine")
    ingest.quarantine_load(_payloads(spark, EDGE), f"{root}/prices", f"{root}/quarantine")
    bad = {(r.payload_id, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert bad == {(7, "id"), (8, "quote_time")}
    loaded = ingest.read_prices(spark, f"{root}/prices").collect()
    assert sorted(r.id for r in loaded) == [7]


# Made-up payloads with numbers spelled in odd ways, and with values that no type takes.
SPELLED = ('{"status":{"timestamp":"2024-01-01T00:00:00Z"},"data":[{"id":%s,"name":1.50,"symbol":1E5,'
           '"quote":{"USD":{"price":1,"last_updated":"%s"}}}]}')


def test_numbers_in_text_fields_keep_their_spelling(spark):
    row = listings.default_absent_fields(listings.decode(_payloads(spark, [SPELLED % ("7", "2024-01-01T00:00:00Z")]))).first()
    assert (row.id, row.name, row.symbol) == ("7", "1.50", "1E5")


def test_untypable_values_are_reported(spark):
    docs = [SPELLED % x for x in [("7", "2024-01-01T00:00:00Z"), ('"abc"', "2024-01-01T00:00:00Z"), ("7", "T12:30"), ("1.50", "")]]
    decoded = listings.decode(_payloads(spark, docs))
    assert spark_rows(listings.payload_rejects(decoded)) == Counter({(i, "untypable"): 1 for i in (2, 3, 4)})
    assert listings.price_rows(decoded).count() == 1
    text = listings.text_rows(decoded)
    assert [r[0] for r in text.orderBy("payload_id").select(listings.untypable(text)).collect()] == [None, "id", "quote_time", "id"]


@pytest.mark.parametrize("rows", [listings.price_rows, listings.payload_rejects, listings.csv_documents])
def test_every_payload_is_parsed_once(spark, sf001, rows):
    plan = rows(listings.decode(read_table(spark, sf001, "listing_payloads")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(payload") == 1
