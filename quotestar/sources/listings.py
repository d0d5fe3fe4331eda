"""Listing responses: decode the JSON envelope, unnest coins and quotes, find rejects.

A payload row holds one whole response (``{"status": {...}, "data": [{..., "quote":
{CUR: {...}}}]}``). Everything here is a per-row expression over that text: ``from_json``,
higher-order functions and generators. Nothing shuffles, so ingestion scales with the
number of payloads and one payload only has to fit in one task.

Objects are parsed as maps of strings, because a struct cannot tell an absent key from a
null value and the loader treats them differently (absent gives ``'N/A'``, null gives
NULL). ``from_json`` re-spells numbers it re-serialises (``820000000000.25`` becomes
``8.2000000000025E11``), so numbers in the text fields are turned into JSON strings in the text
first, which keeps their digits exactly as the provider wrote them.

Decoding dominates the cost, and a filter on a decoded column would be pushed below the decoding
and repeat it. Payloads are therefore accepted inside the generators that unnest them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.text import batch_name, csv_line, instant, null_if_empty, whole_number

PAYLOAD_SCHEMA = "struct<status:map<string,string>,data:array<map<string,string>>>"
QUOTE_SCHEMA = "map<string,map<string,string>>"
# A JSON number that is the value of a key whose spelling is kept.
SPELLED_NUMBER = r'("(?:id|name|symbol|price|market_cap)"\s*:\s*)(-?\d[\d.eE+-]*)'
NA = "N/A"

CSV_HEADER = "request_time,id,name,symbol,currency,price,market_cap,price_updated_time,coin_updated_time"

# Reference SQL (DuckDB, its own JSON functions) for the envelope-level queries.
LISTING_SCAN_SQL = """
SELECT payload_id,
       CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ) AS request_time,
       CAST(json_extract_string(payload, '$.status.error_code') AS INTEGER) AS error_code,
       CASE WHEN json_type(payload, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.data') AS INTEGER) END AS n_entries
FROM listing_payloads
"""

BATCH_NAME_SQL = """
SELECT payload_id,
       'crypto-prices-' || strftime(timezone('UTC', CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ)),
                                    '%Y-%m-%d-%H%M%S') AS batch
FROM listing_payloads
"""

FLATTEN_COINS_SQL = """
WITH d AS (
    SELECT payload_id,
           CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ) AS request_time,
           CASE WHEN json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data[*]') END AS elems
    FROM listing_payloads
), e AS (
    SELECT payload_id, request_time, unnest(elems) AS elem, unnest(generate_series(1, len(elems))) AS position
    FROM d WHERE elems IS NOT NULL
)
SELECT payload_id, request_time, CAST(position AS INTEGER) AS position,
       CAST(json_extract_string(elem, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(elem, '$.quote') = 'OBJECT'
            THEN CAST(len(json_keys(elem, '$.quote')) AS INTEGER) END AS n_quotes
FROM e
"""

PAYLOAD_REJECTS_SQL = """
WITH d AS (
    SELECT payload_id,
           TRY_CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ) AS request_time,
           json_type(payload, '$.data') AS data_type,
           CASE WHEN json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data[*]') END AS elems
    FROM listing_payloads
), e AS (
    SELECT payload_id, unnest(elems) AS elem FROM d WHERE elems IS NOT NULL AND len(elems) > 0
), q AS (
    SELECT payload_id, elem,
           json_type(elem, '$.quote') = 'OBJECT' AS quote_object,
           CASE WHEN json_type(elem, '$.quote') = 'OBJECT' THEN json_extract(elem, '$.quote.*') END AS entries
    FROM e
), per_payload AS (
    SELECT payload_id,
           bool_or(NOT coalesce(quote_object, false)
                   OR list_bool_or(list_transform(entries, lambda v: json_type(v) <> 'OBJECT'))) AS bad_quote,
           bool_or(json_extract(elem, '$.id') IS NULL) AS no_id,
           bool_or(list_bool_or(list_transform(entries, lambda v: json_extract(v, '$.last_updated') IS NULL))) AS no_quote_time
    FROM q GROUP BY payload_id
)
SELECT payload_id, reason FROM (
    SELECT d.payload_id,
           CASE WHEN d.request_time IS NULL THEN 'no_timestamp'
                WHEN d.data_type IS DISTINCT FROM 'ARRAY' THEN 'no_data'
                WHEN p.bad_quote THEN 'bad_quote'
                WHEN p.no_id THEN 'no_id'
                WHEN p.no_quote_time THEN 'no_quote_time' END AS reason
    FROM d LEFT JOIN per_payload p USING (payload_id)
) WHERE reason IS NOT NULL
"""

# The coins and quote entries of every payload, read by DuckDB's JSON functions after the
# same quoting of numbers (DuckDB also re-spells numbers it parses).
_QUOTE_ENTRIES_SQL = r"""
WITH d AS (
    SELECT payload_id,
           json_extract_string(payload, '$.status.timestamp') AS ts_text,
           TRY_CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ) AS request_time,
           CASE WHEN json_type(payload, '$.data') = 'ARRAY'
                THEN json_extract(regexp_replace(payload, '("(?:id|name|symbol|price|market_cap)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'),
                                  '$.data[*]') END AS elems
    FROM listing_payloads
), e AS (
    SELECT payload_id, ts_text, request_time, unnest(elems) AS elem, unnest(generate_series(1, len(elems))) AS position
    FROM d WHERE elems IS NOT NULL AND len(elems) > 0
), k AS (
    SELECT *, json_keys(elem, '$.quote') AS currencies FROM e WHERE json_type(elem, '$.quote') = 'OBJECT'
)
SELECT payload_id, ts_text, request_time, position, elem, currency, json_extract(elem, '/quote/' || currency) AS entry
FROM (SELECT *, unnest(currencies) AS currency FROM k WHERE len(currencies) > 0)
"""


def _na_field(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}) IS DISTINCT FROM 'OBJECT' THEN NULL "
            f"WHEN json_extract({obj}, '$.{key}') IS NULL THEN 'N/A' "
            f"ELSE nullif(json_extract_string({obj}, '$.{key}'), '') END")


FLATTEN_QUOTES_SQL = f"""
SELECT payload_id, CAST(position AS INTEGER) AS position, currency,
       json_extract_string(entry, '$.price') AS price, json_extract_string(entry, '$.market_cap') AS market_cap,
       json_extract_string(entry, '$.last_updated') AS quote_time
FROM ({_QUOTE_ENTRIES_SQL})
"""

DEFAULT_ABSENT_FIELDS_SQL = f"""
SELECT payload_id, CAST(position AS INTEGER) AS position, currency,
       {_na_field('elem', 'id')} AS id, {_na_field('elem', 'name')} AS name, {_na_field('elem', 'symbol')} AS symbol,
       {_na_field('entry', 'price')} AS price, {_na_field('entry', 'market_cap')} AS market_cap,
       {_na_field('entry', 'last_updated')} AS quote_time, json_extract_string(elem, '$.last_updated') AS coin_time
FROM ({_QUOTE_ENTRIES_SQL})
"""

LISTING_TOP_N_SQL = f"""
SELECT payload_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) AS id, json_extract_string(entry, '$.price') AS price
FROM ({_QUOTE_ENTRIES_SQL})
WHERE position <= 400 AND currency = 'USD'
"""

PRICE_INGEST_SQL = f"""
SELECT request_time, TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) AS id,
       {_na_field('elem', 'name')} AS name, {_na_field('elem', 'symbol')} AS symbol, currency,
       {_na_field('entry', 'price')} AS price, {_na_field('entry', 'market_cap')} AS market_cap,
       TRY_CAST(json_extract_string(entry, '$.last_updated') AS TIMESTAMPTZ) AS price_updated_time,
       TRY_CAST(json_extract_string(elem, '$.last_updated') AS TIMESTAMPTZ) AS coin_updated_time
FROM ({_QUOTE_ENTRIES_SQL})
WHERE payload_id NOT IN (SELECT payload_id FROM ({PAYLOAD_REJECTS_SQL}))
"""

FLATTEN_QUOTES_OUTER_SQL = rf"""
WITH d AS (
    SELECT payload_id,
           CASE WHEN json_type(payload, '$.data') = 'ARRAY'
                THEN json_extract(regexp_replace(payload, '("(?:id|name|symbol|price|market_cap)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'),
                                  '$.data[*]') END AS elems
    FROM listing_payloads
), e AS (
    SELECT payload_id, unnest(elems) AS elem, unnest(generate_series(1, len(elems))) AS position
    FROM d WHERE elems IS NOT NULL AND len(elems) > 0
)
SELECT payload_id, CAST(position AS INTEGER) AS position, 'N/A' AS currency, 'N/A' AS price, 'N/A' AS market_cap,
       CAST(NULL AS VARCHAR) AS quote_time
FROM e
WHERE json_type(elem, '$.quote') IS DISTINCT FROM 'OBJECT' OR len(json_keys(elem, '$.quote')) = 0
UNION ALL
SELECT payload_id, position, currency, price, market_cap, quote_time FROM ({FLATTEN_QUOTES_SQL})
"""

LOAD_QUARANTINE_SQL = f"""
WITH usable AS (
    SELECT payload_id FROM listing_payloads
    WHERE payload_id NOT IN (SELECT payload_id FROM ({PAYLOAD_REJECTS_SQL})
                             WHERE reason IN ('no_timestamp', 'no_data', 'bad_quote'))
), f AS (
    SELECT * FROM ({DEFAULT_ABSENT_FIELDS_SQL}) WHERE payload_id IN (SELECT payload_id FROM usable)
)
SELECT payload_id, position, currency,
       CASE WHEN id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL THEN 'id' ELSE 'quote_time' END AS reason
FROM f
WHERE (id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL)
   OR (quote_time IS NOT NULL AND TRY_CAST(quote_time AS TIMESTAMPTZ) IS NULL)
"""


def _csv_field_sql(expr: str) -> str:
    return (f"CASE WHEN ({expr}) IS NULL THEN '' "
            f"WHEN regexp_matches({expr}, '[,\"\\r\\n]') THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' "
            f"ELSE {expr} END")


CSV_EXPORT_SQL = rf"""
WITH d AS (
    SELECT payload_id,
           json_extract_string(payload, '$.status.timestamp') AS ts_text,
           CASE WHEN json_type(payload, '$.data') = 'ARRAY'
                THEN json_extract(regexp_replace(payload, '("(?:id|name|symbol|price|market_cap)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'),
                                  '$.data[*]') END AS elems
    FROM listing_payloads
    WHERE payload_id NOT IN (SELECT payload_id FROM ({PAYLOAD_REJECTS_SQL})
                             WHERE reason IN ('no_timestamp', 'no_data', 'bad_quote'))
), e AS (
    SELECT payload_id, ts_text, unnest(elems) AS elem, unnest(generate_series(1, len(elems))) AS position
    FROM d WHERE len(elems) > 0
), k AS (
    SELECT *, json_keys(elem, '$.quote') AS currencies FROM e
), q AS (
    SELECT payload_id, ts_text, position, elem, unnest(currencies) AS currency,
           unnest(generate_series(1, len(currencies))) AS key_no
    FROM k WHERE len(currencies) > 0
), l AS (
    SELECT payload_id, position, key_no,
           concat_ws(',', {_csv_field_sql('ts_text')}, {_csv_field_sql(_na_field('elem', 'id'))},
                     {_csv_field_sql(_na_field('elem', 'name'))}, {_csv_field_sql(_na_field('elem', 'symbol'))},
                     {_csv_field_sql('currency')}, {_csv_field_sql(_na_field('entry', 'price'))},
                     {_csv_field_sql(_na_field('entry', 'market_cap'))}, {_csv_field_sql(_na_field('entry', 'last_updated'))},
                     {_csv_field_sql("json_extract_string(elem, '$.last_updated')")}) AS line
    FROM (SELECT *, json_extract(elem, '/quote/' || currency) AS entry FROM q)
), agg AS (
    SELECT payload_id, string_agg(line || chr(13) || chr(10), '' ORDER BY position, key_no) AS lines
    FROM l GROUP BY payload_id
)
SELECT d.payload_id, '{CSV_HEADER}' || chr(13) || chr(10) || coalesce(agg.lines, '') AS csv
FROM d LEFT JOIN agg USING (payload_id)
"""

RAW_ARCHIVE_SQL = """
SELECT 'crypto-prices-' || strftime(timezone('UTC', TRY_CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ)),
                                    '%Y-%m-%d-%H%M%S') AS batch,
       payload
FROM listing_payloads
WHERE TRY_CAST(json_extract_string(payload, '$.status.timestamp') AS TIMESTAMPTZ) IS NOT NULL
"""


def decode(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the decoded envelope to each payload row.

    Adds ``request_time_text``, ``request_time`` (UTC instant, NULL when absent or
    without a zone), ``error_code``, ``n_entries`` (coins in the data array; NULL when it is
    absent or not an array of objects) and ``elements``: the coins as structs ``(e, q)`` where
    ``e`` is the coin object and ``q`` its quote map (NULL when absent, null or not an object).
    """
    text = F.regexp_replace(F.col(payload_col), SPELLED_NUMBER, '$1"$2"')
    doc = F.from_json(text, PAYLOAD_SCHEMA)
    staged = payloads.withColumn("_doc", doc)
    status = F.col("_doc.status")
    data = F.col("_doc.data")
    elements = F.transform(data, lambda e: F.struct(e.alias("e"), F.from_json(e["quote"], QUOTE_SCHEMA).alias("q")))
    return (staged
            .withColumn("request_time_text", status["timestamp"])
            .withColumn("request_time", instant(status["timestamp"]))
            .withColumn("error_code", status["error_code"].try_cast("int"))
            .withColumn("n_entries", F.when(data.isNotNull(), F.size(data)).cast("int"))
            .withColumn("elements", elements)
            .drop("_doc"))


def _quote_unusable(x: Column) -> Column:
    return x["q"].isNull() | F.exists(F.map_values(x["q"]), lambda v: v.isNull())


def _untypable_coin(x: Column) -> Column:
    times = F.concat(F.array(x["e"]["last_updated"]), F.transform(F.map_values(x["q"]), lambda v: v["last_updated"]))
    bad_id = (x["e"]["id"] != "") & whole_number(x["e"]["id"]).isNull()
    return F.coalesce(bad_id, F.lit(False)) | F.exists(times, lambda t: F.coalesce((t != "") & instant(t).isNull(), F.lit(False)))


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, key), F.lit(False))


def reject_reason(decoded: DataFrame) -> Column:
    """The first reason the ingestion cannot load a decoded payload, or NULL.

    Reasons, in order: ``no_timestamp`` (status.timestamp absent or unreadable),
    ``no_data`` (data absent or not an array), ``bad_quote`` (a quote absent, null, or
    holding a null entry), ``no_id`` (a coin without the id key), ``no_quote_time`` (a
    quote entry without last_updated), ``untypable`` (an id that is no whole number, or a time
    without a zone). An empty data array loads (no rows).
    """
    elements = F.col("elements")
    return (F.when(F.col("request_time").isNull(), F.lit("no_timestamp"))
            .when(F.col("n_entries").isNull(), F.lit("no_data"))
            .when(F.exists(elements, _quote_unusable), F.lit("bad_quote"))
            .when(F.exists(elements, lambda x: ~_has(x["e"], "id")), F.lit("no_id"))
            .when(F.exists(elements, lambda x: F.exists(
                F.map_values(x["q"]), lambda v: ~_has(v, "last_updated"))), F.lit("no_quote_time"))
            .when(F.exists(elements, _untypable_coin), F.lit("untypable")))


def quotes_usable(decoded: DataFrame) -> Column:
    """A timestamp, a data array and only usable quotes (ids or quote times may be absent)."""
    return (F.col("request_time").isNotNull() & F.col("n_entries").isNotNull()
            & ~F.exists(F.col("elements"), _quote_unusable))


# ---- Envelope ------------------------------------------------------------------------------

def listing_scan(decoded: DataFrame) -> DataFrame:
    """Envelope of each response: request time, status code and number of listed entries."""
    return decoded.select("payload_id", "request_time", "error_code", "n_entries")


def batch_names(decoded: DataFrame) -> DataFrame:
    return decoded.select("payload_id", batch_name(F.col("request_time")).alias("batch"))


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Key and reason of each payload that the ingestion cannot load."""
    return (decoded.select("payload_id", F.explode_outer(F.array(reject_reason(decoded))).alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---- Unnesting -----------------------------------------------------------------------------

def _coins(decoded: DataFrame, *keep: str, elements: Column | None = None) -> DataFrame:
    """One row per coin: ``pos`` (0-based) and ``x`` = struct(e, q).

    The outer generator plus a filter afterwards keeps the optimizer from adding a
    ``size(elements) > 0`` filter below the generator, which would parse every payload a
    second time.
    """
    source = F.col("elements") if elements is None else elements
    rows = decoded.select(*keep, F.posexplode_outer(source).alias("pos", "x"))
    return rows.where(F.col("pos").isNotNull())


def flatten_coins(decoded: DataFrame) -> DataFrame:
    """One row per listed coin with its 1-based position and number of quote entries."""
    coins = _coins(decoded, "payload_id", "request_time")
    n_quotes = F.when(F.col("x.q").isNotNull(), F.size("x.q"))
    return coins.select(
        "payload_id", "request_time",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("x.e")["id"].try_cast("long").alias("id"),
        n_quotes.cast("int").alias("n_quotes"),
    )


def _coin_quotes(decoded: DataFrame, *extra: str, accept: Column | None = None) -> DataFrame:
    """(payload, element, quote entry) rows of the payloads that ``accept`` holds for (default: all).

    An empty, absent or null quote gives none.
    """
    coins = _coins(decoded, "payload_id", *extra, elements=None if accept is None else F.when(accept, F.col("elements")))
    return coins.select(
        "payload_id", *extra, (F.col("pos") + 1).cast("int").alias("position"),
        F.col("x.e").alias("e"), F.explode("x.q").alias("currency", "entry"))


def flatten_quotes(decoded: DataFrame) -> DataFrame:
    """One row per quote entry; money fields as the payload spells them."""
    rows = _coin_quotes(decoded)
    return rows.select(
        "payload_id", "position", "currency",
        F.col("entry")["price"].alias("price"),
        F.col("entry")["market_cap"].alias("market_cap"),
        F.col("entry")["last_updated"].alias("quote_time"),
    )


def flatten_quotes_outer(decoded: DataFrame) -> DataFrame:
    """As :func:`flatten_quotes`, but a coin whose quote is empty, absent or null keeps one
    placeholder row (currency, price and market_cap ``'N/A'``, quote_time NULL)."""
    placeholder = F.array(F.struct(
        F.lit(NA).alias("currency"),
        F.create_map(F.lit("price"), F.lit(NA), F.lit("market_cap"), F.lit(NA)).alias("entry")))
    coins = _coins(decoded, "payload_id")
    entries = F.when(F.coalesce(F.size("x.q"), F.lit(0)) > 0,
                     F.transform(F.map_entries("x.q"),
                                 lambda kv: F.struct(kv["key"].alias("currency"), kv["value"].alias("entry"))))
    rows = coins.select("payload_id", (F.col("pos") + 1).cast("int").alias("position"),
                        F.explode(F.coalesce(entries, placeholder)).alias("qe"))
    entry = F.col("qe.entry")
    return rows.select(
        "payload_id", "position", F.col("qe.currency").alias("currency"),
        entry["price"].alias("price"), entry["market_cap"].alias("market_cap"),
        entry["last_updated"].alias("quote_time"),
    )


def _field(m: Column, key: str) -> Column:
    """'N/A' when the key is absent, NULL when its value is null or empty, else the text."""
    return F.when(F.map_contains_key(m, key) == F.lit(False), F.lit(NA)).otherwise(null_if_empty(m[key]))


def _text_values(e: Column, entry: Column) -> dict[str, Column]:
    return {
        "id": _field(e, "id"),
        "name": _field(e, "name"),
        "symbol": _field(e, "symbol"),
        "price": _field(entry, "price"),
        "market_cap": _field(entry, "market_cap"),
        "quote_time": _field(entry, "last_updated"),
        "coin_time": e["last_updated"],
    }


def _text_fields(e: Column, entry: Column) -> list[Column]:
    return [c.alias(name) for name, c in _text_values(e, entry).items()]


def default_absent_fields(decoded: DataFrame) -> DataFrame:
    """Text rows before loading: absent keys are 'N/A', null or empty values are NULL."""
    rows = _coin_quotes(decoded)
    return rows.select("payload_id", "position", "currency", *_text_fields(F.col("e"), F.col("entry")))


def listing_top_n(decoded: DataFrame, n: int = 400, currency: str = "USD") -> DataFrame:
    """The first ``n`` coins of each listing (payload order) that are quoted in ``currency``."""
    coins = _coins(decoded, "payload_id", elements=F.slice("elements", 1, n))
    return (coins.where(_has(F.col("x.q"), currency))
            .select("payload_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("x.e")["id"].try_cast("long").alias("id"),
                    F.col("x.q")[currency]["price"].alias("price")))


# ---- Typed rows and CSV --------------------------------------------------------------------

def text_rows(decoded: DataFrame, accept: Column | None = None, *keep: str) -> DataFrame:
    """Loader text rows with the request time, of the payloads that ``accept`` holds for."""
    rows = _coin_quotes(decoded, "request_time", "request_time_text", *keep, accept=accept)
    return rows.select("payload_id", "request_time", "request_time_text", *keep, "position", "currency",
                       *_text_fields(F.col("e"), F.col("entry")))


def typed_rows(text: DataFrame, *keep: str) -> DataFrame:
    """The nine typed price columns from loader text rows ('N/A' cannot be typed: NULL), after ``keep``."""
    return text.select(
        *keep,
        "request_time",
        whole_number(F.col("id")).alias("id"),
        "name", "symbol", "currency", "price", "market_cap",
        instant(F.col("quote_time")).alias("price_updated_time"),
        instant(F.col("coin_time")).alias("coin_updated_time"),
    )


def untypable(text: DataFrame) -> Column:
    """Which field of a text row cannot take its type: 'id', 'quote_time' or NULL."""
    bad_id = F.col("id").isNotNull() & whole_number(F.col("id")).isNull()
    bad_time = F.col("quote_time").isNotNull() & instant(F.col("quote_time")).isNull()
    return F.when(bad_id, F.lit("id")).when(bad_time, F.lit("quote_time"))


def price_rows(decoded: DataFrame) -> DataFrame:
    """Typed price rows of the payloads the ingestion accepts."""
    return typed_rows(text_rows(decoded, reject_reason(decoded).isNull()))


def landed_rows(decoded: DataFrame) -> DataFrame:
    """As :func:`price_rows`, each row with its ``payload_id`` and ``landed_at`` first."""
    return typed_rows(text_rows(decoded, reject_reason(decoded).isNull(), "landed_at"), "payload_id", "landed_at")


def freshness(decoded: DataFrame) -> DataFrame:
    """How far each payload's newest quote lags behind its request, and how many quotes are stale.

    A quote is stale if a payload with an earlier request time holds the same coin, currency and
    quote time. Entries without a readable time are no quotes. Every payload has one row.
    """
    coins = decoded.select("payload_id", "request_time", F.explode_outer("elements").alias("x"))
    entries = coins.select("payload_id", "request_time", F.col("x.e")["id"].alias("id"), F.explode_outer("x.q").alias("currency", "entry"))
    quotes = entries.select("payload_id", "request_time", "id", "currency", instant(F.col("entry")["last_updated"]).alias("quoted"))
    first = F.min("request_time").over(Window.partitionBy("id", "currency", "quoted"))
    stale = F.col("quoted").isNotNull() & F.col("id").isNotNull() & (first < F.col("request_time"))
    per_payload = quotes.withColumn("stale", stale).groupBy("payload_id").agg(
        F.max("request_time").alias("request_time"), F.max("quoted").alias("newest_quote_time"),
        F.count("quoted").alias("quotes"), F.count_if("stale").alias("stale_quotes"))
    lag = F.unix_micros("request_time") - F.unix_micros("newest_quote_time")
    return per_payload.select("payload_id", "request_time", "newest_quote_time", lag.alias("lag_us"), "quotes", "stale_quotes")


def csv_documents(decoded: DataFrame) -> DataFrame:
    """One CSV text per payload with usable quotes: header, then one line per text row.

    Lines follow element then quote order, end in CRLF (the last one too), and quote
    only fields holding a comma, quote, CR or LF.
    """
    rt = F.col("request_time_text")

    def line(e: Column, kv: Column) -> Column:
        v = _text_values(e, kv["value"])
        return csv_line([rt, v["id"], v["name"], v["symbol"], kv["key"], v["price"], v["market_cap"],
                         v["quote_time"], v["coin_time"]])

    def lines_of(x: Column) -> Column:
        return F.transform(F.map_entries(x["q"]), lambda kv: line(x["e"], kv))

    lines = F.flatten(F.transform(F.col("elements"), lines_of))
    body = F.concat(F.array_join(F.concat(F.array(F.lit(CSV_HEADER)), lines), "\r\n"), F.lit("\r\n"))
    written = F.explode_outer(F.when(quotes_usable(decoded), F.array(body)))
    return decoded.select("payload_id", "request_time", written.alias("csv")).where(F.col("csv").isNotNull())


def read_landed_files(spark, folder: str, glob: str = "*.json") -> DataFrame:
    """Landed response files as payload rows: one row per file, whole text as ``payload``.

    ``payload_id`` is a 64-bit hash of the file path, ``landed_at`` the file's modification
    time. The rows have the shape of the landed payloads table, so every job here applies.
    """
    files = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def stream_landed_files(spark, folder: str, glob: str = "*.json", max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed response files as a stream of payload rows (see :func:`read_landed_files`)."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )
