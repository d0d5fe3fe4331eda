"""Schemas of the landed tables and the columns of the price table."""

from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

PRICE_COLUMNS = [
    "request_time", "id", "name", "symbol", "currency",
    "price", "market_cap", "price_updated_time", "coin_updated_time",
]

LATEST_PRICES = StructType([
    StructField("request_time", TimestampType()),
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("symbol", StringType()),
    StructField("currency", StringType()),
    StructField("price", StringType()),
    StructField("market_cap", StringType()),
    StructField("price_updated_time", TimestampType()),
    StructField("coin_updated_time", TimestampType()),
])

HOLIDAYS = StructType([
    StructField("holiday", DateType()),
    StructField("description", StringType()),
])

LISTING_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("path", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("payload", StringType()),
])

CSV_EXPORTS = StructType([
    StructField("export_id", LongType()),
    StructField("path", StringType()),
    StructField("exported_at", TimestampType()),
    StructField("body", StringType()),
])

HOLIDAY_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("year", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("url", StringType()),
    StructField("html", StringType()),
])

TABLE_SCHEMAS = {
    "latest_prices": LATEST_PRICES,
    "holidays": HOLIDAYS,
    "listing_payloads": LISTING_PAYLOADS,
    "csv_exports": CSV_EXPORTS,
    "holiday_pages": HOLIDAY_PAGES,
}
