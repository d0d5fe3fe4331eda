"""Ingestion of landed listing responses into the price table.

:func:`ingest_payloads` is the hourly job re-aimed at any number of landed payloads:
archive each response under its batch name, export each accepted one as CSV, append the
typed price rows partitioned by request date, and list the rejects. All steps are narrow
(no shuffle); the decoded payloads are cached so the four writes parse them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar import session
from quotestar.schemas import PRICE_COLUMNS
from quotestar.sources import lake, lake_files, listings
from quotestar.sources.tables import read_table, spread


@dataclass
class IngestFolders:
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def csv(self) -> str:
        return f"{self.root}/csv"

    @property
    def prices(self) -> str:
        return f"{self.root}/latest_prices"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def with_request_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("request_date", F.to_date("request_time"))


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price table as stored (partition column dropped)."""
    return spark.read.parquet(path).select(*PRICE_COLUMNS)


def ingest_payloads(payloads: DataFrame, prices_path: str, folders: IngestFolders,
                    archive: bool = True, export_csv: bool = True) -> None:
    """Archive, export, load and report one set of landed payloads.

    A rejected payload writes no price row and no CSV file (it is archived and listed in
    the rejects with its reason). The price append is one Spark job, so a failure leaves
    the table as it was.
    """
    decoded = listings.decode(spread(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if archive:
            lake_files.write_archive(decoded, folders.archive)
        reason = listings.reject_reason(decoded)
        accepted = decoded.where(reason.isNull())
        if export_csv:
            lake_files.write_csv_documents(listings.csv_documents(accepted), folders.csv)
        lake.append(with_request_date(listings.price_rows(decoded)), prices_path, ["request_date"])
        (decoded.select("payload_id", "path", "landed_at", reason.alias("reason"))
         .where(F.col("reason").isNotNull())
         .write.mode("append").parquet(folders.rejects))
    finally:
        decoded.unpersist()


def quarantine_load(payloads: DataFrame, prices_path: str, quarantine_path: str) -> None:
    """Lenient load: rows whose id or quote time cannot be typed go to a quarantine folder
    with their text; every other row of a payload with usable quotes is appended."""
    decoded = listings.decode(spread(payloads))
    text = listings.text_rows(decoded, listings.quotes_usable(decoded))
    text = text.withColumn("reason", listings.untypable(text)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = listings.typed_rows(text.where(F.col("reason").isNull()))
        lake.append(with_request_date(good), prices_path, ["request_date"])
        text.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    finally:
        text.unpersist()


def _replacements(prices_path: str) -> str:
    return f"{prices_path.rstrip('/')}_replacements"


def finish_replacements(spark: SparkSession, prices_path: str) -> None:
    """Put the stored days of replacements that are not marked as done into the table.

    While Spark overwrites a day, the day is missing or incomplete. A run that was cut off there has
    stored the whole new day before, so it is written again, however far the first attempt got.
    """
    for name in sorted(lake.list_names(spark, _replacements(prices_path))):
        stage = f"{_replacements(prices_path)}/{name}"
        if lake.exists(spark, f"{stage}/days/_SUCCESS") and not lake.exists(spark, f"{stage}/done"):
            if lake.data_files(spark, f"{stage}/days"):
                (spark.read.parquet(f"{stage}/days").hint("rebalance", "request_date").write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("request_date").parquet(prices_path))
            lake.mark(spark, f"{stage}/done")


def replace_batches(payloads: DataFrame, prices_path: str, rejects_path: str) -> None:
    """Load landed payloads so that each request's batch takes the place of its rows in the table.

    Of several payloads for one request time, the one landed last counts (ties: greatest id).
    Only days that hold such a batch are rewritten. Their new rows are stored apart first, and the next run
    starts by finishing what an earlier one left, so a run that was cut off can be repeated. A second
    run leaves the table as it is. One writer at a time is assumed.
    """
    spark = payloads.sparkSession
    finish_replacements(spark, prices_path)
    number = f"{len(lake.list_names(spark, _replacements(prices_path))):08d}"
    stage = f"{_replacements(prices_path)}/{number}"
    landed_path = session.new_work_dir(spark, "replace_batches")
    decoded = listings.decode(spread(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        listings.landed_rows(decoded).write.parquet(landed_path)
        listings.payload_rejects(decoded).write.mode("overwrite").parquet(rejects_path)
    finally:
        decoded.unpersist()
    landed = spark.read.parquet(landed_path)
    latest = landed.groupBy("request_time").agg(F.max(F.struct("landed_at", "payload_id")).alias("_latest"))
    chosen = latest.select("request_time", "_latest.payload_id")
    batches = with_request_date(landed.join(chosen, ["request_time", "payload_id"]).select(*PRICE_COLUMNS))
    table = spark.read.parquet(prices_path)
    days = chosen.select(F.to_date("request_time").alias("request_date")).distinct()
    others = table.join(days, "request_date", "left_semi").join(chosen, "request_time", "left_anti")
    lake.append(others.select(*batches.columns).unionByName(batches), f"{stage}/days", ["request_date"])
    finish_replacements(spark, prices_path)


# ---- Queries over a tables folder ----------------------------------------------------------

def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return listings.decode(spread(read_table(spark, tables_dir, "listing_payloads")))


def run_listing_scan(spark, tables_dir):
    return listings.listing_scan(_decoded(spark, tables_dir))


def run_batch_name(spark, tables_dir):
    return listings.batch_names(_decoded(spark, tables_dir))


def run_payload_rejects(spark, tables_dir):
    return listings.payload_rejects(_decoded(spark, tables_dir))


def run_listing_freshness(spark, tables_dir):
    return listings.freshness(_decoded(spark, tables_dir))


def run_flatten_coins(spark, tables_dir):
    return listings.flatten_coins(_decoded(spark, tables_dir))


def run_flatten_quotes(spark, tables_dir):
    return listings.flatten_quotes(_decoded(spark, tables_dir))


def run_flatten_quotes_outer(spark, tables_dir):
    return listings.flatten_quotes_outer(_decoded(spark, tables_dir))


def run_default_absent_fields(spark, tables_dir):
    return listings.default_absent_fields(_decoded(spark, tables_dir))


def run_listing_top_n(spark, tables_dir):
    return listings.listing_top_n(_decoded(spark, tables_dir), n=400, currency="USD")


def run_raw_archive(spark, tables_dir):
    """Archive every landed response and return the archive as read back."""
    root = session.new_work_dir(spark, "raw_archive")
    lake_files.write_archive(_decoded(spark, tables_dir), root)
    return lake_files.read_archive(spark, root)


def run_csv_export(spark, tables_dir):
    """Export each payload with usable quotes as one CSV file; return the files read back."""
    root = session.new_work_dir(spark, "csv_export")
    decoded = _decoded(spark, tables_dir)
    lake_files.write_csv_documents(listings.csv_documents(decoded), root)
    return lake_files.read_csv_documents(spark, root).select("payload_id", "csv")


def run_price_ingest(spark, tables_dir):
    """Run the ingestion into a fresh lake folder; return the price table as appended."""
    session.configure(spark)
    folders = IngestFolders(session.new_work_dir(spark, "price_ingest"))
    ingest_payloads(read_table(spark, tables_dir, "listing_payloads"), folders.prices, folders)
    return read_prices(spark, folders.prices)


def run_load_quarantine(spark, tables_dir):
    """Lenient load into a fresh lake folder; return the quarantined rows' keys and reasons."""
    session.configure(spark)
    folders = IngestFolders(session.new_work_dir(spark, "load_quarantine"))
    quarantine_load(read_table(spark, tables_dir, "listing_payloads"), folders.prices, folders.quarantine)
    return spark.read.parquet(folders.quarantine).select("payload_id", "position", "currency", "reason")
