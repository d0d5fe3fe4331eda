"""The coin history and the price fact kept current by streams over the price table.

Each micro-batch stores its deduplicated batch states by day (``observations/batch_id=<id>``) and, for each
key and day, the few of them at which the key's attributes turn (``points/batch_id=<id>``). Then it updates
the history:

* when every row is newer than the applied time, the open versions are merged with the
  new batches (the hourly snapshot, for any number of batches at once);
* when rows are not newer (a batch that arrives after later ones, or a batch split across
  micro-batches), only the days they fall on are looked through again, for the keys they name. Their new
  turning points take the place of the old ones, and the keys' versions follow from their turning
  points. The result equals a backfill over everything seen so far.

Versions closed earlier stay as they are stored, but for those of the coins that late rows name.

Each state is committed as history version ``batch_id + 1``. A micro-batch whose version
is already committed is skipped, and one that failed half-way rewrites its own folders, so
reprocessing a micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestar import session
from quotestar.operators import scd2
from quotestar.operators.lookup import bounded_broadcast
from quotestar.plans import marts, staging
from quotestar.plans.history import HistoryStore
from quotestar.schemas import LATEST_PRICES, PRICE_COLUMNS
from quotestar.session import ensure_checkpoint_dir
from quotestar.sources import lake
from quotestar.sources.tables import stream_table, table_path
from quotestar.streaming.ingest import BatchFunction

@dataclass
class HistoryStreamFolders:
    root: str

    @property
    def store(self) -> HistoryStore:
        return HistoryStore(f"{self.root}/history")

    @property
    def observations(self) -> str:
        return f"{self.root}/observations"

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def prices(self) -> str:
        return f"{self.root}/prices"

    @property
    def star(self) -> str:
        return f"{self.root}/star"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _read_upto(spark: SparkSession, folder: str, batch_id: int, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder).where(F.col("batch_id") <= batch_id)


def _whole_day() -> WindowSpec:
    """All rows of a coin's day, ordered as the turning points are found, so that they are sorted once."""
    return Window.partitionBy("id", "day").orderBy("request_time").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _flat(states: DataFrame) -> DataFrame:
    """Batch states with their attributes as columns, and the day they are stored under."""
    return states.select("id", "request_time", *[F.col("state")[c].alias(c) for c in scd2.CHECK_COLUMNS], "day")


def _newest_points(points: DataFrame) -> DataFrame:
    """Turning points without those that a later look through the whole day replaced."""
    replaced = F.max(F.when(F.col("whole_day"), F.col("batch_id"))).over(_whole_day())
    return points.withColumn("_replaced", replaced).where(F.col("_replaced").isNull() | (F.col("batch_id") >= F.col("_replaced")))


def apply_history_batch(batch: DataFrame, batch_id: int, folders: HistoryStreamFolders) -> bool:
    """Apply one micro-batch of price rows to the stored history. False when already applied."""
    spark = batch.sparkSession
    store = folders.store
    state = store.state(spark)
    if state and state.number >= batch_id + 1:
        return False
    applied = state.applied if state else None
    opened = store.open_versions(spark, state)
    observed = f"{folders.observations}/batch_id={batch_id}"
    _flat(scd2.batch_states(batch)).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(observed)
    if not lake.data_files(spark, observed):
        store.commit(opened, applied, batch_id + 1, before=state)
        return True
    new = spark.read.parquet(observed)
    oldest, newest, days = new.agg(F.unix_micros(F.min("request_time")), F.unix_micros(F.max("request_time")), F.collect_set("day")).first()
    late = applied is not None and oldest <= applied
    found = f"{folders.points}/batch_id={batch_id}"
    if late:
        ensure_checkpoint_dir(spark)
        redone = new.select("id").distinct().checkpoint()
        coins = bounded_broadcast(redone)
        # Only the days of this micro-batch are read again, and only its coins' rows are moved.
        seen = _read_upto(spark, folders.observations, batch_id).where(F.col("day").isin(days)).join(coins, "id", "left_semi")
        touched = seen.withColumn("_newest", F.max("batch_id").over(_whole_day())).where(F.col("_newest") == batch_id)
        states = scd2.batch_states(touched, day=F.col("day"))
    else:
        redone = None
        states = scd2.stored_states(new)
    _flat(scd2.turning_points(states)).withColumn("whole_day", F.lit(late)).write.mode("overwrite").parquet(found)
    if late:
        known = _read_upto(spark, folders.points, batch_id).join(coins, "id", "left_semi")
        replayed = scd2.replay(_newest_points(known), states=scd2.stored_states)
        changed = opened.join(coins, "id", "left_anti").unionByName(replayed)
    else:
        newest_points = spark.read.parquet(found)
        changed = scd2.advance(opened, newest_points, dt.datetime(1, 1, 1) if applied is None else applied, states=scd2.stored_states)
    store.commit(changed, newest if applied is None else max(newest, applied), batch_id + 1, before=state, redone=redone)
    return True


def start_history(prices: DataFrame, folders: HistoryStreamFolders,
                  batch_function: BatchFunction | None = None) -> StreamingQuery:
    fn = batch_function or (lambda df, i: apply_history_batch(df, i, folders))
    return (prices.writeStream.foreachBatch(fn)
            .option("checkpointLocation", folders.checkpoint)
            .trigger(availableNow=True)
            .start())


def apply_star_batch(batch: DataFrame, batch_id: int, folders: HistoryStreamFolders, holidays_path: str) -> None:
    """Apply a micro-batch to the history, keep its price rows, and store the refreshed star.

    Surrogate keys are numbered as a full rebuild numbers them, and they shift whenever a
    member arrives, so the dimensions and the fact are rebuilt from the rows kept so far.
    """
    spark = batch.sparkSession
    fact_root = f"{folders.star}/fct_price"
    if batch_id + 1 in lake.committed_versions(spark, fact_root):
        return
    apply_history_batch(batch, batch_id, folders)
    batch.select(*PRICE_COLUMNS).write.mode("overwrite").parquet(f"{folders.prices}/batch_id={batch_id}")
    prices = _read_upto(spark, folders.prices, batch_id, LATEST_PRICES).drop("batch_id")
    holidays = spark.read.parquet(holidays_path)
    number = batch_id + 1
    history = folders.store.read(spark)
    lake.write_version(marts.dim_coins(history), f"{folders.star}/dim_coins", number, replace=True)
    lake.write_version(marts.dim_currency(prices), f"{folders.star}/dim_currency", number, replace=True)
    lake.write_version(marts.dim_date(prices, holidays), f"{folders.star}/dim_date", number, replace=True)
    coins = spark.read.parquet(lake.version_path(f"{folders.star}/dim_coins", number))
    currency = spark.read.parquet(lake.version_path(f"{folders.star}/dim_currency", number))
    fact = marts.fct_price(staging.stg_price(prices), coins, currency, holidays)
    lake.write_version(fact, fact_root, number, replace=True)


def start_star(prices: DataFrame, folders: HistoryStreamFolders, holidays_path: str) -> StreamingQuery:
    return (prices.writeStream
            .foreachBatch(lambda df, i: apply_star_batch(df, i, folders, holidays_path))
            .option("checkpointLocation", folders.checkpoint)
            .trigger(availableNow=True)
            .start())


# ---- Queries over a tables folder ----------------------------------------------------------

def run_stream_snapshot(spark, tables_dir):
    session.configure(spark)
    folders = HistoryStreamFolders(session.new_work_dir(spark, "stream_snapshot"))
    start_history(stream_table(spark, tables_dir, "latest_prices"), folders).awaitTermination()
    return folders.store.read(spark)


def run_stream_star(spark, tables_dir):
    session.configure(spark)
    folders = HistoryStreamFolders(session.new_work_dir(spark, "stream_star"))
    query = start_star(stream_table(spark, tables_dir, "latest_prices"), folders, table_path(tables_dir, "holidays"))
    query.awaitTermination()
    return lake.read_latest(spark, f"{folders.star}/fct_price")
