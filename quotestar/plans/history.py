"""The stored coin history and the jobs that build and update it.

A state of the history adds one folder, ``<root>/versions/v=<n>``: the open versions, of which there
is one a coin, and the versions closed since the state before. Closed versions stay where they were
first written, so an hourly merge costs what it changes, however long the history is.

``<root>/applied/v=<n>`` holds one row about the state: the newest request time applied so far (a
batch that changes nothing leaves no trace in the versions, yet must not be applied twice) and the
folders that its closed versions stand in. It is written last, so a state is visible only once it is
whole, and what an interrupted write left behind is never read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar import session
from quotestar.operators import scd2
from quotestar.plans import staging
from quotestar.sources import lake, listings
from quotestar.sources.tables import read_table, spread


def _scd2_snapshot_sql() -> str:
    later = (f"SELECT * FROM ({listings.PRICE_INGEST_SQL}) "
             "WHERE request_time > (SELECT max(request_time) FROM latest_prices)")
    grown = ("SELECT request_time, id, name, symbol, currency FROM latest_prices UNION ALL "
             f"SELECT request_time, id, name, symbol, currency FROM ({later})")
    replay = scd2.SCD2_REPLAY_SQL.strip()
    return f"WITH grown_prices AS ({grown}), " + replay[len("WITH "):].replace("latest_prices", "grown_prices")


# Reference SQL (DuckDB): the backfill over the price table plus the landed batches newer
# than its last request time (older ones change nothing).
SCD2_SNAPSHOT_SQL = _scd2_snapshot_sql()


#: States whose closed versions may stand in folders of their own before they are written together.
PARTS = 100

_STORED = "id long, name string, symbol string, currency string, valid_from timestamp, valid_to timestamp, updated_at timestamp, scd_id string, open boolean"


@dataclass
class State:
    """A committed state: its number, the time applied through in microseconds, and the folders it consists of."""
    number: int
    applied: int | None
    parts: list[int]
    redone: list[int]


@dataclass
class HistoryStore:
    root: str

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def applied(self) -> str:
        return f"{self.root}/applied"

    @property
    def redone(self) -> str:
        return f"{self.root}/redone"

    def state(self, spark: SparkSession) -> State | None:
        """The newest committed state."""
        numbers = lake.committed_versions(spark, self.applied)
        if not numbers:
            return None
        row = spark.read.parquet(lake.version_path(self.applied, numbers[-1])).select(F.unix_micros("applied_through"), "parts", "redone").first()
        return State(numbers[-1], *row)

    def _parts(self, spark: SparkSession, root: str, numbers: list[int], schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, v long").option("basePath", root).parquet(*[lake.version_path(root, n) for n in numbers])

    def open_versions(self, spark: SparkSession, state: State | None) -> DataFrame:
        """Versions without an end; no closed version is read."""
        if state is None:
            return scd2.empty_history(spark)
        return self._parts(spark, self.versions, [state.number], _STORED).where("open").select(*scd2.HISTORY_COLUMNS)

    def closed_versions(self, spark: SparkSession, state: State | None) -> DataFrame:
        """Versions with an end, but for those that a later state derived anew."""
        if state is None:
            return scd2.empty_history(spark)
        closed = self._parts(spark, self.versions, state.parts, _STORED).where("not open")
        if state.redone:
            since = self._parts(spark, self.redone, state.redone, "id long").groupBy("id").agg(F.max("v").alias("_since"))
            closed = closed.join(since, "id", "left").where(F.col("_since").isNull() | (F.col("v") >= F.col("_since")))
        return closed.select(*scd2.HISTORY_COLUMNS)

    def commit(self, versions: DataFrame, applied_through: int | None, number: int | None = None,
               before: State | None = None, redone: DataFrame | None = None) -> int:
        """Store a new state and return its number.

        ``versions`` holds all open versions and those closed since the state ``before``, or the whole
        history if there is none. ``redone`` lists coins (``id``) whose closed versions are all among
        ``versions``, in place of those stored earlier. After ``PARTS`` states the closed versions are
        written together once, so that a reader opens few folders.

        Without ``number`` the state gets a fresh one past every folder. A stream passes its
        batch number, and a replayed batch rewrites that state.
        """
        spark = versions.sparkSession
        replace = number is not None
        if number is None:
            number = lake.next_version(spark, self.versions, self.applied)
        parts, redone_parts = (before.parts, before.redone) if before else ([], [])
        if len(parts) >= PARTS:
            earlier = self.closed_versions(spark, before)
            versions = versions.unionByName(earlier if redone is None else earlier.join(redone, "id", "left_anti"))
            parts, redone_parts, redone = [], [], None
        if redone is not None:
            lake.write_version(redone.select("id"), self.redone, number, replace=replace)
            redone_parts = [*redone_parts, number]
        stored = versions.select(*scd2.HISTORY_COLUMNS, F.col("valid_to").isNull().alias("open"))
        lake.write_version(stored, self.versions, number, partition_by=["open"], replace=replace)
        about = spark.range(1).select(
            F.timestamp_micros(F.lit(applied_through).cast("long")).alias("applied_through"),
            *[F.array(*map(F.lit, numbers)).cast("array<long>").alias(name) for name, numbers in (("parts", [*parts, number]), ("redone", redone_parts))])
        lake.write_version(about, self.applied, number, replace=replace)
        return number

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole history as of the newest state."""
        state = self.state(spark)
        return self.open_versions(spark, state).unionByName(self.closed_versions(spark, state))


def newest_time(observations: DataFrame, floor: int | None = None) -> int | None:
    """The newest request time in ``observations`` in microseconds, never below ``floor``."""
    newest = observations.agg(F.unix_micros(F.max("request_time"))).first()[0]
    if floor is not None and (newest is None or newest < floor):
        return floor
    return newest


def backfill(store: HistoryStore, prices: DataFrame) -> int:
    """Replace the history with the replay of every batch in ``prices``."""
    history = scd2.replay(prices)
    return store.commit(history, newest_time(prices))


def snapshot(store: HistoryStore, batches: DataFrame) -> int:
    """Merge the batches newer than the stored applied time into the stored history."""
    spark = batches.sparkSession
    state = store.state(spark)
    applied = state.applied if state else None
    changed = scd2.advance(store.open_versions(spark, state), batches, dt.datetime(1, 1, 1) if applied is None else applied)
    return store.commit(changed, newest_time(batches, applied), before=state)


def month_starts(prices: DataFrame) -> list[int]:
    """First instants, in microseconds, of the calendar months that hold batches, ascending (a short list)."""
    months = prices.select(F.unix_micros(F.date_trunc("month", "request_time")).alias("m")).distinct().orderBy("m")
    return [r["m"] for r in months.collect() if r["m"] is not None]


def fold(store: HistoryStore, prices: DataFrame) -> int:
    """Build the history the way the schedule does, by merging batches in time order.

    Batches are merged in monthly groups, oldest first: merging a group of consecutive
    batches at once gives exactly what merging them one by one gives, and each group
    becomes one stored version, which also cuts the lineage between groups.
    """
    starts = month_starts(prices)
    number = None
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else None
        chunk = prices.where(F.col("request_time") >= F.timestamp_micros(F.lit(start)))
        if end is not None:
            chunk = chunk.where(F.col("request_time") < F.timestamp_micros(F.lit(end)))
        number = snapshot(store, chunk)
    return number


# ---- Queries over a tables folder ----------------------------------------------------------

def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "latest_prices")


def run_scd2_replay(spark, tables_dir):
    """Backfill the history into a fresh store and return the stored version."""
    store = HistoryStore(session.new_work_dir(spark, "scd2_replay"))
    backfill(store, _prices(spark, tables_dir))
    return store.read(spark)


def run_scd2_snapshot(spark, tables_dir):
    """Backfill from the price table, then merge the newly landed listing batches."""
    store = HistoryStore(session.new_work_dir(spark, "scd2_snapshot"))
    backfill(store, _prices(spark, tables_dir))
    landed = listings.price_rows(listings.decode(spread(read_table(spark, tables_dir, "listing_payloads"))))
    observed = f"{store.root}/observed"  # read twice below, parsed once here
    landed.select(scd2.KEY, scd2.TIME, *scd2.CHECK_COLUMNS).write.parquet(observed)
    snapshot(store, spark.read.parquet(observed))
    return store.read(spark)


def run_scd2_fold(spark, tables_dir):
    """Merge the price table's batches into an empty history in time order."""
    store = HistoryStore(session.new_work_dir(spark, "scd2_fold"))
    prices = _prices(spark, tables_dir)
    fold(store, prices)
    return store.read(spark)


def run_snapshot_latest_only(spark, tables_dir):
    """A first snapshot run: the newest batch merged into an empty history."""
    prices = _prices(spark, tables_dir)
    newest = staging.newest_request_time(prices)
    return scd2.merge(scd2.empty_history(spark), prices.where(F.col("request_time") == newest),
                      applied_through=dt.datetime(1, 1, 1))


def run_scd2_overlaps(spark, tables_dir):
    return scd2.overlaps(scd2.replay(_prices(spark, tables_dir)))


def run_history_changes(spark, tables_dir):
    return scd2.changes(scd2.replay(_prices(spark, tables_dir)))


def run_quote_history(spark, tables_dir):
    """History per coin and quote currency over the price table and the landed batches, stored as a table version."""
    prices = _prices(spark, tables_dir)
    landed = listings.price_rows(listings.decode(spread(read_table(spark, tables_dir, "listing_payloads"))))
    columns = ["request_time", "id", "currency", "name", "symbol"]
    root = session.new_work_dir(spark, "quote_history")
    lake.write_version(scd2.replay(prices.select(columns).unionByName(landed.select(columns)), ["name", "symbol"], ["id", "currency"]), root)
    return lake.read_latest(spark, root)


def run_scd2_as_run(spark, tables_dir):
    """Coin history as one snapshot run after each landing leaves it, stamped with the time of the run."""
    session.configure(spark)
    landed = listings.landed_rows(listings.decode(spread(read_table(spark, tables_dir, "listing_payloads"))))
    root = session.new_work_dir(spark, "scd2_as_run")
    observed = f"{root}/observed"  # read several times by the replay, parsed once here
    landed.select("landed_at", scd2.KEY, scd2.TIME, *scd2.CHECK_COLUMNS).write.parquet(observed)
    lake.write_version(scd2.replay_runs(spark.read.parquet(observed), "landed_at"), f"{root}/history")
    return lake.read_latest(spark, f"{root}/history")
