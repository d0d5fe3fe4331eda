"""Type-2 history of coin attributes ("check" strategy on name, symbol and currency).

Rules, applied batch by batch in increasing ``request_time``:

* a batch is every row with one ``request_time``; rows with a NULL key are ignored; rows
  equal in key and checked columns count once, two different rows for one key fail the job;
* a key without an open version gets one, ``valid_from`` = batch time, ``valid_to`` NULL;
* a key whose open version differs in any checked column (NULL equals NULL, case, spaces
  and Unicode matter) has it closed at the batch time and a new one opened;
* keys missing from a batch stay open; returning to earlier values opens a new version.

:func:`replay` computes the history those rules give for any set of batches in one pass
(a change is a batch state that differs from the key's previous batch state), so a
backfill needs no loop. :func:`merge` applies new batches to an existing history the same
way, seeded with its open versions; merging one batch is the hourly snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, StructField, LongType, StringType, TimestampType

from quotestar.operators.sequence import by_day, neighbor
from quotestar.session import ensure_checkpoint_dir

KEY = "id"
TIME = "request_time"
DAY = "day"
CHECK_COLUMNS = ["name", "symbol", "currency"]

HISTORY_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("symbol", StringType()),
    StructField("currency", StringType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
    StructField("updated_at", TimestampType()),
    StructField("scd_id", StringType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Reference SQL (DuckDB) of the backfilled history over ``latest_prices``; conflicting
# batch rows are not checked here.
SCD2_REPLAY_SQL = """
WITH states AS (
    SELECT DISTINCT id, request_time, name, symbol, currency
    FROM latest_prices WHERE id IS NOT NULL
), marked AS (
    SELECT *, lag(struct_pack(name := name, symbol := symbol, currency := currency))
              OVER (PARTITION BY id ORDER BY request_time) AS prev
    FROM states
), changes AS (
    SELECT * FROM marked
    WHERE prev IS NULL
       OR prev IS DISTINCT FROM struct_pack(name := name, symbol := symbol, currency := currency)
)
SELECT id, name, symbol, currency,
       request_time AS valid_from,
       lead(request_time) OVER (PARTITION BY id ORDER BY request_time) AS valid_to,
       request_time AS updated_at,
       md5(CAST(id AS VARCHAR) || '|' || strftime(timezone('UTC', request_time), '%Y-%m-%dT%H:%M:%S.%f')) AS scd_id
FROM changes
"""

# The first snapshot run: the newest batch into an empty history.
SNAPSHOT_LATEST_ONLY_SQL = """
SELECT DISTINCT id, name, symbol, currency,
       request_time AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to, request_time AS updated_at,
       md5(CAST(id AS VARCHAR) || '|' || strftime(timezone('UTC', request_time), '%Y-%m-%dT%H:%M:%S.%f')) AS scd_id
FROM latest_prices
WHERE id IS NOT NULL AND request_time = (SELECT max(request_time) FROM latest_prices)
"""


def scd_id(key: Sequence[str], valid_from: Column) -> Column:
    """Version id: MD5 of the key and the version's start."""
    return F.md5(F.concat_ws("|", *[F.col(k).cast("string") for k in key],
                             F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


def batch_states(observations: DataFrame, checks: Sequence[str] = CHECK_COLUMNS, key: Sequence[str] = (KEY,),
                 day: Column | None = None) -> DataFrame:
    """One row per (key, batch) with the batch's ``day`` and its checked values as ``state``; conflicts fail.

    Rows are grouped on (key, batch), so a hot key spreads over its batches and the
    min/max are combined map-side before the shuffle. ``day`` names a column that holds the day
    already: rows that are laid out by key and day are then grouped where they are.
    """
    state = F.struct(*[F.col(c) for c in checks])
    grouped = (observations
               .where(reduce(Column.__and__, [F.col(k).isNotNull() for k in key]))
               .groupBy(*key, (by_day(F.col(TIME)) if day is None else day).alias(DAY), TIME)
               .agg(F.min(state).alias("_lo"), F.max(state).alias("_hi")))
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"two different rows for {', '.join(key)} "), F.concat_ws(", ", *[F.col(k).cast("string") for k in key]),
                               F.lit(" in the batch at "), F.col(TIME).cast("string"))),
    ).otherwise(F.col("_lo"))
    return grouped.select(*key, DAY, TIME, checked.alias("state"))


def stored_states(stored: DataFrame, checks: Sequence[str] = CHECK_COLUMNS, key: Sequence[str] = (KEY,)) -> DataFrame:
    """As :func:`batch_states`, of rows that hold one row per (key, batch) already, with its ``day``."""
    return stored.select(*key, DAY, TIME, F.struct(*[F.col(c) for c in checks]).alias("state"))


def _versions(changes: DataFrame, checks: Sequence[str], key: Sequence[str] = (KEY,)) -> DataFrame:
    """Turn change rows (key, request_time, state, valid_to) into history rows."""
    vf = F.col(TIME)
    return changes.select(
        *key,
        *[F.col("state")[c].alias(c) for c in checks],
        vf.alias("valid_from"),
        F.col("valid_to"),
        vf.alias("updated_at"),
        scd_id(key, vf).alias("scd_id"),
    )


def _changes(points: DataFrame, seeded: Column | None = None, key: Sequence[str] = (KEY,)) -> DataFrame:
    """Keep the states that differ from the key's previous state, then close each at the next.

    Within a day, every turning point but the first is a change. The first ones are compared with the state
    that the key's day before ended in, so only one row a key and day is moved.
    """
    days = Window.partitionBy(*key).orderBy(DAY)
    before = F.coalesce(F.lag("_end").over(days), F.lag("state").over(days))
    differs = ~F.col("state").eqNullSafe(F.col("_before"))
    kept = points.where("_first").withColumn("_before", before).where(differs if seeded is None else differs | seeded)
    columns = [*key, TIME, "state"]
    return neighbor(kept.select(columns).unionByName(points.where("not _first").select(columns)), list(key), TIME, TIME, "valid_to", "next")


def turning_points(states: DataFrame, seeded: Column | None = None, key: Sequence[str] = (KEY,)) -> DataFrame:
    """The states that matter: each key's first of a day, and those that differ from the one before in that day.

    A dropped state equals the kept one before it, so the history stays the same.
    """
    day = Window.partitionBy(*key, DAY).orderBy(TIME)
    turn = F.lag(TIME).over(day).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(day))
    return states.withColumn("_turn", turn if seeded is None else turn | seeded).where("_turn").drop("_turn")


def _frozen(states: DataFrame, seeded: Column | None = None, key: Sequence[str] = (KEY,)) -> DataFrame:
    """Checkpoint the turning points.

    They are few next to the observations, and the branches that stitch the days read them from the
    shared checkpoint folder instead of the source. A day's first one is marked as ``_first`` and also holds
    the state that the day ends in, as ``_end``, if that is another one.
    """
    ensure_checkpoint_dir(states.sparkSession)
    day = Window.partitionBy(*key, DAY).orderBy(TIME)
    last = F.last("state").over(day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = states.withColumn("_first", F.lag(TIME).over(day).isNull()).withColumn("_last", last)
    ending = marked.withColumn("_end", F.when(F.col("_first") & ~F.col("state").eqNullSafe(F.col("_last")), F.col("_last"))).drop("_last")
    return turning_points(ending, seeded, key).checkpoint(eager=True)


def replay(observations: DataFrame, checks: Sequence[str] = CHECK_COLUMNS, key: Sequence[str] = (KEY,),
           states: Callable[..., DataFrame] = batch_states) -> DataFrame:
    """History that a snapshot after every batch of ``observations`` would build.

    ``key`` names the columns that identify a member, such as id and currency for listings that
    quote one coin in several currencies. Rows with a NULL among them are left out. ``states`` is
    :func:`stored_states` for rows that need not be compared and grouped again.
    """
    return _versions(_changes(_frozen(states(observations, checks, key), key=key), key=key), checks, key)


def replay_runs(landed: DataFrame, run: str) -> DataFrame:
    """History as scheduled runs leave it that each look at the newest batch loaded by then.

    ``run`` is the time of the run that loaded a row. A run takes the rows with the greatest batch
    time so far and stamps its changes with its own time, so batches that land late are never seen.
    The newest batch is found from one row per run, by day.
    """
    runs = landed.groupBy(run).agg(F.max(TIME).alias("_top")).withColumn("_day", by_day(F.col(run)))
    days = runs.groupBy("_day").agg(F.max("_top").alias("_top"))
    before = days.select("_day", F.max("_top").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    so_far = F.max("_top").over(Window.partitionBy("_day").orderBy(run))
    newest = runs.select(run, "_day", so_far.alias("_so_far")).join(before, "_day").select(run, F.greatest("_so_far", "_before").alias("_newest"))
    seen = landed.join(newest, run).where(F.col(TIME) == F.col("_newest"))
    # A batch may land in parts: its rows must agree, and each key counts from its first part on.
    batches = batch_states(seen)
    first = seen.groupBy(KEY, TIME).agg(F.min(run).alias("_run"))
    stamped = batches.join(first, [KEY, TIME]).select(KEY, F.col("_run").alias(TIME), "state.*")
    return replay(stamped)


def advance(opened: DataFrame, observations: DataFrame,
            applied_through: dt.datetime | int | Column,
            checks: list[str] = CHECK_COLUMNS,
            states: Callable[..., DataFrame] = batch_states) -> DataFrame:
    """Versions that the batches newer than ``applied_through`` leave of the open versions: closed, new and still open ones.

    Each open version seeds its key's timeline, so the new batches are compared with it exactly
    as a run after each batch would. ``applied_through`` is best given in microseconds since 1970: a
    datetime without a zone is read in the local zone, where an hour can come twice. ``states`` is as
    in :func:`replay`.
    """
    newest = F.timestamp_micros(F.lit(applied_through)) if isinstance(applied_through, int) else F.lit(applied_through)
    new = states(observations.where(F.col(TIME) > newest), checks).withColumn("_seed", F.lit(False))
    seeds = opened.select(
        F.col("id").alias(KEY), by_day(F.col("valid_from")).alias(DAY), F.col("valid_from").alias(TIME),
        F.struct(*[F.col(c) for c in checks]).alias("state"), F.lit(True).alias("_seed"))
    # Keys are never NULL. Said here, it lets both uses of the changes share the states that are moved to find them.
    timeline = _frozen(seeds.unionByName(new).where(F.col(KEY).isNotNull()), seeded=F.col("_seed"))
    return _versions(_changes(timeline, seeded=F.col("_seed")), checks).select(*HISTORY_COLUMNS)


def merge(history: DataFrame, observations: DataFrame,
          applied_through: dt.datetime | int | None = None,
          checks: list[str] = CHECK_COLUMNS) -> DataFrame:
    """Apply the batches of ``observations`` newer than ``applied_through`` to ``history``; closed versions pass through.

    Without ``applied_through``, the newest version start stands in for it.
    """
    if applied_through is None:
        applied_through = F.coalesce(history.agg(F.max("valid_from")).scalar(), F.lit(dt.datetime(1, 1, 1)).cast("timestamp"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    return closed.unionByName(advance(history.where(F.col("valid_to").isNull()), observations, applied_through, checks))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def overlaps(history: DataFrame) -> DataFrame:
    """Faults of a history: 'two_open', 'overlap' and 'empty', one row per version and fault.

    'overlap': another version of the key starts at or after this one's start and before
    its end (open means unbounded). The nearest later start comes from the skew-safe
    ``lead``; versions sharing a start are counted with a grouped aggregate.
    """
    v = history.select("id", "valid_from", "valid_to").where(F.col("id").isNotNull())
    open_counts = v.groupBy("id").agg(F.count_if(F.col("valid_to").isNull()).alias("_open"))
    ties = v.groupBy("id", "valid_from").agg(F.count("*").alias("_same_start"))
    starts = v.select("id", "valid_from").distinct()
    nxt = neighbor(starts, ["id"], "valid_from", "valid_from", "_next_start", "next")
    flagged = (v.join(open_counts, "id").join(ties, ["id", "valid_from"]).join(nxt, ["id", "valid_from"]))
    not_empty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    later = F.col("_next_start").isNotNull() & (F.col("valid_to").isNull() | (F.col("_next_start") < F.col("valid_to")))
    faults = F.array(
        F.when(F.col("valid_to").isNull() & (F.col("_open") > 1), F.lit("two_open")),
        F.when(((F.col("_same_start") > 1) & not_empty) | later, F.lit("overlap")),
        F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")), F.lit("empty")),
    )
    return (flagged
            .select("id", "valid_from", F.explode(faults).alias("problem"))
            .where(F.col("problem").isNotNull()))


# Reference SQL (DuckDB) of the faults of the backfilled history; quadratic per key, for tests.
SCD2_OVERLAPS_SQL = f"""
WITH h AS ({SCD2_REPLAY_SQL})
SELECT v.id, v.valid_from, 'two_open' AS problem FROM h v
WHERE v.valid_to IS NULL AND (SELECT count(*) FROM h u WHERE u.id = v.id AND u.valid_to IS NULL) > 1
UNION ALL
SELECT v.id, v.valid_from, 'overlap' FROM h v
WHERE EXISTS (SELECT 1 FROM h u WHERE u.id = v.id AND u.scd_id <> v.scd_id AND u.valid_from >= v.valid_from
                AND (v.valid_to IS NULL OR u.valid_from < v.valid_to))
UNION ALL
SELECT v.id, v.valid_from, 'empty' FROM h v WHERE v.valid_to IS NOT NULL AND v.valid_to <= v.valid_from
"""


# Reference SQL (DuckDB): the attribute changes recorded by the backfilled history.
HISTORY_CHANGES_SQL = f"""
WITH h AS ({SCD2_REPLAY_SQL}),
     p AS (SELECT *, lag(name) OVER w AS old_name, lag(symbol) OVER w AS old_symbol,
                     lag(currency) OVER w AS old_currency, lag(valid_from) OVER w AS prev_from
           FROM h WINDOW w AS (PARTITION BY id ORDER BY valid_from))
SELECT id, valid_from AS changed_at, old_name, name AS new_name, old_symbol, symbol AS new_symbol,
       old_currency, currency AS new_currency
FROM p WHERE prev_from IS NOT NULL
"""


def changes(history: DataFrame) -> DataFrame:
    """One row per attribute change: the key, when it changed, and old and new values.

    Each version after a key's first is compared with the version before it (skew-safe
    ``lag`` by day), so a key with many versions is not gathered into one task.
    """
    versions = history.select("id", "valid_from", F.struct(*[F.col(c) for c in CHECK_COLUMNS]).alias("state"))
    marked = neighbor(versions, ["id"], "valid_from", "state", "_old", "prev")
    return marked.where(F.col("_old").isNotNull()).select(
        "id", F.col("valid_from").alias("changed_at"),
        F.col("_old.name").alias("old_name"), F.col("state.name").alias("new_name"),
        F.col("_old.symbol").alias("old_symbol"), F.col("state.symbol").alias("new_symbol"),
        F.col("_old.currency").alias("old_currency"), F.col("state.currency").alias("new_currency"),
    )
