"""Loading CSV exports into the price table.

* :func:`load_csv_files` types and appends each file whole or not at all and reports per
  file (loaded files' rows in one append job; rejected files write nothing).
* :func:`idempotent_load` appends each exported path once, so reruns and double exports add no
  rows. A load's rows and its paths are written apart and accepted together, by one rename. Its
  files then move into the table; a run that was cut off there is finished by the next one.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar import session
from quotestar.operators.lookup import bounded_broadcast
from quotestar.plans.ingest import with_request_date
from quotestar.schemas import PRICE_COLUMNS
from quotestar.sources import csv_files, lake
from quotestar.sources.tables import read_table, spread


def load_csv_files(exports: DataFrame, prices_path: str, rejects_path: str | None = None) -> DataFrame:
    """Append the rows of every loadable file and return the per-file report."""
    parsed = csv_files.parse_files(exports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = csv_files.typed_rows(parsed).select(*PRICE_COLUMNS)
        lake.append(with_request_date(rows), prices_path, ["request_date"])
        report = csv_files.load_report(parsed)
        if rejects_path:
            (parsed.where(~F.col("loadable")).select("export_id", "path", "exported_at")
             .write.mode("append").parquet(rejects_path))
        return _materialize(report)
    finally:
        parsed.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Small per-file reports are written to the work root and read back, cutting lineage."""
    spark = df.sparkSession
    path = session.new_work_dir(spark, "load_report")
    df.write.parquet(path)
    return spark.read.parquet(path)


def loads_folder(prices_path: str) -> str:
    return f"{prices_path.rstrip('/')}_loads"


def _accepted(spark: SparkSession, prices_path: str) -> list[str]:
    """Folders of the loads that count, each with ``rows`` still to be moved and the ``paths`` it loaded."""
    folder = loads_folder(prices_path)
    return [f"{folder}/{name}" for name in sorted(lake.list_names(spark, folder)) if name.startswith("load-")]


def finish_loads(spark: SparkSession, prices_path: str) -> None:
    """Move the files of accepted loads into the table, those that an earlier run left included."""
    for load in _accepted(spark, prices_path):
        for name in lake.data_files(spark, f"{load}/rows"):
            lake.rename(spark, f"{load}/rows/{name}", f"{prices_path}/{name}")


def idempotent_load(exports: DataFrame, prices_path: str) -> DataFrame:
    """Load each exported path once; return the rows this run appended, with export_id.

    A path whose first export cannot load is remembered too and loads nothing later. One writer at
    a time is assumed.
    """
    spark = exports.sparkSession
    finish_loads(spark, prices_path)
    candidates = csv_files.first_per_path(exports)
    if earlier := _accepted(spark, prices_path):
        done = bounded_broadcast(spark.read.parquet(*[f"{load}/paths" for load in earlier]).select("path").distinct())
        candidates = candidates.join(done, "path", "left_anti")
    run = uuid.uuid4().hex
    new = f"{loads_folder(prices_path)}/_new-{run}"
    parsed = csv_files.parse_files(candidates).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_rows_path = session.new_work_dir(spark, "idempotent_load_rows")
        csv_files.typed_rows(parsed, "export_id").write.parquet(run_rows_path)
        appended = spark.read.parquet(run_rows_path)
        lake.append(with_request_date(appended.select(*PRICE_COLUMNS)), f"{new}/rows", ["request_date"])
        (parsed.select("path", "export_id", F.col("loadable").alias("loaded"), F.current_timestamp().alias("recorded_at"))
         .write.parquet(f"{new}/paths"))
    finally:
        parsed.unpersist()
    lake.rename(spark, new, f"{loads_folder(prices_path)}/load-{run}")
    finish_loads(spark, prices_path)
    return appended


# ---- Queries over a tables folder ----------------------------------------------------------

def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return spread(read_table(spark, tables_dir, "csv_exports"))


def run_csv_typed_load(spark, tables_dir):
    parsed = csv_files.parse_files(_exports(spark, tables_dir))
    return csv_files.typed_rows(parsed, "export_id")


def run_csv_load(spark, tables_dir):
    root = session.new_work_dir(spark, "csv_load")
    return load_csv_files(_exports(spark, tables_dir), f"{root}/latest_prices", f"{root}/rejects")


def run_idempotent_load(spark, tables_dir):
    """Run the load twice into a fresh table; the second run must append nothing."""
    root = session.new_work_dir(spark, "idempotent_load")
    exports = _exports(spark, tables_dir)
    first = idempotent_load(exports, f"{root}/latest_prices")
    second = idempotent_load(exports, f"{root}/latest_prices")
    if second.limit(1).count() != 0:
        raise RuntimeError("a second run of the idempotent load appended rows")
    return first
