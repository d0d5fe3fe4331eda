"""The last known quote of every coin and currency, kept current by a stream over the price table.

The stream's state holds one row per coin and currency. Each micro-batch stores the current quotes as
a new table version named by the batch, so a batch that runs again rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotestar import session
from quotestar.sources import lake
from quotestar.sources.tables import stream_table


def current_quotes(prices: DataFrame) -> DataFrame:
    """The row quoted last per coin and currency; ties go to the latest request, then the greatest values."""
    order = ["price_updated_time", "request_time", "name", "symbol", "price", "market_cap"]
    last = prices.where("id is not null").groupBy("id", "currency").agg(F.max(F.struct(*order)).alias("last"))
    return last.select("id", "currency", *[f"last.{c}" for c in ("name", "symbol", "price", "market_cap", "price_updated_time", "request_time")])


def start_current_quotes(prices: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run until no new price row remains, keeping the current quotes as the table at ``table``."""
    def keep(quotes: DataFrame, batch_id: int) -> None:
        lake.write_version(quotes, table, batch_id + 1, replace=True)

    return (current_quotes(prices).writeStream.outputMode("complete").foreachBatch(keep)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---- Queries over a tables folder ----------------------------------------------------------

def run_current_quotes(spark, tables_dir):
    session.configure(spark)
    root = session.new_work_dir(spark, "current_quotes")
    start_current_quotes(stream_table(spark, tables_dir, "latest_prices"), f"{root}/quotes", f"{root}/_checkpoint").awaitTermination()
    return lake.read_latest(spark, f"{root}/quotes")
