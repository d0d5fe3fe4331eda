"""Deal documents to shards on a consistent-hash ring with bounded loads.

The ring is cut into cells. Every shard owns the arcs before its virtual nodes, and a document
belongs to the cell of its id's hash. A shard takes its own documents up to its bound; those beyond
it continue clockwise to the next shard with room. So loads never exceed the bound, and only what
overflows moves. Counts per cell are all that leaves the executors; their number is fixed.
"""

from __future__ import annotations

import bisect
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotestar.llm import common

CELLS = 1 << 16
VIRTUAL_NODES = 128


def bounds(documents: int, shards: int, slack: float) -> list[int]:
    """Most documents of each shard; without slack they add up to the documents exactly."""
    if slack:
        return [-(-int(documents * (1 + slack)) // shards)] * shards
    return [documents // shards + (k < documents % shards) for k in range(shards)]


def route(counts: dict[int, int], shards: int, slack: float, nodes: int, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each cell go: rows (cell, first, last, shard, slot of the first).

    Documents of a cell are numbered from 1. Shards fill from their own arcs first, then overflow
    goes on clockwise.
    """
    ring = sorted((random.Random(f"{shard}/{k}").randrange(cells), shard) for shard in range(shards) for k in range(nodes))
    points = [p for p, _ in ring]
    room, load = bounds(sum(counts.values()), shards, slack), [0] * shards
    rows, overflow = [], []

    def place(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - load[shard])
        if n:
            rows.append((cell, first, first + n - 1, shard, load[shard]))
            load[shard] += n
        return n

    for cell, n in sorted(counts.items()):
        node = bisect.bisect_left(points, cell) % len(ring)
        if rest := n - place(cell, 1, n, ring[node][1]):
            overflow.append((cell, n - rest + 1, rest, node))
    after = list(range(1, len(ring))) + [0]  # next node that may have room
    for cell, first, rest, node in overflow:
        while rest:
            path = []
            while load[ring[node][1]] >= room[ring[node][1]]:
                path.append(node)
                node = after[node]
            for k in path:
                after[k] = node
            done = place(cell, first, rest, ring[node][1])
            first, rest = first + done, rest - done
    return rows


def assign_shards(documents: DataFrame, shards: int, key: list[str], slack: float = 0.0, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` and ``slot`` (numbered from 0 without gaps in each shard) to every row.

    ``key`` names the columns whose hash places a row on the ring; nulls are values like others. With
    no ``slack`` the shards' counts differ by one at most; with slack 0.1 a shard holds at most a
    tenth above the mean and fewer rows leave their own shard. Rows with equal keys lie next to each
    other on the ring. Existing columns ``shard`` and ``slot`` are replaced.
    """
    spark = documents.sparkSession
    place = F.xxhash64(*key)
    cell = F.shiftrightunsigned(place, 64 - CELLS.bit_length() + 1).cast("int")
    counts = {r["_cell"]: r["count"] for r in documents.select(cell.alias("_cell")).groupBy("_cell").count().collect()}
    routes: dict[int, list[tuple[int, int, int, int]]] = {}
    for c, *way in route(counts, shards, slack, nodes):
        routes.setdefault(c, []).append(tuple(way))
    table = spark.createDataFrame(list(routes.items()), "_cell int, _ways array<struct<first:long,last:long,shard:int,slot:long>>")
    number = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", *key))
    rows = documents.drop("shard", "slot").withColumn("_place", place).withColumn("_cell", cell).withColumn("_n", number)
    way = F.filter("_ways", lambda w: F.col("_n").between(w["first"], w["last"]))[0]
    return (rows.join(F.broadcast(table), "_cell").withColumn("_way", way)
            .withColumn("shard", F.col("_way.shard")).withColumn("slot", F.col("_way.slot") + F.col("_n") - F.col("_way.first"))
            .drop("_cell", "_place", "_n", "_ways", "_way"))


def run_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equal counts, with the size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = common.cut(common.read_documents(spark, tables_dir).select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    placed = assign_shards(digests, shards, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
