"""The tree of conversation beginnings, with totals over every subtree.

Conversations that start alike share a node for each common turn, so the tree shows how much of a
corpus a prefix cache saves, and where conversations part. Totals of a subtree are gathered by
time-forward processing: nodes are sorted from the deepest level up, and each sends its totals to its
parent through a priority queue that spills to disk, so a task's memory doesn't grow with the tree.

The tree is cut into shards first. A shard starts below the last node that more than a small part of
all conversations share; whole shards are worked on side by side. What their roots report is summed
for each parent, and the few nodes above the shards are then worked on in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar import session
from quotestar.llm import common
from quotestar.sources.tables import table_path

ROOT = "0 0"
#: At most so many nodes of one level lie above the shards.
WIDEST_TOP = 65536
#: Conversations that a shard may hold in any corpus.
SHARD = 256
#: Turns of one conversation that a window task reads.
STRETCH = 4096
NO_ENDS = hashlib.sha256().hexdigest()


def numbered(turns: DataFrame) -> DataFrame:
    """Add ``place`` (from 1): the turn's rank within its conversation by ``turn``, nulls first.

    Turns of equal number are ordered by role and text. A range sort spreads even a conversation
    that holds most of the rows; each part's count then shifts the ranks of the parts after it.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = common.store(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "prefix_tree")
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return rows.join(parts, ["conv_id", "part"]).withColumn("place", F.col("row") - F.col("first") + F.col("before") + 1).drop("part", "row", "first", "before")


def _steps(turns: DataFrame) -> DataFrame:
    """For each turn, the node it leads to, its parent and the length of its text.

    A node's name is made of two 64-bit hashes of the turns up to it. Turns are hashed with their
    place, so the hashes of a long conversation can be combined stretch by stretch.
    """
    own = turns.select("conv_id", F.col("place").alias("depth"), F.char_length("text").cast("long").alias("size"),
                       F.floor(F.col("place") / STRETCH).alias("stretch"),
                       F.xxhash64(F.lit(1), "place", "role", "text").alias("x"), F.xxhash64(F.lit("second"), "place", "text", "role").alias("y"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = own.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("ex"), F.bit_xor("y").alias("ey"))
    sums = sums.select("conv_id", "stretch", F.bit_xor("ex").over(earlier).alias("ex"), F.bit_xor("ey").over(earlier).alias("ey")).where("ex is not null")
    rows = own.withColumns({"px": F.bit_xor("x").over(so_far), "py": F.bit_xor("y").over(so_far)}).join(sums, ["conv_id", "stretch"], "left")
    x, y = (F.col(p).bitwiseXOR(F.coalesce(e, F.lit(0))) for p, e in (("px", "ex"), ("py", "ey")))
    return rows.select("conv_id", "depth", "size", F.concat_ws(" ", x, y).alias("node"),
                       F.concat_ws(" ", x.bitwiseXOR(F.col("x")), y.bitwiseXOR(F.col("y"))).alias("parent"))


class SpillingQueue:
    """A priority queue that keeps ``limit`` items in memory and the others in sorted files."""

    def __init__(self, limit: int = 200_000) -> None:
        self.limit, self.items, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            file = tempfile.TemporaryFile()
            for item in sorted(self.items):
                pickle.dump(item, file)
            file.seek(0)
            self.items = []
            self._next(file, len(self.runs))

    def _next(self, file, run: int) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), run, file))
        except EOFError:
            file.close()

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Take out the items that start with ``key``; none smaller may be left."""
        while self.items and self.items[0][0] == key:
            yield heapq.heappop(self.items)
        while self.runs and self.runs[0][0][0] == key:
            item, run, file = heapq.heappop(self.runs)
            self._next(file, run)
            yield item


COLUMNS = "node string, parent string, shard string, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each node the totals of its children; nodes come from the deepest level up, by name.

    The totals columns hold what a node brings along: its own saving, and what shards below report.
    """
    queue = SpillingQueue()
    for batch in batches:
        names = batch.schema.names
        data = {name: batch.column(name).to_pylist() for name in names}
        totals = data["n_children"], data["n_leaves"], data["saved_tokens"]
        for i, (node, parent, shard, depth) in enumerate(zip(data["node"], data["parent"], data["shard"], data["depth"], strict=True)):
            children, leaves, saved = (column[i] for column in totals)
            for _, more_leaves, more_saved in queue.pop_equal((-depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            totals[0][i], totals[1][i], totals[2][i] = children, leaves, saved
            if node != shard:
                queue.push(((1 - depth, parent), leaves, saved))
        yield pa.RecordBatch.from_arrays([pa.array(data[name], batch.schema.field(name).type) for name in names], names)


def _upwards(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_forward, COLUMNS)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node, a batch at a time."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        edges = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]] + [len(nodes)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[a] for a in edges[:-1]], pa.string()), pa.array([ids[a] for a in edges[:-1]], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's pieces one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([{"node": a, "ends_sha256": b} for a, b in done], pa.schema({"node": pa.string(), "ends_sha256": pa.string()}))
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])


def _ends(steps: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids."""
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = conversations.join(last, "conv_id", "left").select(F.coalesce("node", F.lit(ROOT)).alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``place`` (1, 2, ... within a conversation), ``role`` and ``text``, the
    last two without nulls; ``conversations`` has each ``conv_id`` once, also those without turns.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves``, ``saved_tokens`` (characters that a cache of common beginnings saves in the subtree) and
    ``ends_sha256`` (of the ids of conversations that end here). Without conversations there is no node.
    """
    steps = common.store(_steps(turns), "prefix_tree")
    nodes = common.cut(steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
                                                 F.count("*").alias("n_convs"), F.min("size").alias("size")))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    most = F.greatest(F.lit(SHARD), F.floor(conversations.agg(F.count("*")).scalar() / WIDEST_TOP))
    nodes = nodes.withColumn("shared", F.col("n_convs") > most)
    tops = steps.join(nodes.where("shared").select("node"), "node", "left_semi").groupBy("conv_id").agg(F.max("depth").alias("top"))
    shards = steps.join(tops, "conv_id", "left").where(F.col("depth") == F.coalesce("top", F.lit(0)) + 1).select("conv_id", F.col("node").alias("shard"))
    own = [F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")]
    below = nodes.where("not shared").join(shards, "conv_id").select("node", "parent", "shard", "conv_id", "depth", "n_convs", *own)
    below = common.store(_upwards(below.repartition("shard")), "prefix_tree")

    reports = below.where("node = shard").groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
    top = nodes.where("shared").select("node", "parent", "conv_id", "depth", "n_convs", "size").unionByName(
        root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("size")))
    top = top.join(reports.withColumnRenamed("parent", "node"), "node", "left").select(
        "node", "parent", F.lit(ROOT).alias("shard"), "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size") + F.coalesce("below", F.lit(0))).alias("saved_tokens"))
    tree = below.unionByName(_upwards(top.repartition(1)))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    first = conversations.agg(F.min("conv_id")).scalar()
    return (tree.join(parents, "parent", "left").join(_ends(steps, conversations), "node", "left")
            .select("conv_id", "depth", F.when(F.col("depth") == 1, first).otherwise(F.col("above")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))


def branched(turns: DataFrame, group: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Conversations as branches of the first one of their group, as retries and edits leave them.

    Conversation c takes over the first h turns of conversation c - c % ``group`` in place of its own first h;
    h, from 0 to ``longest``, follows from the CRC-32 of c. Returns the turns, with their new ``place``, and
    all conversations, of which some may have no turn left. Null roles and texts become empty; rows without
    a ``conv_id`` belong to no conversation and are left out.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    own = common.store(numbered(turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts)).drop("turn"), "prefix_tree")
    counts = own.groupBy("conv_id").agg(F.count("*").alias("n"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)
    plans = counts.select("conv_id", (F.col("conv_id") - F.col("conv_id") % group).alias("leader"), taken.alias("h"))
    leaders = counts.where(F.col("conv_id") % group == 0).select(F.col("conv_id").alias("leader"), F.col("n").alias("leader_turns"))
    plans = common.cut(plans.join(leaders, "leader", "left").withColumn("kept", F.least("h", F.coalesce("leader_turns", F.lit(0)))))
    heads = own.where((F.col("conv_id") % group == 0) & (F.col("place") <= longest)).withColumnRenamed("conv_id", "leader")
    heads = heads.join(plans.select("conv_id", "leader", "h"), "leader").where("place <= h").select("conv_id", "place", "role", "text")
    tails = own.join(plans.select("conv_id", "h", "kept"), "conv_id").where("place > h").select("conv_id", (F.col("place") - F.col("h") + F.col("kept")).alias("place"), "role", "text")
    return heads.unionByName(tails), plans.select("conv_id")


def run_prefix_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of the conversations, branched as an assistant's users would branch them."""
    session.configure(spark)
    return prefix_tree(*branched(spark.read.parquet(table_path(tables_dir, "conversations"))))
