"""Table access, lineage cuts and connected components shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.session import ensure_checkpoint_dir, new_work_dir
from quotestar.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def bucket_of(doc_id: str, modulus: int) -> Column:
    """The CRC-32 of the id's decimal text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def cut(df: DataFrame) -> DataFrame:
    """Compute a small table once and cut its lineage with a checkpoint on the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, job: str) -> DataFrame:
    """Compute a wide table once: written as Parquet to the shared folder and read back."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each job as soon as its result is computed.

    For work in passes that are each cut or stored: the disk then holds the files of one pass.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node reachable. Alternates two kinds of steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. Paths shrink geometrically, no node's neighbours are gathered in one
    place, and every step is a minimum (combined before the shuffle) and a join.
    """
    edges = cut(_ordered(links.select("a", "b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(_ordered(small.unionByName(down.select("a", F.col("m").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, conditions, F.lit(True))
