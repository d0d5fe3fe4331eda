"""Mix sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Every source gets a target number of words. The mix is made of blocks of equally many words; each
block goes to the source with the highest quotient weight / (2 * blocks so far + 1), so the quotas
are whole numbers as near to the weights as whole numbers get. A source is laid out in shards, which
share its blocks by the same rule. Within a shard, documents follow each other in a seeded order and
the shard's quota takes blocks from the start of that order, going round again when it runs out. So
which words are taken depends on the seed and the data alone, and only documents at the end of a
quota are taken in part.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quotestar.llm import common, words

#: Words of a block, and least words of a shard.
BLOCK, SHARD = 64, 250_000
#: Shards in all, but for one more a source: with few sources, at most so many rows reach the driver.
SHARDS = 4096


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    return pa.array(words.count_words(texts))


def cyclic_weights(sizes: Sequence[int]) -> list[float]:
    """1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return [1 + k % 3 for k in range(len(sizes))]


def tempered_weights(sizes: Sequence[int]) -> list[float]:
    """The square root of each source's size: small sources gain, large ones still lead."""
    return [size**0.5 for size in sizes]


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int) -> list[float]:
    """Share ``total`` by weight; what exceeds ``repeats`` times a source's size goes to the others."""
    targets, open_ = [0.0] * len(sizes), [k for k in range(len(sizes)) if weights[k] > 0]
    left = total
    while open_:
        whole = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] / whole > repeats * sizes[k]}
        for k in full or open_:
            targets[k] = float(repeats * sizes[k]) if full else left * weights[k] / whole
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return targets


def apportion(weights: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague: each seat goes to the highest weight / (2 * seats held + 1); ties to the first.

    All but the last few seats are given at once: rounding at a slightly low price per seat gives
    everyone a start that the seat-by-seat rule would have reached too.
    """
    whole = sum(weights)
    if whole <= 0 or seats <= 0:
        return [0] * len(weights)
    price = max(0.0, seats - len(weights) / 2 - 1) / whole
    held = [max(0, int(w * price + 0.5 - 1e-9)) for w in weights]
    queue = [(-w / (2 * n + 1), k) for k, (w, n) in enumerate(zip(weights, held, strict=True)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, k = queue[0]
        held[k] += 1
        heapq.heapreplace(queue, (-weights[k] / (2 * held[k] + 1), k))
    return held


def mix(sized: DataFrame, weigh: Callable[[Sequence[int]], Sequence[float]] = cyclic_weights, repeats: int = 3,
        block: int = BLOCK, shard_words: int = SHARD, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id``, ``source`` and ``size``.

    ``weigh`` gets the sources' sizes, sources in the order of their code points with null last, and
    returns their weights. The mix is as large as the input; no source and no document is taken more
    than ``repeats`` times over. Documents of size 0 give nothing. Rows that repeat an id are
    documents of their own. Columns that already have one of the added names are replaced.
    """
    spark = sized.sparkSession
    sources = sorted((r.asDict() for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] or 0 for r in sources]
    total = sum(sizes)
    targets = target_sizes(sizes, weigh(sizes), total, repeats)
    per_shard = max(shard_words, total // SHARDS)
    plan = T.StructType([T.StructField("_source", T.StringType()), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()), T.StructField("_shards", T.LongType())])
    table = spark.createDataFrame([(r["source"], n, t, -(-n // per_shard) or 1) for r, n, t in zip(sources, sizes, targets, strict=True)], plan)
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (sized.drop("source_size", "target", "taken").join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_order", order).withColumn("_shard", F.pmod(F.xxhash64("_order", "size"), "_shards")))

    held: dict[str | None, list[tuple[int, int]]] = {}
    for r in dealt.groupBy("_source", "_shard").agg(F.sum("size").alias("n")).collect():
        held.setdefault(r["_source"], []).append((r["_shard"], r["n"]))
    quotas = []
    for r, blocks in zip(sources, apportion(targets, round(total / block)), strict=True):
        shards = sorted(held.get(r["source"], []))
        for (shard, n), q in zip(shards, apportion([n for _, n in shards], blocks), strict=True):
            quotas.append((r["source"], shard, n, min(q * block, repeats * n)))
    keys = T.StructType([T.StructField("_s", T.StringType()), T.StructField("_k", T.LongType()), T.StructField("_words", T.LongType()), T.StructField("_quota", T.LongType())])
    dealt = dealt.join(F.broadcast(spark.createDataFrame(quotas, keys)), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))
    end = F.sum("size").over(Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.expr("case when size = 0 then 0L else _quota div _words * size + greatest(0L, least(_end, _quota % _words) - _end + size) end")
    return dealt.withColumn("_end", end).withColumn("taken", taken).drop("_source", "_shards", "_order", "_shard", "_s", "_k", "_words", "_quota", "_end")


def mixed_documents(documents: DataFrame, weigh: Callable[[Sequence[int]], Sequence[float]] = tempered_weights, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it (to the nearest whole number).

    Keeps the columns of ``documents``. Texts without words have no place in a mix and go.
    """
    sized = common.cut(documents.select("doc_id", "source", word_count("text").alias("size")))
    share = F.sum("taken") / F.sum("size")
    copies = mix(sized, weigh, **options).groupBy("doc_id", "source").agg(F.round(share).cast("int").alias("_copies")).where("_copies > 0")
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), "_copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from"))
    found = documents.join(copies, same)
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(documents.columns)


def run_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by a mix of all sources at weights 1, 2, 3 in turn."""
    documents = common.read_documents(spark, tables_dir)
    sized = common.cut(documents.select("doc_id", "source", word_count("text").alias("size")))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
