"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Each set is summarised in registers that
hold, on an exponential scale, the smallest of a register's hashes over the set. Registers merge by
maximum, and two sets agree in a register about as often as their Jaccard similarity says. The work:

1. one scan gives each document a digest of its set and a few hashes of register bands; documents
   with equal digests form a class, and only one of each class goes on;
2. classes that share a band form rough clusters;
3. within a cluster, registers of pairs are compared. The likelihood of the counts of smaller, equal
   and larger registers decides which pairs can reach the threshold; those are verified on full sets;
4. verified links give the components.

A cluster too large for one task is cut by set size and hash, and every pair of cuts that can hold
a link gets a task of its own, so no pair is skipped and no task grows with a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common, words

SHINGLE = 5
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Base of the registers' exponential scale, and the register value of a smallest hash of 1.
SCALE, LEVEL = 1.1, 40
#: Documents that one task compares with each other.
BLOCK = 600

_seeds = np.random.default_rng(5)
_XOR = _seeds.integers(0, 1 << 32, REGISTERS, np.uint64).astype(np.uint32)
_TIMES = _seeds.integers(0, 1 << 32, REGISTERS, np.uint64).astype(np.uint32) | np.uint32(1)
_SHINGLE_TIMES = _seeds.integers(0, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)
_BAND_TIMES = _seeds.integers(0, 1 << 63, ROWS, np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle of all its words."""
    hashes, bounds = words.hash_words(texts)
    with np.errstate(over="ignore"):
        n = max(0, len(hashes) - SHINGLE + 1)
        shingles = words.mix(sum((hashes[k:n + k] * _SHINGLE_TIMES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64)))
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo >= SHINGLE:
                yield np.unique(shingles[lo:hi - SHINGLE + 1])
            else:
                yield words.mix((hashes[lo:hi] * _SHINGLE_TIMES[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo)) if hi > lo else hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The set's registers: smallest hashes on an exponential scale, truncated to one byte."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(values), 2048):
        np.minimum(least, ((values[lo:lo + 2048, None] ^ _XOR) * _TIMES).min(0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(LEVEL - np.log(smallest) / np.log(SCALE)), 0, 255).astype(np.uint8)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            if len(shingles):
                with np.errstate(over="ignore"):
                    keys = (registers(shingles).reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_TIMES
                    bands.append(words.mix(keys.sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("cluster"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([registers(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["doc_id", "cluster", "n", "registers", "shingles"])


def may_link(larger: np.ndarray, equal: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely similarity of two sets is at least ``similarity``.

    ``larger`` and ``equal`` count registers of the first set that are larger than or equal to the
    second's; ``n`` and ``m`` are the set sizes. The log-likelihood is concave in the similarity,
    so its maximum lies above a value exactly where its slope there is positive.
    """
    u, v, c = n / (n + m), m / (n + m), (SCALE - 1) / SCALE
    above, below = 1 - c * (u - v * similarity), 1 - c * (v - u * similarity)
    p, q = (np.maximum(-np.log(x) / np.log(SCALE), 1e-9) for x in (above, below))
    dp, dq = (-c * x / (y * np.log(SCALE)) for x, y in ((v, above), (u, below)))
    return larger * dp / p + (REGISTERS - larger - equal) * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) >= 0


def _links(percent: int):
    margin = 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def links(table: pa.Table) -> pa.Table:
        """A spanning forest of the links among the group's documents."""
        ids = table.column("doc_id").to_pylist()
        size = np.array(table.column("n").to_pylist(), np.int64)
        order = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint8).reshape(len(ids), REGISTERS).T.copy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        equal, larger = np.zeros((2, len(ids), len(ids)), np.uint8)
        for row in order:
            equal += row[:, None] == row
            larger += row[:, None] > row
        i, j = np.nonzero(np.triu(equal >= REGISTERS * (percent / 100 - margin) * 0.9, 1))
        near = np.minimum(size[i], size[j]) * 100 >= percent * np.maximum(size[i], size[j])
        i, j = i[near], j[near]
        near = may_link(larger[i, j].astype(float), equal[i, j].astype(float), size[i], size[j], percent / 100 - margin)
        i, j = i[near], j[near]
        best = np.argsort(-equal[i, j].astype(np.int64), kind="stable")
        root, found = list(range(len(ids))), []

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for x, y in zip(i[best].tolist(), j[best].tolist(), strict=True):
            if (a := top(x)) != (b := top(y)):
                few, many = sorted((sets[x], sets[y]), key=len)
                common_ = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                if 100 * common_ >= percent * (len(few) + len(many) - common_):
                    root[a] = b
                    found.append((ids[x], ids[y]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return links


def _tasks(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Give every document its task keys: two documents that can be linked share at least one."""
    step = F.lit(float(np.log(100 / percent)))
    sets = sets.withColumn("s", F.floor(F.log(F.col("n").cast("double")) / step))
    cells = common.cut(sets.groupBy("cluster", "s").count())
    large = cells.groupBy("cluster").agg(F.sum("count").alias("docs"))
    small = large.where(F.col("docs") <= block).agg(F.sum("docs")).first()[0] or 0
    cells = cells.join(large.where(F.col("docs") > block), "cluster").select("cluster", "s", F.ceil(F.col("count") * 2 / block).cast("int").alias("cuts"))
    near = cells.select("cluster", (F.col("s") + 1).alias("s"), F.col("cuts").alias("below"))
    far = cells.select("cluster", (F.col("s") - 1).alias("s"), F.col("cuts").alias("above"))
    cells = cells.join(near, ["cluster", "s"], "left").join(far, ["cluster", "s"], "left")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cuts")).cast("int")

    def keys(count: str, key):
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), key)).otherwise(F.array())

    def key(s, low, high):
        return F.struct(F.col("cluster").alias("c"), s.alias("s"), low.cast("int").alias("i"), high.cast("int").alias("j"))

    bins = max(1, -(-2 * small // block))
    together = F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("c"), F.lit(-1).cast("long").alias("s"), F.lit(0).alias("i"), F.lit(0).alias("j")))
    split = F.concat(keys("cuts", lambda k: key(F.col("s") * 2, F.least(own, k), F.greatest(own, k))),
                     keys("above", lambda k: key(F.col("s") * 2 + 1, own, k)),
                     keys("below", lambda k: key(F.col("s") * 2 - 1, k, own)))
    return (sets.join(cells, ["cluster", "s"], "left")
            .select("doc_id", "n", "registers", "shingles", F.explode(F.when(F.col("cuts").isNull(), together).otherwise(split)).alias("task")))


def near_duplicates(documents: DataFrame, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether the document is that one), a row for each input row.
    Null and wordless texts have no shingles and no links. Rows that repeat an id count as one
    document with several texts; a row without an id links with nothing and is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = common.store(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"), "near_duplicates")
    shown = sketches.where("digest is not null and doc_id is not null")
    classes = common.cut(shown.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    banded = shown.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    buckets = banded.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("band", "b")
    rough = common.components(buckets.join(shared, "band").select("a", "b"))
    clustered = texts.join(rough.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    sets = common.store(clustered.mapInArrow(_sets, "doc_id long, cluster long, n long, registers binary, shingles binary").where("n > 0"), "near_duplicates")
    links = _tasks(sets, percent, block).groupBy("task").applyInArrow(_links(percent), "a long, b long")
    found = common.components(links)
    labels = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.drop("bands").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def distinct_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows that repeat an id stay or go together.
    """
    gone = near_duplicates(documents, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(common.read_documents(spark, tables_dir), percent=85)
