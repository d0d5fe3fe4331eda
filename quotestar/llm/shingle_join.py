"""An exact self-join of documents by the Jaccard similarity of their five-word shingles.

Two sets of given sizes that reach the similarity differ in at most H shingles. Hashes deal all
possible shingles into segments, whose number depends on the sets' size band, and each set is indexed by
its subset in each segment. A subset that differs uses up one of the H differences; so of any H + 1 subsets, two
similar sets share one (pigeonhole). Where a set has too few filled segments, some segments are indexed with all their
one-deletion neighbours as well: such a segment is only missed by two differences, so it counts once more.

Which H + 1 units a set uses is a matter of cost. Subsets of many shingles are rare, so they come first; a few more
than needed are looked up, and those that most other sets have too are dropped. Both orders are the same for all sets,
so similar sets still meet.

Sets that meet are compared whole. Within a key's sets, all are compared with one of them first; only sets that are
not yet connected are then compared with each other.

Keys that many sets use, as variants of one template do, are too costly for that. Sets that depend on them are
indexed once more, with all subsets and all neighbours, and each gets its own allocation: units are taken by
what they would cost in comparisons, counted over the whole index, and of two sets the cheaper one looks for the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.llm import common, words
from quotestar.llm.near_duplicates import shingle_sets

#: Part of the needed units that is looked up on top, to have a choice.
CHOICE = 0.15
#: What a key of one shingle costs more than a rare one; each further shingle halves it.
COMMON = 8.0
#: Sets that may use a key before they are indexed anew.
CROWD = 16
#: Units that such sets take beyond those they need. Similar sets then share more than one, which rules out most others.
EXTRA = 4


def differences(n: int, m: int, percent: int) -> int:
    """The most shingles in which similar sets of ``n`` and ``m`` shingles can differ."""
    return (n + m) * (100 - percent) // (100 + percent)


@cache
def segments(band: int, percent: int) -> int:
    """Number of segments for sets of 2 ** band to 2 ** (band + 1) - 1 shingles: the one of least expected cost."""
    size = (2 << band) - 1
    need = differences(size, size * 100 // percent, percent) + 1
    tried = np.unique(np.linspace(max(1, -(-need // 2)), max(1, 2 * need), 60).astype(np.int64))
    load = size / tried
    filled = tried * -np.expm1(-load)
    keys = np.minimum(filled, need * (1 + CHOICE)) * (1 + COMMON * np.exp(-load / 2))
    neighbours = np.maximum(0, need + np.sqrt(filled - filled**2 / tried) - filled) * (load + 1) * (1 + COMMON * np.exp(-load))
    return int(tried[np.argmin(keys + neighbours)])


def subsets(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A sorted set cut into segments: their n + 1 bounds, hashes of the subsets, each shingle's segment and its neighbour's hash.

    A subset's hash is a sum over its shingles, so leaving one out is a subtraction.
    """
    n = segments(band, percent)
    high = (shingles >> np.uint64(32)).astype(np.int64) * n >> 32
    bounds = np.searchsorted(high, np.arange(n + 1))
    values = words.mix(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    whole = sums[bounds[1:]] - sums[bounds[:-1]] + words.mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(band << 32))
    return bounds, whole, high, whole[high] - values


def units(shingles: np.ndarray, band: int, need: int, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a sorted set in one band, and how many of them may be dropped."""
    bounds, whole, high, neighbours = subsets(shingles, band, percent)
    n, sizes = len(whole), np.diff(bounds)
    filled = np.flatnonzero(sizes)
    exact = words.mix(whole[filled])
    most = need + int(need * CHOICE)
    if len(exact) >= need:
        if len(exact) > most:
            exact = exact[np.lexsort((exact, -sizes[filled]))[:most]]
        return exact, len(exact) - need
    more = min(n, need - len(exact))  # segments that are indexed with their neighbours
    keys = [exact, words.mix(np.concatenate([whole[:more], neighbours[:bounds[more]]]) ^ np.uint64(0x5851F42D4C957F2D))]
    if len(exact) + n < need:  # empty subsets are the last resort
        keys.append(words.mix(whole[sizes == 0]))
    return np.concatenate(keys), 0


def bands(n: int, percent: int) -> list[tuple[int, int]]:
    """The bands in which a set of ``n`` shingles can meet partners, its own first, and the units it needs there."""
    band = n.bit_length() - 1
    below = (1 << band) - 1
    own = band, differences(n, n * 100 // percent, percent) + 1
    return [own, (band - 1, differences(n, below, percent) + 1)] if below * 100 >= percent * n else [own]


def _index(percent: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digest of each set; keys in its own band, and in the one below if a partner can be there."""
        seen: set[bytes] = set()
        for batch in batches:
            out = {name: [] for name in ("n", "digest", "keys", "spare", "low_keys", "low_spare")}
            for shingles in shingle_sets(batch.column("text")):
                n, found = len(shingles), []
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None
                if n and digest not in seen:
                    seen.add(digest)
                    with np.errstate(over="ignore"):
                        found = [units(shingles, band, need, percent) for band, need in bands(n, percent)]
                keys, low = (*found, (None, 0), (None, 0))[:2]
                for name, value in zip(out, (n, digest, *keys, *low), strict=True):
                    out[name].append(value if not isinstance(value, np.ndarray) else value.view(np.int64))
            if len(seen) > 1 << 20:
                seen.clear()
            kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()), pa.int32()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(out.values(), kinds, strict=True))], ["doc_id", *out])

    return index


def _sets(percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets, and one byte for each of their subsets in the bands in which they can meet partners."""
        for batch in batches:
            found = list(shingle_sets(batch.column("text")))
            with np.errstate(over="ignore"):
                marks = [[(words.mix(subsets(s, band, percent)[1]) >> np.uint64(56)).astype(np.uint8).tobytes() for band, _ in bands(len(s), percent)] if len(s) else [] for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())), pa.array([len(s) for s in found], pa.int64()), pa.array(marks, pa.list_(pa.binary()))],
                ["node", "shingles", "n", "marks"])

    return sets


def _near(percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that differ in no more subsets than similar sets can have different shingles."""
        for batch in batches:
            n, m, first, second = (batch.column(c).to_pylist() for c in ("n_a", "n_b", "marks_a", "marks_b"))
            kept = []
            for x, y, p, q in zip(n, m, first, second, strict=True):
                band = min(x, y).bit_length() - 1
                p, q = (z[w.bit_length() - 1 - band] if w and w.bit_length() - 1 - band < len(z) else None for z, w in ((p, x), (q, y)))
                kept.append(p is not None and q is not None and
                            np.count_nonzero(np.frombuffer(p, np.uint8) != np.frombuffer(q, np.uint8)) <= differences(x, y, percent))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return near


def _whole_index(percent: int):
    def gathered(rows: list[tuple]) -> pa.RecordBatch:
        sizes = [len(row[-1]) for row in rows]
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.repeat([row[k] for row in rows], sizes), kind) for k, kind in enumerate(kinds)), *(pa.array(np.concatenate([row[k] for row in rows])) for k in (5, 6, 7))],
            ["node", "set", "group", "low", "need", "segment", "key", "deleted"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All subsets and all one-deletion neighbours of each set, a row each."""
        for batch in batches:
            rows, size = [], 0
            data, bounds = (x.to_numpy() for x in (batch.column("shingles").values, batch.column("shingles").offsets))
            for *names, lo, hi in zip(*(batch.column(c).to_pylist() for c in ("node", "set", "group")), bounds[:-1], bounds[1:], strict=True):
                for low, (band, need) in enumerate(bands(int(hi - lo), percent)):
                    with np.errstate(over="ignore"):
                        _, whole, high, neighbours = subsets(data[lo:hi].view(np.uint64), band, percent)
                        keys = words.mix(np.concatenate([whole, neighbours])).view(np.int64)
                    rows.append((*names, low > 0, need, np.concatenate([np.arange(len(whole)), high]), keys, np.arange(len(keys)) >= len(whole)))
                    size += len(keys)
                if size > 1 << 18:
                    yield gathered(rows)
                    rows, size = [], 0
            if rows:
                yield gathered(rows)

    return index


def _allocated(crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups that can be similar, from ``crowded(node, group, shingles)``.

    For every segment a set can take none, one or both of two units: sets with the same subset, and
    sets whose subset is one shingle larger or smaller. It takes as many as it needs, the cheapest.
    """
    index = common.store(crowded.select("node", F.xxhash64("shingles").alias("set"), "group", "shingles").mapInArrow(
        _whole_index(percent), "node long, set long, group long, low boolean, need long, segment long, key long, deleted boolean"), "shingle_join")
    same, one = Window.partitionBy("key"), ["node", "set", "low"]
    exact, deleted = (F.count(F.when(F.col("deleted") == x, 1)).over(same) for x in (False, True))
    counted = index.select(*one, "need", "segment", "deleted", exact.alias("exact"), deleted.alias("near"))
    costs = counted.groupBy(*one, "need", "segment").agg(
        F.max(F.when(~F.col("deleted"), F.col("exact") - 1)).alias("one"), F.sum(F.when(F.col("deleted"), F.col("exact")).otherwise(F.col("near"))).alias("two"))
    choices = costs.select(*one, "need", "segment", F.explode(F.array(
        F.struct(F.lit(1).alias("units"), F.col("one").alias("cost")), F.struct(F.lit(2).alias("units"), F.greatest("one", "two").alias("cost")))).alias("x"))
    cheapest = Window.partitionBy(*one).orderBy("x.cost", "x.units", "segment")
    taken = choices.withColumn("rank", F.row_number().over(cheapest)).where(F.col("rank") <= F.col("need") + EXTRA)
    taken = common.store(taken.groupBy(*one, "need", "segment").agg(F.max("x.units").alias("units"), F.sum("x.cost").alias("cost")), "shingle_join")
    # Differences can spoil need - 1 units; similar sets share all others.
    total = taken.groupBy(*one).agg(F.sum("cost").alias("total"), (F.sum("units") - F.max("need") + 1).alias("least"))
    found = index.join(total, one).select("key", "node", "set", "group", "deleted", "total")
    looking = index.join(taken.drop("cost", "need"), [*one, "segment"]).where("units = 2 or not deleted").join(total, one)
    looking = looking.select("key", "low", "units", "least", *(F.col(c).alias(f"own_{c}") for c in ("node", "set", "group", "deleted", "total")))
    cheaper = F.struct("own_total", "own_node", "own_set") < F.struct("total", "node", "set")
    equal = ~F.col("own_deleted") & ~F.col("deleted") | (F.col("units") == 2) & (F.col("own_deleted") != F.col("deleted"))
    met = looking.join(found, (looking["key"] == found["key"]) & (F.col("own_group") != F.col("group")) & cheaper & equal)
    shared = F.sum(F.when(F.col("own_deleted") | F.col("deleted"), 1).otherwise(F.col("units")))
    return (met.groupBy(F.col("own_node").alias("a"), F.col("node").alias("b"), "own_set", "set", "low").agg(shared.alias("shared"), F.first("least").alias("least"))
            .where("shared >= least").select("a", "b"))


def _meeting(index: DataFrame) -> DataFrame:
    """``(key, set)`` of the keys that different sets use, without those that a set can spare."""
    kept = index.where("keys is not null").select(F.xxhash64("digest").alias("set"), "keys", "low_keys")
    rows = kept.select("set", F.lit(False).alias("low"), F.explode("keys").alias("key")).unionByName(
        kept.where("low_keys is not null").select("set", F.lit(True).alias("low"), F.explode("low_keys").alias("key")))
    same = Window.partitionBy("key")
    shared = rows.select("set", "low", "key", F.count("*").over(same).alias("n"), F.min("set").over(same).alias("a"), F.max("set").over(same).alias("b")).where("a < b")
    shared = common.store(shared.select("set", "low", "key", "n").distinct(), "shingle_join")
    spare = index.where("keys is not null").select(F.xxhash64("digest").alias("set"), "spare", "low_spare").dropDuplicates(["set"])
    ranked = shared.withColumn("rank", F.row_number().over(Window.partitionBy("set", "low").orderBy(F.desc("n"), "key")))
    return ranked.join(spare, "set").where(F.col("rank") > F.when(F.col("low"), F.col("low_spare")).otherwise(F.col("spare"))).select("key", "set")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough. Most others are told by their subsets alone."""
    marks = [sets.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("marks").alias(f"marks_{c}")) for c in "ab"]
    near = pairs.distinct().join(marks[0], "a").join(marks[1], "b").mapInArrow(_near(percent), "a long, b long")
    first, second = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (near.join(first, "a").join(second, "b")
            .where(both * (100 + percent) >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b"))


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Connect documents whose sets have at least ``percent`` per cent of their shingles in common.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over
    links), a row for each input row. No link is missed. Texts of fewer than five words are one shingle; null and
    wordless texts have none and no links. Rows that repeat an id count as one document with several texts; a row
    without an id links with nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = common.store(texts.mapInArrow(_index(percent), "doc_id long, n_shingles long, digest binary, keys array<long>, spare int, low_keys array<long>, low_spare int"), "shingle_join")
    shown = index.where("digest is not null and doc_id is not null")
    classes = common.store(shown.groupBy("digest").agg(F.min("doc_id").alias("node")), "shingle_join")
    meeting = common.store(_meeting(index).join(classes.select(F.xxhash64("digest").alias("set"), "node"), "set").select("key", "node"), "shingle_join")
    met = meeting.select(F.col("node").alias("doc_id")).distinct()
    sets = common.store(texts.join(met, "doc_id").mapInArrow(_sets(percent), "node long, shingles array<long>, n long, marks array<binary>"), "shingle_join")

    hubs = meeting.groupBy("key").agg(F.min("node").alias("a"))
    links = common.cut(_links(meeting.join(hubs, "key").where("node <> a").select("a", F.col("node").alias("b")), sets, percent))
    grouped = common.cut(meeting.join(common.components(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("group")))
    # What is not connected yet: keys of few sets are compared pair by pair, the others' sets are indexed anew.
    many = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high")
    mixed = grouped.join(many.select("key", "n"), "key")
    a, b = (mixed.where(F.col("n") <= CROWD).select("key", F.col("node").alias(c), F.col("group").alias(f"group_{c}")) for c in "ab")
    few = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b"))).select("a", "b")
    crowded = sets.join(mixed.where(F.col("n") > CROWD).select("node", "group").distinct(), "node")
    components = common.components(links.unionByName(_links(few.unionByName(_allocated(crowded, percent)), sets, percent)))

    labels = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return index.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_documents(common.read_documents(spark, tables_dir))
