"""Passages that repeat across a corpus, found with a logarithmic family of suffix arrays.

Only some suffixes are indexed: of the 32-byte strings that start in a passage's first 369 places, the
one with the smallest hash is the passage's anchor. Equal passages have equal anchors at equal
places, so a repeated passage always shows as a repeated anchor, at about one suffix for 185 bytes.

Documents come in batches. A batch gets a suffix array of its anchors, sorted by their text; merged
with the arrays already there, it shows which anchors repeat. Arrays of equal size are then merged
into one of twice the size, so a corpus of n batches has about log n arrays, and each anchor is
rewritten about log n times.

Around repeated anchors, every passage that starts there is compared by its whole length, so the
result is exact to the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common, words

LENGTH, GRAM = 400, 32
BATCHES = 4
#: Repeated anchors, about so many, whose surroundings one task compares.
GROUP = 2000

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`_hashes` takes the hash of any slice."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * words.powers(_BASE, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return words.mix((sums[ends] - sums[starts]) * words.powers(_INVERSE, len(sums))[starts])


def anchors(data: np.ndarray, rows: np.ndarray, lo: int, hi: int, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of the passages that start in data[lo:hi] and end within their row.

    Returns, for each run of passages with one anchor: first and last start, the anchor's place, and a
    hash of all that the run covers.
    """
    part = data[lo:min(hi + length - 1, int(rows[-1]))]
    width = length - gram + 1
    if len(part) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    sums = _sums(part)
    n = len(part) - gram + 1
    low = np.uint64((1 << 22) - 1)
    keys = words.mix((sums[gram:] - sums[:n]) * words.powers(_INVERSE, len(sums))[:n]) & ~low | np.arange(n, dtype=np.uint64)
    grid = np.full(-(-n // width) * width, ~np.uint64(0))
    grid[:n] = keys
    ahead = np.minimum.accumulate(grid.reshape(-1, width), 1).reshape(-1)
    behind = np.minimum.accumulate(grid.reshape(-1, width)[:, ::-1], 1)[:, ::-1].reshape(-1)
    starts = len(part) - length + 1
    place = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & low).astype(np.int64)
    inner = rows[np.searchsorted(rows, lo, "right"):np.searchsorted(rows, lo + len(part))] - lo
    for edge in inner:  # passages don't cross from one row to the next
        place[max(0, edge - length + 1):edge] = -1
    first = np.flatnonzero(np.diff(place, prepend=-2))
    first = np.unique(np.concatenate([first, inner[inner < starts]])) if len(inner) else first
    last = np.append(first[1:], starts) - 1
    real = place[first] >= 0
    first, last = first[real], last[real]
    where = place[first]
    return first + lo, last + lo, where + lo, _hashes(sums, first, last + length) + words.mix((where - first).astype(np.uint64))


def _anchors(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = words.text_buffer(batch.column("text"))
            for lo in range(int(rows[0]), int(rows[-1]), words.PIECE):
                first, last, where, around = anchors(data, rows, lo, min(lo + words.PIECE, int(rows[-1])), length, gram)
                owner = np.searchsorted(rows, first, "right") - 1
                text = data[where[:, None] + np.arange(gram)].tobytes()
                suffixes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(gram), len(where), [None, pa.py_buffer(text)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(owner)), pa.array(first - rows[owner]), pa.array(last - rows[owner]), suffixes, pa.array(around.view(np.int64))],
                    ["row", "first", "last", "suffix", "around"])

    return find


class SuffixArrays:
    """Sorted arrays of anchors, each of twice the batches of the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch's anchors (``suffix``); returns the suffixes that it repeats or holds twice."""
        array = self._sorted(batch.groupBy("suffix").agg(F.count("*").alias("n")))
        found = [array.where("n > 1").select("suffix")]
        found += [array.join(level, "suffix", "left_semi").select("suffix") for _, level in self.levels]
        repeated = common.store(reduce(DataFrame.unionByName, found), "repeated_passages")
        self.levels.append((1, array))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._sorted(a.unionByName(b).groupBy("suffix").agg(F.sum("n").alias("n")))))
        return repeated

    @staticmethod
    def _sorted(array: DataFrame) -> DataFrame:
        return common.store(array.sortWithinPartitions("suffix"), "repeated_passages")


def _cut_out(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = words.text_buffer(batch.column("text"))
            out = {"around": [], "group": [], "text": []}
            for r, runs in enumerate(batch.column("runs").to_pylist()):
                for run in runs:
                    out["around"].append(run["around"])
                    out["group"].append(run["group"])
                    out["text"].append(data[rows[r] + run["first"]:rows[r] + run["last"] + length].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out["around"], pa.int64()), pa.array(out["group"], pa.int64()), pa.array(out["text"], pa.binary())], list(out))

    return cut


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        """Runs of passages that start elsewhere in the group too, by the hash of their surroundings."""
        texts = table.column("text").to_pylist()
        sizes = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(sizes) - sizes
        hashes = []
        for lo in range(0, len(texts), 512):
            part = np.frombuffer(b"".join(texts[lo:lo + 512]), np.uint8)
            sums, own = _sums(part), sizes[lo:lo + 512] - length + 1
            starts = np.arange(own.sum()) + np.repeat(begins[lo:lo + 512] - begins[lo] - np.cumsum(own) + own, own)
            hashes.append(_hashes(sums, starts, starts + length))
        _, place, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        own = sizes - length + 1
        heads = np.cumsum(own) - own
        again = np.concatenate([times[place] > 1, [False]])
        edge = np.zeros(len(place) + 1, bool)
        edge[heads] = edge[-1] = True
        first = np.flatnonzero(again[:-1] & (edge[:-1] | ~np.roll(again, 1)[:-1]))
        last = np.flatnonzero(again[:-1] & (edge[1:] | ~again[1:]))
        owner = np.searchsorted(heads, first, "right") - 1
        return pa.table({"around": table.column("around").combine_chunks().take(pa.array(owner)), "a": first - heads[owner], "b": last - heads[owner]})

    return compare


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = words.text_buffer(batch.column("text"))
            removed, spans, digests, kept = [], [], [], []
            for r, runs in enumerate(batch.column("spans").to_pylist()):
                text = data[rows[r]:rows[r + 1]].tobytes()
                merged: list[list[int]] = []
                for a, b in sorted((x["first"], x["last"] + length) for x in runs or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(x for span in merged for x in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed.append(len(text) - len(rest))
                spans.append(len(merged))
                digests.append(hashlib.sha256(rest).hexdigest())
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove


def remove_repeated(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, batches: int = BATCHES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept`` (the other bytes; a cut may fall within a character). All texts are
    judged as they came in, so of equal passages none stays. Null texts are empty; texts shorter
    than ``length`` keep everything.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = common.store(texts.where(F.octet_length("text") >= length).select("row", "text").mapInArrow(
        _anchors(length, gram), "row long, first long, last long, suffix binary, around long"), "repeated_passages")
    arrays = SuffixArrays()
    repeated = [arrays.add(found.where(F.pmod("row", F.lit(batches)) == k)) for k in range(batches)]
    shared = reduce(DataFrame.unionByName, repeated).distinct()
    candidates = common.store(found.join(shared, "suffix").withColumn("group", F.xxhash64("suffix")).drop("suffix"), "repeated_passages")
    # Equal surroundings settle all passages of a run at once; one of each is compared with the others.
    kinds = common.cut(candidates.groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "group")).alias("one")))
    groups = max(1, -(-kinds.count() // GROUP))
    runs = kinds.select("one.row", F.struct("one.first", "one.last", "around", F.pmod("one.group", F.lit(groups)).alias("group")).alias("run")).groupBy("row").agg(F.collect_list("run").alias("runs"))
    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    one_each = texts.join(runs, "row").dropDuplicates(["row"]).select("doc_id", "text", "runs")
    compared = (one_each.mapInArrow(_cut_out(length), "around long, group long, text binary")
                .groupBy("group").applyInArrow(_compare(length), "around long, a long, b long"))
    single = candidates.join(compared.join(kinds.where("n = 1").select("around"), "around"), "around").select("row", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last"))
    whole = candidates.join(kinds.where("n > 1").select("around"), "around").select("row", "first", "last")
    spans = single.unionByName(whole).distinct().groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages; a character that a cut falls into becomes U+FFFD in ``kept_text``."""
    cleaned = remove_repeated(common.read_documents(spark, tables_dir))
    return cleaned.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
