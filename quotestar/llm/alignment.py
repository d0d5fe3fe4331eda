"""Links between the tokens that two tokenizers make of the same texts.

Tokens of either side cover the text's bytes, which a sparse matrix of tokens by bytes states: A for one
tokenizer, B for the other. A times the transpose of B then has an entry for each pair of tokens that
overlap, and its value is the number of shared bytes. Byte offsets at which tokens of both sides end cut a text
into groups; matrices of tokens by groups give, by the same product, the pairs that share a group.

How well two entries of the vocabularies match shows over the whole corpus: links are counted for each
pair of ids, and each text is told how common its own links are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.llm import common

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Characters that are encoded at a time. A longer text is cut before single spaces, where tokens of both sides end.
PART = 1 << 19
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Id pairs, the most frequent, whose counts every task holds; those of all others are joined.
FREQUENT = 1 << 20
#: Entries that a task gathers before it adds up their counts.
GATHERED = 1 << 23


class Matrix:
    """A sparse matrix by rows: row i has the columns ``columns[bounds[i]:bounds[i + 1]]``, ascending, and their values."""

    def __init__(self, bounds: np.ndarray, columns: np.ndarray, values: np.ndarray | None = None):
        self.bounds, self.columns = bounds, columns
        self.values = np.ones(len(columns), np.int64) if values is None else values

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> Matrix:
        """Row i covers the next ``sizes[i]`` columns."""
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return cls(bounds, np.arange(bounds[-1]))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def transpose(self, width: int) -> Matrix:
        order = np.argsort(self.columns, kind="stable")
        return Matrix(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), self.rows()[order], self.values[order])

    def __matmul__(self, other: Matrix) -> Matrix:
        """The product row by row: a row's entries each fetch a row of ``other``, and equal columns are added up."""
        sizes = np.diff(other.bounds)[self.columns]
        ends = np.cumsum(sizes)
        fetched = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.bounds[self.columns] - ends + sizes, sizes)
        rows, columns = np.repeat(self.rows(), sizes), other.columns[fetched]
        values = np.repeat(self.values, sizes) * other.values[fetched]
        if len(rows) and ((np.diff(rows) == 0) & (np.diff(columns) < 0)).any():
            order = np.lexsort((columns, rows))
            rows, columns, values = rows[order], columns[order], values[order]
        first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
        return Matrix(np.searchsorted(rows[first], np.arange(len(self.bounds))), columns[first], np.add.reduceat(values, first) if len(first) else values)


class Tokenizers:
    """The two encoders, and the bytes of all their entries; files travel to the tasks by value."""

    def __init__(self, ranks: bytes, model: bytes):
        self.files = ranks, model
        self._loaded = False

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """Read both vocabularies from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        files = []
        for name in (BYTE_RANKS, PIECES):
            with open(os.path.join(folder, name), "rb") as file:
                files.append(file.read())
        return cls(*files)

    def __getstate__(self) -> dict:
        return {"files": self.files, "_loaded": False}

    def load(self) -> Tokenizers:
        if not self._loaded:
            import sentencepiece
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.files[0].splitlines())}
            self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.b = sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
            entries = [b""] * (max(ranks.values()) + 1)
            for entry, i in ranks.items():
                entries[i] = entry
            pieces = [(self.b.is_byte(i), self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
            self.bytes = (pa.array(entries, pa.binary()), pa.array([bytes([int(p[3:5], 16)]) if raw else p.replace("▁", " ").encode() for raw, p in pieces], pa.binary()))
            self.sizes = [np.array([len(x.as_py()) for x in side], np.int64) for side in self.bytes]
            self.width = len(pieces)
            self.names = pa.array([f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"], pa.string())
            self._loaded = True
        return self


def _joined(entries: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries' text end to end, and the n + 1 offsets."""
    taken = entries.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), np.frombuffer(offsets, np.int32, len(ids) + 1)


class Aligned:
    """Tokens and links of several parts of texts, encoded together. ``good`` tells which parts both sides spell alike."""

    def __init__(self, parts: list[str], tokenizers: Tokenizers):
        t = tokenizers.load()
        texts = [" " + part for part in parts]
        ids = [t.a.encode_ordinary(x) for x in texts], t.b.encode(parts, num_threads=1)
        self.good = np.ones(len(parts), bool)
        flat = self._flat(ids)
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        if not all(np.array_equal(_joined(entries, own)[0], data) for entries, own in zip(t.bytes, flat, strict=True)):
            self.good[:] = [all(_joined(e, np.array(side[i], np.int32))[0].tobytes() == x.encode() for e, side in zip(t.bytes, ids, strict=True)) for i, x in enumerate(texts)]
            ids = [[own if good else [] for own, good in zip(side, self.good, strict=True)] for side in ids]
            flat = self._flat(ids)
        self.a, self.b = flat
        #: The n + 1 bounds of each part's tokens.
        self.of_a, self.of_b = (np.cumsum([0, *map(len, side)]) for side in ids)
        sizes = [size[own] for size, own in zip(t.sizes, flat, strict=True)]
        ends = [np.cumsum(x) for x in sizes]
        common_ends = np.intersect1d(*ends, assume_unique=True)
        self.n_groups = len(common_ends)
        #: The group of each token.
        self.group_a, self.group_b = (np.searchsorted(common_ends, x) for x in ends)
        self.overlaps = Matrix.of_runs(sizes[0]) @ Matrix.of_runs(sizes[1]).transpose(int(sizes[1].sum()))
        self.names = t.names

    @staticmethod
    def _flat(ids) -> list[np.ndarray]:
        return [np.fromiter(chain.from_iterable(side), np.int32, sum(map(len, side))) for side in ids]

    def shared_groups(self) -> Matrix:
        """Pairs of tokens that share a group."""
        a, b = (Matrix(np.arange(len(g) + 1), g) for g in (self.group_a, self.group_b))
        return a @ b.transpose(self.n_groups)

    def spelled(self) -> list[bytes]:
        """Each part's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        n = [np.bincount(g, minlength=self.n_groups) for g in (self.group_a, self.group_b)]
        after = np.cumsum(n[0]), np.cumsum(n[1])
        order = np.empty(len(self.a) + len(self.b), np.int64)
        last = [np.diff(g, append=-1) != 0 for g in (self.group_a, self.group_b)]
        order[np.arange(len(self.a)) + (after[1] - n[1])[self.group_a]] = self.a * 3 + last[0]
        order[np.arange(len(self.b)) + after[0][self.group_b]] = self.b * 3 + 2 * last[1]
        data, offsets = _joined(self.names, order)
        edges = offsets[self.of_a + self.of_b]
        return [data[lo:max(lo, hi - 1)].tobytes() for lo, hi in zip(edges[:-1], edges[1:], strict=True)]


def _parts(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts, with the text that each belongs to, about ``PART`` characters at a time."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while text and start <= len(text):
            cut = CUT.search(text, start + PART) if len(text) - start > PART else None
            end = cut.start() if cut else len(text)
            owners.append(i)
            parts.append(text[start:end])
            size, start = size + end - start, end + 1
            if size >= PART:
                yield owners, parts
                owners, parts, size = [], [], 0
            if not cut:
                break
    if parts:
        yield owners, parts


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string"
LINKS = "pairs array<long>, times array<int>"


def _align(tokenizers: Tokenizers):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": pa.int64()} | dict.fromkeys(("n_a", "n_b", "n_groups", "n_links", "n_group_links"), pa.int64())
                           | {"groups_sha256": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())})
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sums = np.zeros((5, len(texts)), np.int64)
            digests, pairs, bad = [None] * len(texts), [[] for _ in texts], set()
            for owners, parts in _parts(texts):
                x = Aligned(parts, tokenizers)
                codes = x.a[x.overlaps.rows()].astype(np.int64) * tokenizers.width + x.b[x.overlaps.columns]
                of_links = x.overlaps.bounds[x.of_a]
                group_a, group_b = (np.bincount(g, minlength=x.n_groups) for g in (x.group_a, x.group_b))
                shared = np.concatenate([[0], np.cumsum(group_a * group_b)])
                of_groups = np.append(x.group_a, x.n_groups)[x.of_a]
                np.add.at(sums, (slice(None), owners), [np.diff(x.of_a), np.diff(x.of_b), np.diff(of_groups), np.diff(of_links), np.diff(shared[of_groups])])
                for i, owner, text in zip(range(len(parts)), owners, x.spelled(), strict=True):
                    if not x.good[i]:
                        bad.add(owner)
                    elif digests[owner] is None:
                        digests[owner] = hashlib.sha256(text)
                    else:
                        digests[owner].update(b";" + text)
                    pairs[owner].append(codes[of_links[i]:of_links[i + 1]])
            counted = [np.unique(np.concatenate(found), return_counts=True) if found and i not in bad else (np.empty(0, np.int64),) * 2 for i, found in enumerate(pairs)]
            sums[:, list(bad)] = 0
            bounds = pa.array(np.cumsum([0, *(len(own) for own, _ in counted)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([c[k] for c in counted]) if counted else [], kind)) for k, kind in enumerate((pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, sums), pa.array([d.hexdigest() if d and i not in bad else "" for i, d in enumerate(digests)], pa.string()), *lists], schema=schema)

    return align


def _add_up(pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(place, np.concatenate(times)).astype(np.int64))], ["pair", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in the task's texts."""
    pairs, times, size = [], [], 0
    for batch in batches:
        pairs.append(batch.column("pairs").flatten().to_numpy())
        times.append(batch.column("times").flatten().to_numpy())
        size += len(pairs[-1])
        if size > GATHERED:
            done = _add_up(pairs, times)
            if done.num_rows > GATHERED // 2:
                yield done
                pairs, times, size = [], [], 0
            else:
                pairs, times, size = [done.column("pair").to_numpy()], [done.column("n").to_numpy()], done.num_rows
    if pairs:
        yield _add_up(pairs, times)


def _look_up(frequent):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the counts of frequent pairs; the others stay lists, to be joined."""
        known, counts, best = frequent.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            bounds = batch.column("pairs").offsets.to_numpy() - batch.column("pairs").offsets[0].as_py()
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.concatenate([[0], np.cumsum(np.where(found, times * (x[place] if len(known) else 0), 0))]) for x in (best.astype(np.int64), counts)]
            rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[bounds], pa.int32())
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("pairs", "times")}
            columns |= {name: pa.array(np.diff(x[bounds])) for name, x in zip(("n_best", "count_sum"), sums, strict=True)}
            columns |= {"pairs": pa.ListArray.from_arrays(rest, pa.array(pairs[~found])), "times": pa.ListArray.from_arrays(rest, pa.array(times[~found]))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return look_up


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, ``most`` at most, sorted, with their counts and whether they are their id's best."""
    level = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    table = (counts.where(level >= least) if least is not None else counts.limit(0)).select("pair", "n", "best").toArrow().sort_by("pair")
    return tuple(table.column(c).to_numpy() for c in ("pair", "n", "best"))


def align(documents: DataFrame, tokenizers: Tokenizers, frequent: int = FREQUENT) -> DataFrame:
    """Align both tokenizers' tokens on each text, and tell how common each text's links are in all texts.

    Takes ``doc_id`` and ``text``; returns a row for each input row with the numbers of tokens (``n_a``, ``n_b``), groups
    (``n_groups``), overlap links (``n_links``) and links within groups (``n_group_links``). A pair of ids counts as often as
    tokens with these ids overlap: ``count_sum`` adds the counts over the text's links, and ``n_best`` is the number of
    links to the first side's id that the second side's id is linked with most often. ``groups_sha256`` is a hash of all groups.
    Texts that are null, empty, or that one side doesn't spell back byte by byte have no tokens: zeros and an
    empty hash. Very long texts are encoded in parts, with the same result. Repeated rows count each time.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = common.store(texts.mapInArrow(_align(tokenizers.load()), f"{ALIGNED}, {LINKS}").withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = aligned.select("pairs", "times").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = Window.partitionBy(F.col("pair") % tokenizers.width)
    counts = common.store(counts.withColumn("best", F.col("n") == F.max("n").over(second)), "alignment")
    known = spark.sparkContext.broadcast(_frequent(counts, frequent))
    looked_up = common.store(aligned.mapInArrow(_look_up(known), f"{ALIGNED}, row long, n_best long, count_sum long, {LINKS}"), "alignment")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    rare = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    return looked_up.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def run_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align(common.read_documents(spark, tables_dir), Tokenizers.read())
