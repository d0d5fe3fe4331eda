"""Quality of documents, learned from trusted good documents and unlabelled web text.

Bad documents come in ever new kinds, so none are trusted as examples. Positive-unlabelled learning
estimates the risk on bad documents as the risk on unlabelled text less the share that good ones
have in it. That difference can't be negative in truth; where a flexible model makes it clearly
negative it is over-fitting, and the step goes the other way. The share of good documents, the class prior, is
estimated from the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common, words
from quotestar.sources.tables import table_path

#: Documents that the model is fitted on, at most about so many of each kind.
SAMPLE = 12_000
#: Byte classes counted as shares of a text: characters in a class count together.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "#*$%&", "|<>", "'\"()-", "@/\\_=+~^[]{}"]
LAGS = (1, 2, 3, 5, 8)
FEATURES = len(CLASSES) + len(LAGS) + 5

_class_of = np.full(256, len(CLASSES), np.int64)
for _k, _characters in enumerate(CLASSES):
    _class_of[list(_characters.encode())] = _k


def features(texts: pa.Array) -> np.ndarray:
    """What each text is made of: shares of byte classes, word lengths and repeats, and its size."""
    data, rows = words.text_buffer(texts)
    n, kinds = len(rows) - 1, len(CLASSES) + 1
    made = np.zeros((n, kinds))
    for lo in range(int(rows[0]), int(rows[-1]), words.PIECE):
        hi = min(lo + words.PIECE, int(rows[-1]))
        first, last = np.searchsorted(rows, (lo, hi - 1), "right") - 1
        sizes = np.diff(np.clip(rows[first:last + 2], lo, hi))
        owner = np.repeat(np.arange(last - first + 1) * kinds, sizes)
        made[first:last + 1] += np.bincount(owner + _class_of[data[lo:hi]], minlength=(last - first + 1) * kinds).reshape(-1, kinds)
    hashes, bounds = words.hash_words(texts)
    counts = np.diff(bounds)
    total = np.maximum(made.sum(1), 1)
    owner = np.repeat(np.arange(n), counts)
    repeats = []
    for lag in LAGS:
        same = (hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag])
        repeats.append(np.bincount(owner[lag:][same], minlength=n) / np.maximum(counts, 1))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]) / np.maximum(counts, 1) ** 0.9
    return np.column_stack([made / total[:, None], *repeats, distinct, np.log1p(counts), np.log1p(total / np.maximum(counts, 1)), counts == 0]).astype(np.float32)


class QualityModel:
    """A network of one hidden layer over scaled features; its output is a probability."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, layers: list[np.ndarray]):
        self.mean, self.scale, self.layers = mean, scale, layers

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w, b, v, c = self.layers
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ w + b)
        return x, hidden, hidden @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(x)[2][:, 0]))


def fit_nonnegative(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, hidden: int = 24, batch: int = 2048,
                    tolerance: float = 0.05, seed: int = 3) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss (Adam, mini-batches).

    ``tolerance`` is how far below zero a batch may put the risk on bad documents by chance.
    """
    random = np.random.default_rng(seed)
    both = np.vstack([good, unlabelled])
    width = both.shape[1]
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, 0.1, (hidden, 1)), np.zeros(1)])
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in model.layers]
    for step in range(1, steps + 1):
        p, u = (x[random.integers(0, len(x), batch)] for x in (good, unlabelled))
        x, h, z = model._forward(np.vstack([p, u]))
        chance = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.vstack([-prior * chance[:batch], chance[batch:]]) / batch  # of the risk on bad documents
        slope = slope + np.vstack([prior * (chance[:batch] - 1), np.zeros((batch, 1))]) / batch if bad_risk >= -tolerance else -slope
        back = slope @ model.layers[2].T * (1 - h * h)
        for k, g in enumerate((x.T @ back, back.sum(0), h.T @ slope, slope.sum(0))):
            g = g + 1e-4 * model.layers[k]
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            model.layers[k] = model.layers[k] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, quality)``.

    Good documents are those labelled 1; all documents serve as unlabelled text; the prior is the
    share of 1 among the labels. Samples are drawn by id. Without good documents or without any text
    there is nothing to learn, and every document is taken as good.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total, positive = known.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    count = documents.count()
    if not positive or not count:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros((1, 1)), np.full(1, 3.0)])

    def collected(rows: DataFrame, of: int, name: str) -> np.ndarray:
        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())], ["x"])

        drawn = rows.where(F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(1_000_000)) < min(1.0, sample / of) * 1_000_000)
        found = drawn.select("text").mapInArrow(measured, "x binary").toArrow().column("x").to_pylist()
        return np.array([np.frombuffer(x, np.float32) for x in found]).reshape(-1, FEATURES)

    good = known.where((F.col("quality") == 1) & (F.pmod(F.xxhash64(F.lit("good"), "doc_id"), F.lit(1_000_000)) < min(1.0, sample / positive) * 1_000_000))
    trusted = collected(documents.join(F.broadcast(good.select("doc_id")), "doc_id", "left_semi"), 1, "good")
    unlabelled = collected(documents, count, "web")
    if not len(trusted) or not len(unlabelled):
        return fit(documents.limit(0), labels)
    return fit_nonnegative(trusted.astype(np.float64), unlabelled.astype(np.float64), min(positive / total, 0.98))


def score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is a good one; null and empty texts are scored as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts).astype(np.float64)), pa.float64())

    return scored(text)


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""
    model = fit(documents.select("doc_id", "text"), labels)
    return documents.where(score(F.col("text"), model) >= least)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out from learning."""
    documents = common.read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = common.bucket_of("doc_id", 5) == 0
    model = fit(documents.where(~held_out).select("doc_id", "text"), labels.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
