"""Language of documents by nearest centroid.

A text is a vector of byte trigrams (of its lower-cased letters), weighted by TF-IDF and scaled to
length one. Every language is learned as several centroids, found by clustering its sample, since
lists, prose and headlines of one language differ. A text gets the language of the centroid with the
highest cosine; if even that one is farther away than nearly all texts it was learned from, the
text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common, words

GRAMS = 4096
#: Documents that a language is learned from, at most about so many.
SAMPLE = 1000
CENTROIDS = 4
UNKNOWN = "und"

#: Bytes of letters stay (those beyond ASCII too); any other byte counts as a space.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # centroid x gram, of length one
    idf: np.ndarray
    reach: np.ndarray  # lowest cosine at which a centroid accepts a text
    sharpness: float = 25.0


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed byte-trigram counts of each text."""
    data, rows = words.text_buffer(pc.utf8_lower(texts))
    for lo, hi in zip(rows[:-1], rows[1:], strict=True):
        counts = np.zeros(GRAMS, np.int64)
        for start in range(lo, hi - 2, words.PIECE):
            x = _LETTER[data[start:min(start + words.PIECE + 2, hi)]]
            grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
            grams = grams[(x[1:-1] != 32) & ((x[:-2] != 32) | (x[2:] != 32))]
            counts += np.bincount(grams >> np.uint32(20), minlength=GRAMS)
        yield counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    found = np.log1p(counts).astype(np.float32) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are texts far from one another."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, 1)
        sums = np.stack([vectors[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``sample`` documents a language, drawn by ``doc_id``.

    Rows without text or language teach nothing; with no rows left, no language is known.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = {r["lang"]: min(1.0, sample / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((0, GRAMS), np.float32), np.ones(GRAMS, np.float32), np.zeros(0))
    drawn = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.minimum(c, 65535).astype(np.uint16).tobytes() for c in gram_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "counts"])

    taught = (labelled.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < drawn * 1_000_000)
              .select("lang", "text").mapInArrow(counts, "lang string, counts binary").toArrow())
    names = np.array(taught.column("lang").to_pylist(), object)
    seen = np.array([np.frombuffer(x, np.uint16) for x in taught.column("counts").to_pylist()]).reshape(-1, GRAMS)
    idf = (np.log((1 + len(seen)) / (1 + (seen > 0).sum(0))) + 1).astype(np.float32)
    vectors = _vectors(seen, idf)
    languages, centres, reach = [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        found = _cluster(own, centroids)
        best = own @ found.T
        for c in range(len(found)):
            near = best[np.argmax(best, 1) == c, c]
            languages.append(str(name))
            centres.append(found[c])
            reach.append(float(np.quantile(near, 0.01)) * 0.5 if len(near) else 1.0)
    return LanguageModel(languages, np.array(centres, np.float32), idf, np.array(reach))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column.

    Texts that are null or have no letter are ``und`` with score 0. A rejected text still carries
    its nearest language; the score is that language's share of all languages' closeness.
    """
    names = sorted(set(model.languages))
    member = np.array([[x == name for x in model.languages] for name in names], bool)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, far = [], [], []
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        for lo in range(0, len(texts), 256):
            part = texts.slice(lo, 256)
            if not names:
                break
            close = _vectors(np.array(list(gram_counts(part))), model.idf) @ model.centroids.T
            best = np.array([np.where(m, close, -1).max(1) for m in member]).T
            top, at = np.argmax(best, 1), np.argmax(close, 1)
            weight = np.exp(model.sharpness * (best - best.max(1, keepdims=True)))
            langs += [names[k] for k in top]
            scores += (1 / weight.sum(1)).tolist()
            far += (close.max(1) < model.reach[at]).tolist()
        known = [ok and bool(names) for ok in letters]
        return pa.StructArray.from_arrays([
            pa.array([x if ok else UNKNOWN for x, ok in zip(langs or [UNKNOWN] * len(texts), known, strict=True)], pa.string()),
            pa.array([x if ok else 0.0 for x, ok in zip(scores or [0.0] * len(texts), known, strict=True)], pa.float64()),
            pa.array([x or not ok for x, ok in zip(far or [True] * len(texts), known, strict=True)], pa.bool_())], ["lang", "score", "rejected"])

    return nearest(text)


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    documents = common.read_documents(spark, tables_dir)
    held_out = common.bucket_of("doc_id", 3) == 1
    model = fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.rejected").alias("rejected"))
