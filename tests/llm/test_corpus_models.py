"""Learned corpus operators by held-out accuracy on small landed tables, and on odd rows made up here."""

import os

import pytest
from pyspark.sql import functions as F

from quotestar.llm import language, language_model, quality_model


def test_languages_of_held_out_documents(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = language.run_languages(spark, sf01).where("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    found = quality_model.run_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_odd_texts_have_defined_results(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !!", None), (4, "the cat sat", "en"), (5, "le chat est", "fr")], "doc_id long, text string, lang string")
    got = rows.select("doc_id", language.predict(F.col("text"), language.fit(rows)).alias("p")).collect()
    assert [r["p"]["lang"] for r in got] == ["und", "und", "und", "en", "fr"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.good_documents(rows, labels).count() == 5


def test_every_subword_is_scored_once_and_probabilities_add_up():
    import numpy as np

    model = language_model.AttentionModel(50)
    ids, sizes = np.arange(30, dtype=np.int32), np.array([0, 8, 22])
    inputs, targets, paths, first, text = language_model.blocks(ids, sizes, 49, np.zeros(30), np.zeros(3))
    assert sorted(targets[targets >= 0]) == sorted([*range(30), 49, 49, 49]) and list(np.bincount(text)) == [1, 2, 3]
    whole = np.zeros(len(inputs) * language_model.BLOCK)
    for k in range(50):
        whole += 10 ** model.log10(inputs, np.full_like(targets, k), np.full(paths.shape, 1 / 50, np.float32), first).reshape(-1)
    assert whole == pytest.approx(1, abs=1e-3)


def test_the_model_learns_from_every_training_document(spark):
    import base64

    import numpy as np

    subwords = language_model.Subwords(b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256)))
    taught = spark.range(400, numPartitions=4).selectExpr("'the cat sat on the mat' AS text")
    words = np.empty(0, np.uint64), np.empty(0), subwords.encode([]), 400
    start = language_model.AttentionModel(257)
    inputs, targets, paths, first = language_model.lessons(taught.limit(8).toArrow().column("text").combine_chunks(), subwords, *words)
    before = start.log10(inputs, targets, paths, first).sum()
    learned = language_model.learn_from_all(taught, start, subwords, *words)
    after = learned.log10(inputs, targets, paths, first).sum()
    assert after > before / 2
    assert np.array_equal(language_model.learn_from_all(taught, start, subwords, *words).parts, learned.parts)
    documents = taught.selectExpr("monotonically_increasing_id() AS doc_id", "text", "false AS held_out")
    unstarted = language_model.score_documents(documents, subwords, sample=0).agg(F.avg("score")).first()[0]
    assert unstarted > -25  # a model that has learned nothing gives about -35


def test_slopes_are_right_and_in_single_precision():
    import numpy as np

    random = np.random.default_rng(3)
    model = language_model.AttentionModel(50)
    model.parts = random.dirichlet(np.ones(50), language_model.PARTS).T.astype(np.float32)
    blocks = language_model.blocks(random.integers(0, 49, 60).astype(np.int32), np.array([35, 25]), 49, np.full(60, 0.1), np.full(2, 0.1))[:4]
    slopes, shares, _ = model.gradients(*blocks)
    assert {shares.dtype, *(slope.dtype for slope in slopes.values())} == {np.dtype(np.float32)}
    for name, slope in slopes.items():
        way, weights = slope / np.linalg.norm(slope), model.weights[name]
        means = []
        for step in (0.01, -0.01):
            model.weights[name] = weights + np.float32(step) * way
            means.append(model.gradients(*blocks)[2])
        model.weights[name] = weights
        assert (means[0] - means[1]) / 0.02 == pytest.approx(np.linalg.norm(slope), rel=0.05, abs=1e-4)


def test_known_words_are_spelled_as_new_ones():
    import base64

    import numpy as np

    subwords = language_model.Subwords(b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256)))
    keys, found = np.array([3, 5, 9], np.uint64), np.array([9, 4, 3, 10], np.uint64)
    got = subwords.spell(found, ["mat", "a", "cat", "sits"], keys, subwords.encode(["cat", "dog", "mat"]))
    assert [x.tolist() for x in got] == [x.tolist() for x in subwords.encode(["mat", "a", "cat", "sits"])]
