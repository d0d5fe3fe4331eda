"""Corpus operators against brute force on small rows. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from quotestar.llm import common, mixing, near_duplicates, quality_rules, repeated_passages, sharding

SCHEMA = "doc_id long, text string, source string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, shared passages, and odd rows: null, empty, blank, one word, repeated."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    docs = [" ".join(word() for _ in range(rng.randint(20, 200))) for _ in range(25)]
    for base in docs[:6]:
        docs.append(base)
        changed = base.split()
        changed[len(changed) // 2] = "changed"
        docs.append(" ".join(changed))
    docs += [docs[7] + "\n" + docs[8], "x " + docs[8][:600], None, "", " \t\n", "one", "One", "a b c d", "é" * 900]
    return docs


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(documents, 85, block=4).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_repeated_passages_equal_every_start(documents, texts):
    data = [(t or "").encode() for t in [*texts, texts[0]]]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    want = {}
    for k, t in enumerate(data[:-1]):
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        rest = bytes(x for x, g in zip(t, gone) if not g)
        want[k] = (len(t), sum(gone), hashlib.sha256(rest).hexdigest())
    rows = repeated_passages.remove_repeated(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in rows} == want


def test_mix_and_shards_keep_their_bounds(documents):
    sized = documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix(sized, block=8, shard_words=500).collect()
    targets = {r["source"]: r["target"] for r in rows}
    assert len(rows) == documents.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source, target in targets.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, abs=20)
    placed = sharding.assign_shards(documents, 7, ["doc_id"]).collect()
    counts = Counter(r["shard"] for r in placed)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in placed) == [(s, k) for s in range(7) for k in range(counts[s])]


def test_apportionment_gives_seats_one_by_one():
    weights, held = [53.0, 24.0, 23.0, 0.0, 1.0], [0] * 5
    for _ in range(57):
        best = max(range(5), key=lambda k: (weights[k] / (2 * held[k] + 1), -k))
        held[best] += 1
    assert mixing.apportion(weights, 57) == held


def test_rule_measures_equal_plain_counts(documents, texts):
    def repeats(words):
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)})

    extra = documents.sparkSession.createDataFrame([(100, "a b c a b c a b c x\nq|\nq|\n\n"), (101, None)], "doc_id long, text string")
    rows = quality_rules.measure(documents.select("doc_id", "text").unionByName(extra)).collect()
    for r in rows:
        words = (r["text"] or "").split()
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), repeats(words))
    assert next((r["n_symbols"], r["n_dup_lines"]) for r in rows if r["doc_id"] == 100) == (2, 1)


def test_components_of_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    assert {tuple(r) for r in common.components(chain).collect()} == {(i, 0 if i <= 20 else 21) for i in range(41)}


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert sharding.assign_shards(none, 3, ["doc_id"]).count() == 0
    assert mixing.mixed_documents(none).count() == 0
