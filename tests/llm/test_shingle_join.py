"""The similarity join against a comparison of all pairs."""

import os
import random
import re
from collections import Counter

import pytest

from quotestar.llm import shingle_join


def shingles(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(rows, percent=80):
    sets = [(d, shingles(t)) for d, t in rows]
    root = {d: d for d, _ in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    inverted = {}
    for i, (_, s) in enumerate(sets):
        for x in s:
            inverted.setdefault(x, []).append(i)
    for i, (d, s) in enumerate(sets):
        if d is None:
            continue
        for j, n in Counter(j for x in s for j in inverted[x] if j < i).items():
            e = sets[j][0]
            if e is not None and 100 * n >= percent * (len(s) + len(sets[j][1]) - n):
                a, b = sorted((top(d), top(e)))
                root[b] = a
    return Counter((d, len(s), top(d) if d is not None else None) for d, s in sets)


def got(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_shingles string")
    return Counter(map(tuple, shingle_join.similar_documents(docs).collect()))


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_edited_copies_of_all_sizes(spark):
    """Texts made up for the test: copies at, above and below the threshold, with a passage that all share."""
    rng, rows = random.Random(3), []
    passage = [f"common{i}" for i in range(40)]
    for size in [5, 6, 8, 9, 10, 12, 14, 17, 20, 25, 31, 33, 40, 60, 64, 70, 100, 130, 260, 700]:
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size)] + passage * (rng.random() < 0.5)
            rows += [(len(rows) + k, edited(base, rng.randrange(1 + len(base) // 30 + 1), rng)) for k in range(4)]
            rows.append((len(rows), " ".join(base[:int(len(base) * rng.uniform(0.78, 1))])))
    assert got(spark, rows) == expected(rows)


def test_large_group_of_near_copies(spark):
    """Made-up copies of one text, of which many are only connected by others."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, edited(base, rng.randrange(7), rng)) for i in range(250)]
    assert got(spark, rows) == expected(rows)


def test_variants_of_a_template(spark):
    """Made-up texts that have a template in common, of which few are similar."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(130)]
    rows = [(i, edited(base, rng.choice([1, 2, 6, 8, 12]), rng)) for i in range(300)]
    assert got(spark, rows) == expected(rows)
    rows = [(i % 280, text) for i, text in rows]  # some ids have two texts
    assert {(r[0], r[2]) for r in got(spark, rows)} == {(r[0], r[2]) for r in expected(rows)}


def test_odd_texts(spark):
    """Texts made up for the test."""
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One word"), (5, "one WORD"), (6, "É é"), (7, "é é"), (8, "a b c d e"), (8, "f g h i j"), (9, "F g h i J"),
            (None, "a b c d e"), (10, "a b c d e"), (11, "x " * 20000), (12, "x " * 20001)]
    found = got(spark, rows)
    assert {(r[0], r[2]) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (8, 8), (9, 8), (10, 8), (11, 11), (12, 11), (None, None)}
    assert got(spark, []) == Counter()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, shingle_join.run_similar_documents(spark, tables).collect())) == expected(rows)
