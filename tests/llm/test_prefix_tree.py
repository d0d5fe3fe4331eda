"""The tree of conversation beginnings against a plain in-memory version."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest

from quotestar.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows):
    """Conversations rebuilt and counted with dictionaries."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        turns = (*own.get(c - c % 100, [])[:h], *own[c][h:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def got(spark, rows):
    turns = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)  # a further column with a clashing name
    return Counter(map(tuple, prefix_tree.prefix_tree(*prefix_tree.branched(turns)).collect()))


def test_odd_conversations(spark):
    """Chat turns made up for the test: nulls, repeated rows, equal turn numbers, missing leaders, a long text."""
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} {c % 3}") for c in range(95, 320, 3) for t in range(c % 8)]
    rows += [(100, None, "user", "first"), (100, 0, "user", "b"), (100, 0, "user", "a"), (100, 0, "user", "a"), (200, 1, None, None)]
    rows += [(205, 0, "user", "\U0001f600" * 5000), (206, 0, "user", ""), (None, 0, "user", "of no conversation"), (7, 0, "user", "alone")]
    assert got(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert got(spark, []) == Counter()


def test_hot_beginnings_and_shards(spark, monkeypatch):
    """Made-up turns: most conversations start alike, so the tree is cut at several depths."""
    monkeypatch.setattr(prefix_tree, "SHARD", 5)
    monkeypatch.setattr(prefix_tree, "STRETCH", 3)
    rows = [(c, t, "user", "same" if t < c % 5 or c % 3 else str(c % 11)) for c in range(400) for t in range(4 + c % 7)]
    assert got(spark, rows) == expected(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert Counter(map(tuple, prefix_tree.run_prefix_tree(spark, tables).collect())) == expected(rows)


def test_spilling_queue():
    queue = prefix_tree.SpillingQueue(limit=3)
    items = [((i * 7 % 10,), i) for i in range(40)]
    for item in items:
        queue.push(item)
    assert [x for key in range(10) for x in sorted(queue.pop_equal((key,)))] == sorted(items)
