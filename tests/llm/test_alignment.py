"""Token links against loops over tokens and bytes."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from quotestar.llm import alignment

tokenizers_lib = pytest.importorskip("tokenizers")


def expected(rows):
    """Every pair of tokens is tried; the first side is encoded by another library."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers_lib.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    entries = alignment.Tokenizers.read().load().bytes
    texts, counts = [], Counter()
    for doc, text in rows:
        ids = ([], []) if not text else (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text))
        spelled = [[entries[k][i].as_py() for i in own] for k, own in enumerate(ids)]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            ids, spelled = ([], []), ([], [])
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelled]
        a, b = (list(zip([0, *e[:-1]], e, own, strict=True)) if own else [] for e, own in zip(ends, ids, strict=True))
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([x[2] for x in side if low < x[1] <= end] for side in (a, b)))
            low = end
        counts.update(links)
        texts.append((doc, a, b, groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = Counter()
    for doc, a, b, groups, links in texts:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[(doc, len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if a else "")] += 1
    return out


ODD = [(1, "Hello world"), (1, "Hello world"), (2, None), (3, ""), (None, "no id"), (4, " \n\t  x  "), (5, "▁ is lost"), (6, "<s>a</s><|endoftext|><0x0A>"),
       (7, "\U0001f600\U0001f468‍\U0001f469 你好 สวัสดี naïve"), (8, "\x00\x01"), (9, "a b " * 40), (10, "x" * 300)]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 20])
def test_odd_texts(spark, frequent, monkeypatch):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(d, t, 0) for d, t in ODD], "doc_id long, text string, n_a int")
    assert Counter(map(tuple, alignment.align(docs, alignment.Tokenizers.read(), frequent).collect())) == expected(ODD)


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    tokenizers = alignment.Tokenizers.read()
    text = "It's  a 'test' of  cuts, nº 5 你 好\n and\tso on. " * 20
    whole = alignment.Aligned([text], tokenizers)
    monkeypatch.setattr(alignment, "PART", 7)
    parts = [p for _, own in alignment._parts([text]) for p in own]
    cut = alignment.Aligned(parts, tokenizers)
    assert len(parts) > 50 and " ".join(parts) == text
    assert whole.a.tolist() == cut.a.tolist() and whole.b.tolist() == cut.b.tolist()
    assert b";".join(cut.spelled()) == whole.spelled()[0]


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    dense = [rng.integers(0, 3, shape) * (rng.random(shape) < 0.4) for shape in ((9, 14), (14, 11))]
    a, b = (alignment.Matrix(np.concatenate([[0], np.cumsum((x != 0).sum(1))]), np.nonzero(x)[1], x[np.nonzero(x)]) for x in dense)
    c = a @ b
    got = np.zeros((9, 11), np.int64)
    got[c.rows(), c.columns] = c.values
    assert (got == dense[0] @ dense[1]).all()


def test_shared_groups():
    x = alignment.Aligned(["unbelievable สวัส"], alignment.Tokenizers.read())
    pairs = x.shared_groups()
    assert {*zip(pairs.rows().tolist(), pairs.columns.tolist(), strict=True)} == {(i, j) for i, g in enumerate(x.group_a) for j, h in enumerate(x.group_b) if g == h}


def test_tables_and_empty_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("length(text) < 3000").collect()][:60]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizers = alignment.Tokenizers.read()
    assert Counter(map(tuple, alignment.align(docs, tokenizers).collect())) == expected(rows)
    assert alignment.align(docs.limit(0), tokenizers).count() == 0
