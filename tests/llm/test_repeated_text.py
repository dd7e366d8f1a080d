"""Removal of repeated passages, against searches that compare every pair of windows."""

import random
from collections import Counter

import pytest

from trendlake.llm.substring_dedup import without_repeated_passages
from trendlake.llm.suffix_dedup import suffix_order, without_repeated_strings

SCHEMA = "doc_id long, text string, anchor string, doc string"


def _corpus(seed):
    rng = random.Random(seed)
    words = ["a", "bb", "c,", "déf", "x\x00y", "longer"]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(3)]
    texts = []
    for _ in range(40):
        parts = [" ".join(rng.choices(words, k=rng.randrange(25))) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(passages))
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    texts += [texts[0], texts[0], None, "", " \n ", "a", "ab " * 300, "ab " * 100, "é" * 200]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], None, "y"), (5, texts[6], None, "y")]


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("hot", [20_000, 2])
def test_passages_of_earlier_documents_go(spark, hot):
    rows = _corpus(1)
    first = {}
    for doc, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 9):
            key = tuple(words[i : i + 10])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    expected = []
    for doc, text, *_ in rows:
        words = _words(text)
        gone = {i + j for i in range(len(words) - 9) if first[tuple(words[i : i + 10])] < (float("inf") if doc is None else doc) for j in range(10)}
        expected.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    out = without_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=10, hot=hot).collect()
    assert Counter(map(tuple, out)) == Counter(expected)
    assert sum(x[2] for x in expected) > 500


@pytest.mark.parametrize("hot", [20_000, 2])
def test_strings_that_occur_twice_go(spark, hot):
    rows = _corpus(2)
    size = 48
    count = Counter((t or "").encode()[i : i + size] for _, t, *_ in rows for i in range(len((t or "").encode()) - size + 1))
    expected = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = {i + j for i in range(len(data) - size + 1) if count[data[i : i + size]] > 1 for j in range(size)}
        runs = sum(i not in gone or i - 1 not in gone for i in gone)
        expected.append((doc, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    out = without_repeated_strings(spark.createDataFrame(rows, SCHEMA), length=size, hot=hot).collect()
    assert Counter((*x[:4], bytes(x[4])) for x in map(tuple, out)) == Counter(expected)
    assert sum(x[2] for x in expected) > 1000


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_repeated_passages(docs).count() == without_repeated_strings(docs).count() == 0


def test_suffix_order_sorts_and_counts_common_prefixes():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"\0ab", k=rng.randrange(8))) + b"b" * rng.randrange(60) + bytes(rng.choices(b"ab", k=3)) for _ in range(300)] + [b"", b"", b"a"]
    rank, shared = suffix_order(texts)
    in_order = [t for _, t in sorted(zip(rank.tolist(), texts, strict=True))]
    assert in_order == sorted(texts)
    for a, b, n in zip(in_order, in_order[1:], shared[1:], strict=False):
        assert a[:n] == b[:n] and (a[n : n + 1] != b[n : n + 1] or a == b)
