"""Benchmark overlaps against a comparison at every place of every text."""

import random
import re

from trendlake.llm.decontamination import benchmark_overlaps, without_benchmark


def _tokens(text):
    return re.findall(r"\w+", (text or "").lower())


def _overlaps(item, text):
    width = min(13, len(item))
    for place in range(-len(item) + 1, len(text)):
        equal = [0 <= place + i < len(text) and text[place + i] == token for i, token in enumerate(item)]
        if any(sum(equal[i : i + width]) >= (11 if width == 13 else width) for i in range(len(item) - width + 1)):
            return True
    return False


def test_replaced_words_do_not_hide_a_passage(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["é", "the"] * 10
    items = [[rng.choice(words) for _ in range(n)] for n in (8, 13, 30, 40, 40)]  # the first is too short to match unless whole
    texts = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        if i % 2:
            item = rng.choice(items)
            start = rng.randrange(max(1, len(item) - 15))
            part = [w if rng.random() > 0.12 else "other" for w in item[start : start + rng.randrange(9, 40)]]
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        texts.append(rng.choice([" ", ", ", "\n"]).join(text).title())
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[1], 0), (None, " ".join(items[3]), 0), (200, None, 0), (201, "w1 " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(x), "b") for i, x in enumerate(items)] + [(9, None, "b"), (10, "the", "b"), (None, "", "b")], "item_id long, text string, doc_id string")
    expected = sorted(str((doc, i)) for doc, text, _ in rows if doc != 201 for i, item in enumerate(items) if _overlaps(item, _tokens(text)))
    out = benchmark_overlaps(docs, benchmark).collect()
    assert sorted(str((r["doc"] if r["doc"] < 1 << 62 else None, r["item_id"])) for r in out) == expected
    assert len(expected) > 40
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    leaks = {(r["doc"], r["text_hash"]) for r in out}
    assert clean.count() == len(rows) - len(leaks)
    assert without_benchmark(docs.limit(0), benchmark).count() == 0
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "What is the capital of France?", 2: "法国的首都是哪里？它有多少人口？", 3: "Paris", 4: "name four red birds", 5: "Paris", 6: "!?"}
    texts = {
        1: "He asked: what is the capital of france, and left.",
        2: "问题：法国的首都是哪里？它有多少人口？答案在后面。",
        3: "Paris is a city. What is the capital of Spain?",
        4: "paris!",
        5: "name four. Red birds name four red",
        6: "Name four red birds",
        7: "法国的首都有多少人口",
        8: "?!",
    }
    docs = spark.createDataFrame([*texts.items(), (9, None)], "doc_id long, text string")
    out = benchmark_overlaps(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r["doc"], r["item_id"], r["position"], r["n_equal"]) for r in out) == [(1, 1, 2, 6), (2, 2, 2, 14), (4, 3, 0, 1), (4, 5, 0, 1), (5, 4, 0, 4), (6, 4, 0, 4)]
