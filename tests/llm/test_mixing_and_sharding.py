"""Source mixes and shards, checked against their quotas worked out row by row."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trendlake.llm.mixing import mixed_to_targets
from trendlake.llm.sharding import balanced_shards


def _docs(spark, n=600):
    rng = random.Random(5)
    sources = ["a"] * 200 + ["b", "ç", "d", None, ""] * 40
    rows = [(i, rng.choice(sources), " ".join(["w"] * rng.randrange(60)), 1, "x") for i in range(n)]
    rows += [rows[7], rows[7], (None, "a", "one two", 1, None), (n, "empty", None, 1, None), (n + 1, "b", "w " * 3000, 1, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, size int, row string")


def test_mix_meets_its_targets(spark):
    rows, docs = _docs(spark)
    out = mixed_to_targets(docs).collect()
    assert len(out) == len(rows)
    size, largest = Counter(), Counter()
    for _, source, text, *_ in rows:
        words = len((text or "").split())
        size[source] += words
        largest[source] = max(largest[source], words)
    names = sorted(size, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in out:
        assert r["source_size"] == size[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    for s in names:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1, s
    assert sorted(map(str, out)) == sorted(map(str, mixed_to_targets(docs.repartition(5)).collect()))


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = [f"t{i}" for i in range(300)] + [f"pair{i // 2}" for i in range(200)] + [f"five{i // 5}" for i in range(100)] + ["hot"] * 300 + [None] * 7
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i // 2, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    out = balanced_shards(docs, F.xxhash64("text"), shards=8).collect()
    assert Counter(r["text"] for r in out) == Counter(texts)
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards_of = defaultdict(set)
    for r in out:
        shards_of[r["text"]].add(r["shard"])
    together = [len(s) == 1 for t, s in shards_of.items() if t and t.startswith(("pair", "five"))]
    assert sum(together) > 0.9 * len(together)


def test_a_group_larger_than_a_shard_leaves_the_others_whole(spark):
    texts = ["hot"] * 1200 + [f"large{i}" for i in range(10) for _ in range(150 + 10 * i)] + [f"pair{i // 2}" for i in range(400)] + [f"t{i}" for i in range(455)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = balanced_shards(docs, F.xxhash64("text"), shards=8).collect()
    assert len(out) == len(texts)
    sizes = Counter(r["shard"] for r in out)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    places = Counter(text for text, _ in {(r["text"], r["shard"]) for r in out})
    assert [text for text, n in places.items() if n > 1] == ["hot"]


def test_propagation_brings_linked_rows_together(spark):
    rng = random.Random(8)
    rows = [(i, f"pair{i // 2}" if i < 400 else f"t{i}", rng.choice([None, *(f"thread{n}" for n in range(60))])) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, thread string")
    cut = {}
    for rounds in (0, 4):
        out = balanced_shards(docs, F.xxhash64("text"), shards=8, rounds=rounds, also=(F.col("thread"),)).collect()
        sizes = Counter(r["shard"] for r in out)
        assert sorted(r["doc_id"] for r in out) == list(range(1600)) and set(sizes.values()) == {200}
        assert len({(r["text"], r["shard"]) for r in out}) == 1400  # copies share a shard
        cut[rounds] = len({(r["thread"], r["shard"]) for r in out if r["thread"]}) - 60
    assert cut[4] < 0.75 * cut[0], cut


def test_few_or_no_rows(spark):
    schema = "doc_id long, source string, text string"
    for rows in ([], [(1, None, None)], [(1, "a", "x y"), (2, "a", "x y")]):
        docs = spark.createDataFrame(rows, schema)
        assert mixed_to_targets(docs).count() == len(rows)
        assert sorted(r["slot"] for r in balanced_shards(docs, F.xxhash64("text")).collect()) == [0] * len(rows)
