"""Links and classes against a comparison of every two documents."""

import random

import pytest

from trendlake.llm import near_duplicates
from trendlake.llm.near_duplicates import components, near_duplicate_classes


def _shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_every_link_counts(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 3, 25, 30])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", " ", "a b", "a  b", "a b c", "x " * 30_000]
    rows = [(i, t, "n") for i, t in enumerate(texts)]
    sets = [_shingles(t) for t in texts]
    near = {i: {j for j in range(len(sets)) if i != j and sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in range(len(sets))}
    out = {r["doc_id"]: r for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()}
    assert len(out) == len(rows)
    assert {i: r["n_links"] for i, r in out.items()} == {i: len(x) for i, x in near.items()}
    assert sum(map(len, near.values())) > 500
    for i in near:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert out[i]["class_id"] == min(reached)


def test_repeated_rows_nulls_and_empty_table(spark):
    schema = "doc_id long, text string"
    out = near_duplicate_classes(spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "other"), (None, None)], schema)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in out if r["doc_id"]) == [(1, 1, 0), (1, 1, 2), (1, 1, 2)]
    assert sorted(map(str, (r["class_id"] for r in out if not r["doc_id"]))) == ["1", "None"]
    assert near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 node", "((id + 1) * 37) % 201 other")
    assert {(r["root"]) for r in components(links).collect()} == {0}
