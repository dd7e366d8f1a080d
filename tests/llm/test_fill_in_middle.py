"""Texts cut at drawn units: the cuts, the forms and the way back."""

import hashlib
import random
import re

import numpy as np
import pytest

from trendlake.llm.fill_in_middle import BoundarySet, fill_in_middle, restored

SCHEMA = "doc_id long, text string, output string, n string"
UNITS = {"word": re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+"), "character": re.compile("(?s).")}


def expected(doc_id, text, seed, percent, suffix_first, unit):
    text = text or ""
    units = UNITS[unit].findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", ["word", "character"])
def test_matches_a_cut_of_the_listed_units(spark, unit):
    rng = random.Random(7)
    pieces = ["a", "déjà", "日本語", "\U0001f600", " ", "\n", "\t \x0b", "\x00", "\x1c", "\xa0", "<", "<P", "S>", "M>", "word."]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "x", "made up <M> marker", "a b " * 60_000, "long" * 50_000, *texts[:5]]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(None, "no id here", "x", None), (3, texts[3], "x", None)]
    out = fill_in_middle(spark.createDataFrame(rows, SCHEMA), seed=1, percent=80, suffix_first=50, unit=unit).withColumn("text", restored())
    found = sorted(map(tuple, out.collect()), key=repr)
    assert found == sorted((expected(doc_id, text, 1, 80, 50, unit) for doc_id, text, *_ in rows), key=repr)
    assert {x[2] for x in found} == {"plain", "psm", "spm"}


def test_every_kind_of_container_selects_every_place():
    rng = np.random.default_rng(1)
    sets = {
        "array": np.sort(rng.choice(300_000, 3000, replace=False)),
        "bitmap": np.sort(rng.choice(300_000, 100_000, replace=False)),
        "runs": np.concatenate([np.arange(5, 70_000), np.arange(90_000, 200_000)]),
    }
    for kind, offsets in sets.items():
        boundaries = BoundarySet(offsets)
        assert {x.kind for x in boundaries.containers} == {kind}
        places = [*range(0, len(offsets), 997), len(offsets) - 1]
        assert [boundaries.cut(i + 1) for i in places] == offsets[places].tolist() and boundaries.cut(0) == 0


def test_empty_corpus_and_unknown_unit(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="line")
