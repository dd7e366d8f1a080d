"""The divergence of sources, against a sum over every term of every two sources."""

import random
import re
from collections import Counter, defaultdict

import pytest

from trendlake.llm import source_divergence as module
from trendlake.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, rank string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, least_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= least_docs]
        sources = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            words = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (words + 2 * len(kept)) for t in kept}

        def ranked(source, part, found):
            for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode())), 1):
                if part == "pair" or rank <= top:
                    out.add((lang, source, part, item, value, rank))

        p, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s, c in sources.items():
            ranked(s, "pair", [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s])
            ranked(s, "term", [(far(p[s][t], whole[t]), t) for t in kept if c[t] and p[s][t] > whole[t]])
    return out


@pytest.mark.parametrize("compared,held", [(1_000_000, 300_000), (4, 3)])
def test_matches_every_term_of_every_pair(spark, monkeypatch, compared, held):
    monkeypatch.setattr(module, "COMPARED", compared)
    monkeypatch.setattr(module, "HELD_TERMS", held)
    rng = random.Random(5)
    words = ["The", "the", "cat's", "Ünï", "日本", "a1b", "—", "x" * 40, *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s1", "s1", "s2", "s3", "É", None])
        rows.append((lang, source, " \n".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(30)))))
    rows += [("en", "silent", None), ("en", "bare", " 12 "), ("xx", "only", "rare words here"), ("yy", "one", ""), ("yy", "two", None), *rows[:20], ("en", "s2", "long text " * 50_000)]
    docs = spark.createDataFrame([(i, *row, "x", None) for i, row in enumerate(rows)], SCHEMA)
    out = [tuple(x) for x in source_divergence(docs).collect()]
    assert len(out) == len(set(out)) and set(out) == brute_force(rows, 10, 10)
    assert {x[2] for x in out} == {"pair", "term"} and ("yy", "one", "pair", "two", 0, 1) in out


def test_empty_corpus(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
