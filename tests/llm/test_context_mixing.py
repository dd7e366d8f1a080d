"""Text scores: a proper distribution that fits held-out texts; exact word counts."""

import math
import zlib
from collections import Counter

import numpy as np

from trendlake.llm.context_mixing import CONTEXTS, gram_odds, language_scores, prefix_code, spelled, text_scores


def test_one_byte_texts_sum_to_one():
    rng = np.random.default_rng(1)
    code = prefix_code(rng.integers(0, 99, 256) * (np.arange(256) < 90))
    table = rng.integers(-30, 30, 1 << 16).astype(np.int8)

    def odds_of(grams):
        byte = (grams & np.uint64(255)).astype(int)
        count = code[1][byte]
        node = code[2][spelled(code[0][byte], count)].astype(int)
        odds = [table[(np.repeat((grams >> np.uint64(shift)) % np.uint64(65_521), count).astype(int) * 31 + node * 257 + shift) % len(table)] for shift in CONTEXTS]
        return odds, np.cumsum(count) - count

    prefix = b"some text "
    continued = [b for b in range(256) if not 65 <= b <= 90]
    data = np.frombuffer(b"".join(prefix + bytes([b]) for b in continued), np.uint8)
    longer = text_scores(data, np.arange(len(continued) + 1) * (len(prefix) + 1), code, odds_of)
    ended = text_scores(np.frombuffer(prefix, np.uint8), np.array([0, len(prefix)]), code, odds_of)
    # A text and its continuations share the prefix; what follows the next byte adds up to less than the prefix itself.
    whole = text_scores(np.frombuffer(prefix[:-1], np.uint8), np.array([0, len(prefix) - 1]), code, odds_of)
    assert np.isfinite(longer).all() and (10.0**longer).sum() < 1 and ended[0] < 0 and whole[0] < 0


def test_weights_learn_from_the_errors_along_a_text():
    code = prefix_code(np.ones(256))

    def odds_of(grams):
        byte = (grams & np.uint64(255)).astype(int)
        count = code[1][byte]
        right = np.where(code[3][spelled(code[0][byte], count)], 20, -20).astype(np.int8)
        return [-right, -right, right], np.cumsum(count) - count  # only the longest context foresees the text

    # Made-up text: the second one continues the first.
    data = np.frombuffer(b"what comes next? " * 60, np.uint8)
    short, whole = -text_scores(np.concatenate([data[:200], data]), np.array([0, 200, 200 + len(data)]), code, odds_of)
    assert whole - short < short


def test_every_context_keeps_its_own_counts():
    rng = np.random.default_rng(2)
    code = prefix_code(np.ones(256))
    # Made-up text: three million contexts, each followed by one byte only.
    grams = np.unique(rng.integers(0, 1 << 48, 3_000_000, np.uint64)) << np.uint64(8)
    grams |= rng.integers(0, 256, len(grams), np.uint64)
    byte = (grams & np.uint64(255)).astype(int)
    bits = code[3][spelled(code[0][byte], code[1][byte])]
    odds = gram_odds(grams, np.ones(len(grams)), code)[1]
    assert (np.sign(odds) == np.where(bits, 1, -1)).all()


def test_scores(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    added = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "The THE é"), (10**6 + 2, "The THE é"), (None, "x")], "doc_id long, text string")
    docs = docs.unionByName(added)
    rows = docs.collect()
    tokens = lambda text: [w.lower() if w.isascii() else w.decode().translate({i: i + 32 for i in range(65, 91)}).encode() for w in (text or "").encode().split()]
    held = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 5 == 1
    counts, texts = Counter(), 0
    for doc, text in rows:
        if not held(doc):
            counts.update(tokens(text))
            texts += 1
    total, distinct = sum(counts.values()) + texts, len(counts) + 1
    expected = {}
    for doc, text in rows:
        words = tokens(text)
        n = [counts[w] for w in words] + [texts]
        expected[doc] = (held(doc), len(n), sum(c > 0 for c in n), total, sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in n))
    out = language_scores(docs).collect()
    assert len(out) == len(rows)
    for r in out:
        assert tuple(r)[1:5] == expected[r["doc_id"]][:4]
        assert abs(r["base_score"] - expected[r["doc_id"]][4]) < 1e-6 * (1 + abs(r["base_score"]))
    # On texts it has not seen, the mix needs far fewer bits than the frequencies of their own bytes would.
    new = [r["score"] for r in out if r["held_out"]]
    unseen = Counter("".join((text or "") + "\0" for doc, text in rows if held(doc)).lower().encode())
    by_frequency = sum(n * math.log10(n / unseen.total()) for n in unseen.values())
    assert sum(new) > 0.75 * by_frequency
    assert language_scores(docs.limit(0)).count() == 0
