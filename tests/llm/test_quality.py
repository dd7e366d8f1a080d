"""Quality counts against a plain reading of each text, and verdicts on made-up clean and junk texts."""

import random
import re
from collections import Counter

from trendlake.llm.quality import COMMON_WORDS, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark):
    rng = random.Random(4)

    def prose(lang, n):
        rare = ["".join(rng.choices("aeinrst", k=rng.randrange(4, 10))) for _ in range(n)]
        return " ".join(rng.choice(COMMON_WORDS[lang].split()) if rng.random() < 0.4 else word for word in rare) + "."

    clean = [("en", prose("en", 300)) for _ in range(40)] + [("de", prose("de", 300)) for _ in range(20)]
    junk = [("en", " | ".join("".join(rng.choices("aeinrst", k=7)) for _ in range(200))), ("en", " ".join(w + "$$$" for w in prose("en", 300).split()))]
    failing = [("en", "the same words " * 100), ("fr", None), (None, ""), ("en", " \n\t "), ("en", "a b c\na b c\n\na b c\x0b"), ("en", "x"), ("en", "a a a a")]
    unknown = [("xx", prose("en", 100)), (None, "é" * 50_000 + " " + prose("en", 100))]
    texts = clean + junk + failing + unknown + clean[:2]
    out = quality_verdicts(spark.createDataFrame([(i, lang, text, -1, "x") for i, (lang, text) in enumerate(texts)], "doc_id int, lang string, text string, n_words int, words string"))
    rows = sorted(out.collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts) and out.columns.count("n_words") == 1 and rows[0]["words"] == "x"
    for r, (_, text) in zip(rows, texts, strict=True):
        counts = _counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    kept = [r["kept"] for r in rows]
    assert kept == [True] * len(clean) + [False] * len(junk + failing) + [True] * len(unknown) + [True] * 2


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id int, lang string, text string")).count() == 0
