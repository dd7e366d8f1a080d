"""Token ids and decoded texts, against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from trendlake.llm.byte_pairs import SETTLED, WORD, BytePairs, decoded, token_ids

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(11)
    pieces = ["word", " the", "'s", "'LL", "don't", " ", "  ", "\n", " \n ", "\t", "\x0b", "\x1c", "\x85", "\xa0"]
    pieces += [" ", "　", "123", "½", "é", "é", "日本語", "한국어"]
    pieces += ["\U0001f469\u200d\U0001f52c", "\x00", "---", "..."]
    pieces += ["<|endoftext|>", "<|endoftext", "Ġ", "Ā", "\ufffd", "\U0003347a", "\ua7ce"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(600)]
    texts += [None, "", " ", "  ", "a", "a ", " a  ", "<|endoftext|>", "<|endoftext|><|endoftext|> x", "ab" * 3000, "aaaa" * 2000, " " * 3000, "x" * 201, "=" * 5000 + " z"]
    texts += ["".join(rng.choices("etaoinshrdlu", k=n)) for n in (50, 199, 200, 201, 4000)]
    return texts + texts[:3]


def test_matches_the_library(spark, vocabulary, data_root):
    texts = odd_texts() + [x.text for x in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    library = Tokenizer.from_file(vocabulary)
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    out = decoded(token_ids(docs, vocabulary), vocabulary).collect()
    assert len(out) == len(texts)
    for doc_id, ids, text in out:
        assert ids == expected[doc_id], texts[doc_id]
        assert text == library.decode(ids, skip_special_tokens=False) == (texts[doc_id] or "")


def test_scan_and_heap_agree(vocabulary):
    pairs = BytePairs(open(vocabulary, encoding="utf-8").read())
    rng = random.Random(2)
    words = ["".join(rng.choices("aabtheiné", k=rng.randrange(1, 30))).encode() for _ in range(500)]
    assert pairs.short_words(words, 64) == [pairs.long_word(word) for word in words]


def test_every_character_is_split_as_by_the_library(vocabulary):
    pairs = BytePairs(open(vocabulary, encoding="utf-8").read())
    for code in range(0x110000):
        text = f"a{chr(code)}1{chr(code)}!"
        if SETTLED.fullmatch(chr(code)) and not 0xD800 <= code < 0xE000:
            assert WORD.findall(text) == [text[start:end] for _, (start, end) in pairs.library_words(text)], hex(code)


def test_ids_that_are_no_text(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rng = random.Random(3)
    rows = [(i, [rng.randrange(256) for _ in range(20)]) for i in range(50)] + [(99, None)]
    for doc_id, ids, text in decoded(spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary).collect():
        assert text == library.decode(ids or [], skip_special_tokens=False)


def test_empty_corpus(spark, vocabulary):
    assert token_ids(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
