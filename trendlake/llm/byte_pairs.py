"""Encodes texts as the token ids of a byte-level BPE vocabulary, and decodes them again.

A word's bytes start as parts of their own, held side by side with the rank of
joining each part to the next.  The lowest rank is looked up, the boundary it
stands for deleted, and the two ranks beside it refreshed, until nothing can be
joined.  Thousands of short words take these steps at once, each a row of one
array.  Long words keep their ranks in a heap instead, since a scan for every
join would take time with the square of the length.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

NEVER = 1 << 40
LENGTHS = [0, 6, 10, 16, 32, 64]  # bytes of the words that share an array; longer ones take the heap
HELD_WORDS = 600_000
BLOCK_CHARACTERS = 4_000_000

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Blocks to which recent versions of Unicode added no letters or numbers; elsewhere the vocabulary's own library splits.
SETTLED = re.compile(r"[\x00-\u0557\u0590-\u085f\u0900-\u0bff\u1e00-\u206f\u20a0-\ua7bf\ua800-\uab2f\uac00-\uffff\U0001f000-\U0002a6df]*")
SPACE_AFTER_SPACE = re.compile(r"\s ")
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in prints]
    letters = dict(zip(prints, map(chr, prints), strict=True)) | {x: chr(256 + i) for i, x in enumerate(others)}
    return [letters[x] for x in range(256)]


def stretches(text: str) -> list[str]:
    """``text`` cut before lone spaces: a word starts there, so each stretch is encoded alike wherever it stands."""
    if SPACE_AFTER_SPACE.search(text):
        return LONE_SPACE.split(text)
    first, *others = text.split(" ")
    return [first, *[f" {x}" for x in others]]


class BytePairs:
    """A vocabulary file's tokens and merges, and the stretches of text encoded so far."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        model = json.loads(vocabulary)
        ids, merges = model["model"]["vocab"], model["model"]["merges"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.byte_ids = np.array([ids[x] for x in byte_letters()])
        self.made = np.array([ids[a + b] for a, b in merges])
        self.size = max(ids.values()) + 2
        keys = self.key(np.array([ids[a] for a, _ in merges]), np.array([ids[b] for _, b in merges]))
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self.added = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.library_words = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.known: dict[str, array] = {}

    def key(self, left, right):
        """One number for a pair of ids; -1, which stands for no part, matches nothing."""
        return (left + 1) * self.size + right + 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = self.key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def short_words(self, words: list[bytes], width: int) -> list[list[int]]:
        """The ids of words of at most ``width`` bytes."""
        found: list[list[int]] = [[]] * len(words)
        length = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), width + 1), -1)
        parts[np.arange(width + 1) < length[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        which = np.arange(len(words))
        while len(which):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(which)), at]
            done = lowest == NEVER
            for word, ids, n in zip(which[done].tolist(), parts[done].tolist(), (parts[done] >= 0).sum(axis=1).tolist(), strict=True):
                found[word] = ids[:n]
            which, parts, ranks, at, lowest = (x[~done] for x in (which, parts, ranks, at, lowest))
            row, column = np.arange(len(which)), np.arange(parts.shape[1])
            parts[row, at] = self.made[lowest]
            parts = parts[column != at[:, None] + 1].reshape(len(which), len(column) - 1)
            ranks = ranks[column != at[:, None]].reshape(len(which), len(column) - 1)
            for left in (at - 1, at):
                joins = (left >= 0) & (left + 1 < parts.shape[1])
                of, left = row[joins], left[joins]
                ranks[of, left] = self.rank(parts[of, left], parts[of, left + 1])
        return found

    def long_word(self, word: bytes) -> list[int]:
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids)))
        heap = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(ids) and (rank := self.rank_of.get(self.key(ids[a], ids[b]))) is not None:
                heapq.heappush(heap, (rank, a, b, ids[a], ids[b]))

        for at in range(len(ids) - 1):
            offer(at, at + 1)
        while heap:
            rank, a, b, left, right = heapq.heappop(heap)
            if after[a] == b and (ids[a], ids[b]) == (left, right):
                ids[a], ids[b], after[a] = int(self.made[rank]), -1, after[b]
                before[after[b]] = a
                offer(before[a], a)
                offer(a, after[a])
        return [x for x in ids if x >= 0]

    def words(self, stretch: str) -> list[str]:
        if SETTLED.fullmatch(stretch):
            return WORD.findall(stretch)
        return [stretch[start:end] for _, (start, end) in self.library_words(stretch)]

    def learn(self, texts: Iterable[str]) -> None:
        """Encodes the stretches that are not known yet."""
        words = {stretch: [x.encode() for x in self.words(stretch)] for stretch in set(texts) - self.known.keys()}
        by_length = sorted({word for found in words.values() for word in found}, key=len)
        ends = np.searchsorted(np.fromiter(map(len, by_length), np.int64, len(by_length)), LENGTHS, "right").tolist()
        ids = {word: self.long_word(word) for word in by_length[ends[-1] :]}
        for start, end, width in zip(ends, ends[1:], LENGTHS[1:], strict=False):
            ids.update(zip(by_length[start:end], self.short_words(by_length[start:end], width), strict=True))
        for stretch, found in words.items():
            self.known[stretch] = array("i", [x for word in found for x in ids[word]])

    def encoded(self, texts: list[str]) -> Iterator[array]:
        """The ids of each text; the string of an added token becomes that token."""
        parted = [[x for x in self.added_pattern.split(text) if x] if self.added_pattern else [text] for text in texts]
        cut = [[[part] if part in self.added else stretches(part) for part in parts] for parts in parted]
        if len(self.known) > HELD_WORDS:
            self.known = {}
        for token, i in self.added.items():
            self.known[token] = array("i", [i])
        self.learn(stretch for parts in cut for part in parts for stretch in part)
        for parts in cut:
            ids = array("i")
            for part in parts:
                for stretch in part:
                    ids += self.known[stretch]
            yield ids


def token_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as ``ids``, its tokens in the byte-level BPE file ``vocabulary``.

    The driver reads the file and sends it to the tasks.  No tokens are added
    to a text, cut off or filled up.  Null texts are empty and have no tokens;
    repeated rows are encoded alike; other columns are ignored.
    """
    contents = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def as_batch(pairs: BytePairs, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
        found = list(pairs.encoded(texts))
        ends = np.cumsum([0, *map(len, found)])
        values = np.frombuffer(b"".join(found), np.int32)
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], names=["doc_id", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(contents.value)
        for batch in batches:
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > BLOCK_CHARACTERS:
                    yield as_batch(pairs, doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
            yield as_batch(pairs, doc_ids, texts)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, ids array<int>")


def decoded(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
    contents = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = json.loads(contents.value)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = {i: bytes(byte_of[x] for x in token) for token, i in model["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"].encode() for token in model["added_tokens"]}
        for batch in batches:
            texts = [b"".join([tokens[i] for i in (ids.values.to_numpy().tolist() if ids.is_valid else [])]).decode("utf-8", "replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
