"""Removes every byte string of 400 bytes and more that occurs twice in a corpus.

Suffixes are taken at anchors only: content-defined places of which every
400-byte string holds one, at the same distance from its start wherever it
occurs.  Runs of text around a shared anchor meet in its bucket, where a
sparse suffix array orders them: a multikey sort by eight-byte keys down to a
shallow depth, then a blind trie for each group that still ties.  The same
order over the reversed text before the anchors gives the matches to the left.
Two strings are equal if and only if they agree on both sides of their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import Windows, byte_units, covered, flagged_stretches, hashed_windows, packed_runs, shared_anchors, with_spans
from trendlake.llm.arrow_tasks import in_whole_groups, stable_rows

ANCHOR_BYTES = 32
SHALLOW_BYTES = 48
HOT_PLACES = 20_000


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving the part that may differ."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low + 1 < high:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if a[low] != b[low] else low + 1


def trie_order(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of ``texts`` and the common prefix length of each with the one before it, through a blind trie.

    An inner node is [depth, branches], a leaf the indices of equal texts.  A
    node keeps only the depth and the bytes where texts part; what lies
    between is compared once, with any leaf that the blind descent reaches.
    """
    root: list = [0]
    for index, text in enumerate(texts[1:], 1):
        node, path = root, []
        while isinstance(node[-1], dict):
            path.append(node)
            byte = text[node[0]] if node[0] < len(text) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(index)
            continue
        byte = text[depth] if depth < len(text) else -1
        at = next((i for i, step in enumerate(path) if step[0] >= depth), len(path))
        if at < len(path) and path[at][0] == depth:
            path[at][1][byte] = [index]
            continue
        below = path[at] if at < len(path) else node
        new = [depth, {other[depth] if depth < len(other) else -1: below, byte: [index]}]
        if at:
            above = path[at - 1]
            above[1][text[above[0]] if above[0] < len(text) else -1] = new
        else:
            root = new
    order, shared, todo = [], [], [(root, 0)]
    while todo:
        node, depth = todo.pop()
        if isinstance(node[-1], dict):
            branches = [node[1][byte] for byte in sorted(node[1])]
            todo += [(branch, node[0]) for branch in branches[:0:-1]] + [(branches[0], depth)]
        else:
            order += node
            shared += [depth] + [len(texts[node[0]])] * (len(node) - 1)
    return order, shared


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's rank in sorted order, and per rank the common prefix length with the text before it."""
    n = len(texts)
    width = SHALLOW_BYTES // 8
    keys = np.frombuffer(b"".join(t[:SHALLOW_BYTES].ljust(SHALLOW_BYTES, b"\0") for t in texts), ">u8").reshape(n, width).astype(np.uint64)
    order = np.arange(n)
    tied = np.zeros(n, np.int64)
    for column in range(width):
        again = np.flatnonzero(np.bincount(tied, minlength=n)[tied] > 1)
        if not len(again):
            break
        part = order[again]
        by = np.lexsort((keys[part, column], tied[again]))
        order[again] = part[by]
        values, groups = keys[order[again], column], tied[again]
        new = np.ones(len(again), bool)
        new[1:] = (values[1:] != values[:-1]) | (groups[1:] != groups[:-1])
        tied[again] = again[np.maximum.accumulate(np.where(new, np.arange(len(again)), 0))]
    shared = np.zeros(n, np.int64)
    heads = np.flatnonzero(np.append(True, tied[1:] != tied[:-1]))
    for head, end in zip(heads, np.append(heads[1:], n), strict=True):
        if end - head > 1:
            group = order[head:end]
            inner, depths = trie_order([texts[i] for i in group])
            order[head:end] = group[inner]
            shared[head + 1 : end] = depths[1:]
        if head:
            shared[head] = common_prefix(texts[order[head - 1]], texts[order[head]])
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    return rank, shared


def repeated_in_bucket(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur twice, from whole buckets of packed runs."""
    n, before = table.column("n").to_numpy(), table.column("before").to_numpy()
    packed = table.column("packed").to_pylist()
    rank, shared = suffix_order([text[at:] for text, at in zip(packed, before, strict=True)])
    left_rank, left_shared = suffix_order([text[:at][::-1] for text, at in zip(packed, before, strict=True)])
    at_first = np.cumsum(n) - n
    repeated = np.zeros(n.sum(), bool)
    for back in range(int(before.max()) + 1):
        rows = np.flatnonzero((before >= back) & (before - back < n))
        right = np.cumsum(shared < length - back)[rank[rows]]
        left = np.cumsum(left_shared < back)[left_rank[rows]]
        pairs = right * (len(n) + 1) + left
        order = np.argsort(pairs)
        same = pairs[order[1:]] == pairs[order[:-1]]
        twice = np.zeros(len(rows), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        repeated[(at_first + before - back)[rows[twice]]] = True
    row = np.repeat(np.arange(len(n)), n)
    first, last = flagged_stretches(repeated, row)
    rows = pa.array(row[first])
    base = (table.column("first").to_numpy() - at_first)[row[first]]
    yield pa.RecordBatch.from_arrays(
        [table.column("doc").combine_chunks().take(rows), table.column("text_hash").combine_chunks().take(rows), pa.array(base + first), pa.array(base + last)],
        names=["doc", "text_hash", "first", "last"],
    )


def without_repeated_strings(docs: DataFrame, length: int = 400, hot: int = HOT_PLACES) -> DataFrame:
    """Each document's UTF-8 bytes but those in a ``length``-byte string that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (binary: what is left, which may end inside a character), one row per
    input row.  Every occurrence goes, also two within one text, which may
    overlap; strings are judged on the input.  Null texts are empty; texts
    shorter than ``length`` stay whole; repeated rows repeat each other.
    Other columns of ``docs`` are ignored.
    """
    windows = Windows(length, min(ANCHOR_BYTES, length), byte_units)
    texts = stable_rows(docs)
    few, many = shared_anchors(texts, windows, across_documents=False, hot=hot)
    sorted_spans = in_whole_groups(
        packed_runs(texts.join(few, ["doc", "text_hash"]), windows),
        "anchor",
        lambda table: repeated_in_bucket(table, length),
        "doc long, text_hash long, first long, last long",
    )
    hashed = hashed_windows(texts.join(many, ["doc", "text_hash"]), windows)
    twice = hashed.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").select("high", "low")
    hashed_spans = hashed.join(twice, ["high", "low"]).select("doc", "text_hash", "first", F.col("first").alias("last"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans"), strict=True):
                text = text.as_py()
                n_bytes.append(len(text))
                runs = 0
                if spans.is_valid:
                    removed = covered(spans.values, length, len(text))
                    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                    text = np.frombuffer(text, np.uint8)[~removed].tobytes()
                n_removed.append(n_bytes[-1] - len(text))
                n_spans.append(runs)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kept = with_spans(texts, sorted_spans.unionByName(hashed_spans)).mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != (1 << 63) - 1, F.col("doc_id")))
