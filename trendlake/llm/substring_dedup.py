"""Removes passages of 50 words and more that an earlier document already has.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket, where sorting the windows word by word tells which are
equal and which document, by doc_id, has each first.  A minimiser held by very
many places is not sorted in one task: its windows are grouped by a 128-bit
hash instead, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import Windows, covered, flagged_stretches, hashed_windows, packed_runs, shared_anchors, with_spans, word_units
from trendlake.llm.arrow_tasks import in_whole_groups, stable_rows

GRAM_WORDS = 8
HOT_PLACES = 20_000


def repeated_in_bucket(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that also start in a document with a smaller id, from whole buckets of packed runs."""
    n = table.column("n").to_numpy()
    docs = table.column("doc").to_numpy()
    words = b" ".join(table.column("packed").to_pylist()).split()
    codes = pd.factorize(np.array(words, object))[0].astype(np.int32)
    row = np.repeat(np.arange(len(n)), n)
    index = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(np.cumsum(n + length - 1) - (n + length - 1), n) + index
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, length)[start])
    order = np.argsort(windows.view(f"V{windows.itemsize * length}").ravel(), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
    earliest = np.minimum.reduceat(docs[row[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = docs[row[order]] > earliest
    first, last = flagged_stretches(later, row)
    rows = pa.array(row[first])
    base = table.column("first").to_numpy()[row[first]]
    yield pa.RecordBatch.from_arrays(
        [table.column("doc").combine_chunks().take(rows), table.column("text_hash").combine_chunks().take(rows), pa.array(base + index[first]), pa.array(base + index[last])],
        names=["doc", "text_hash", "first", "last"],
    )


def without_repeated_passages(docs: DataFrame, length: int = 50, hot: int = HOT_PLACES) -> DataFrame:
    """Each document's words but those in a window of ``length`` words that a smaller doc_id also has.

    Returns doc_id, n_words, n_removed and kept_text (the kept words joined by
    one space), one row per input row.  Windows are judged on the input, not
    on what is left.  Null and empty texts have no words; shorter texts stay
    whole; a null doc_id counts as the largest; rows with one doc_id do not
    remove each other's words.  Other columns of ``docs`` are ignored.
    """
    windows = Windows(length, min(GRAM_WORDS, length), word_units)
    texts = stable_rows(docs)
    few, many = shared_anchors(texts, windows, across_documents=True, hot=hot)
    sorted_spans = in_whole_groups(
        packed_runs(texts.join(few, ["doc", "text_hash"]), windows),
        "anchor",
        lambda table: repeated_in_bucket(table, length),
        "doc long, text_hash long, first long, last long",
    )
    hashed = hashed_windows(texts.join(many, ["doc", "text_hash"]), windows)
    earliest = hashed.groupBy("high", "low").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    hashed_spans = hashed.join(earliest, ["high", "low"]).where("doc > earliest").select("doc", "text_hash", "first", F.col("first").alias("last"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans"), strict=True):
                words = text.as_py().split()
                n_words.append(len(words))
                if spans.is_valid:
                    removed = covered(spans.values, length, len(words))
                    words = [words[i] for i in np.flatnonzero(~removed)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    kept = with_spans(texts, sorted_spans.unionByName(hashed_spans)).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != (1 << 63) - 1, F.col("doc_id")))
