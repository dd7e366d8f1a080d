"""Finds which fixed-length windows can repeat in a corpus, and brings them together by a shared anchor.

A window is ``length`` consecutive units (words or bytes).  Its anchor is the
short gram inside it with the smallest hash, the leftmost of equals, so equal
windows always have equal anchors at equal places.  Consecutive windows mostly
share their anchor; such a run travels as one string.  A window whose anchor
gram occurs once in the corpus cannot repeat, so only runs on shared anchors
travel at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import checkpointed, text_blocks

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
POSITION_BITS = 28
KEPT_POWERS: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Windows:
    """``units``: maps text bytes and row offsets to (start and end byte of each unit, offsets of the rows' units)."""

    length: int
    gram: int
    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for later blocks of the task."""
    if len(KEPT_POWERS.get(base, ())) <= n:
        out = np.full(1 << n.bit_length(), base, np.uint64)
        out[0] = 1
        KEPT_POWERS[base] = np.multiply.accumulate(out)
    return KEPT_POWERS[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for each span, from one running polynomial sum."""
    scrambled = mixed(np.arange(1, 257, dtype=np.uint64))[values] if values.dtype == np.uint8 else mixed(values)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(scrambled * powers(BASE, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.arange(len(data))
    return at, at + 1, offsets


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are separated by ASCII white space (space, tab, line and page breaks) and by the ends of texts."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchored_runs(windows: Windows, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows on one anchor: (row, first and last window, anchor unit, anchor hash), and the units' bounds.

    Window and anchor positions count units of the whole block.
    """
    starts, ends, rows = windows.units(data, offsets)
    empty = np.zeros(0, np.int64)
    if len(starts) < windows.length:
        return (empty, empty, empty, empty, np.zeros(0, np.uint64)), (starts, ends, rows)
    values = data if len(starts) == len(data) else span_hashes(data, starts, ends)
    at = np.arange(len(values) - windows.gram + 1)
    grams = span_hashes(values, at, at + windows.gram)
    ranked = (grams & np.uint64(~((1 << POSITION_BITS) - 1) & (1 << 64) - 1)) | at.astype(np.uint64)
    anchor = (sliding_minima(ranked, windows.length - windows.gram + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    row = np.searchsorted(rows, np.arange(len(anchor)), "right") - 1
    inside = np.flatnonzero(np.arange(len(anchor)) + windows.length <= rows[np.minimum(row + 1, len(rows) - 1)])
    if not len(inside):
        return (empty, empty, empty, empty, np.zeros(0, np.uint64)), (starts, ends, rows)
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[inside[1:]] != anchor[inside[:-1]]) | (row[inside[1:]] != row[inside[:-1]])
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)]
    return (row[first], first, last, anchor[first], grams[anchor[first]]), (starts, ends, rows)


def shared_anchors(docs: DataFrame, windows: Windows, across_documents: bool, hot: int) -> tuple[DataFrame, DataFrame]:
    """Per document the anchors it shares: first those that at most ``hot`` places hold, then the others.

    ``docs`` has (doc, text_hash, text).  With ``across_documents``, an anchor
    is shared if documents of two ids hold it, otherwise if two places do.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch):
                (row, _, _, at, grams), _ = anchored_runs(windows, data, offsets)
                order = np.lexsort((at, grams, row))
                row, at, grams = row[order], at[order], grams[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
                other = new.copy()
                other[1:] |= at[1:] != at[:-1]
                head = np.flatnonzero(new)
                count = np.add.reduceat(other.astype(np.int64), head) if len(head) else head
                rows = pa.array(part.start + row[head])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[head].view(np.int64)), batch.column("doc").take(rows), batch.column("text_hash").take(rows), pa.array(count)],
                    names=["anchor", "doc", "text_hash", "n"],
                )

    held = checkpointed(docs.mapInArrow(places, "anchor long, doc long, text_hash long, n long"))
    shared = F.min("doc") < F.max("doc") if across_documents else F.sum("n") > 1
    anchors = held.groupBy("anchor").agg(shared.alias("shared"), F.sum("n").alias("places")).where("shared")

    def of(which) -> DataFrame:
        return held.join(anchors.where(which).select("anchor"), "anchor").groupBy("doc", "text_hash").agg(F.collect_list("anchor").alias("anchors"))

    return of(F.col("places") <= hot), of(F.col("places") > hot)


def runs_on(windows: Windows, batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each text block of ``batch``: its rows, bytes, unit bounds and the runs on the anchors listed in column ``anchors``."""
    for part, data, offsets in text_blocks(batch):
        runs, units = anchored_runs(windows, data, offsets)
        wanted = np.unique(batch.column("anchors").slice(part.start, part.stop - part.start).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
        found = np.isin(runs[4], wanted)
        yield part, data, units, tuple(x[found] for x in runs)


def flagged_stretches(flags: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of set flags within one group."""
    on = np.flatnonzero(flags)
    if not len(on):
        return on, on
    new = np.ones(len(on), bool)
    new[1:] = (on[1:] != on[:-1] + 1) | (groups[on[1:]] != groups[on[:-1]])
    return on[new], on[np.append(np.flatnonzero(new)[1:] - 1, len(on) - 1)]


def packed_runs(rows: DataFrame, windows: Windows) -> DataFrame:
    """The runs on shared anchors as rows: the text from the first window's start to the last one's end.

    ``first`` is the first window's unit in its document, ``n`` the number of
    windows, ``before`` the anchor's distance from the first window.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, (starts, ends, offsets), (row, first, last, at, grams) in runs_on(windows, batch):
                rows_at = pa.array(part.start + row)
                text = data.tobytes()
                packed = [text[a:b] for a, b in zip(starts[first], ends[last + windows.length - 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams.view(np.int64)),
                        batch.column("doc").take(rows_at),
                        batch.column("text_hash").take(rows_at),
                        pa.array(first - offsets[row]),
                        pa.array(last - first + 1),
                        pa.array(at - first),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["anchor", "doc", "text_hash", "first", "n", "before", "packed"],
                )

    return rows.mapInArrow(pack, "anchor long, doc long, text_hash long, first long, n long, before long, packed binary")


def hashed_windows(rows: DataFrame, windows: Windows) -> DataFrame:
    """Each window on the listed anchors as a 128-bit hash with its place, for anchors that too many places hold to sort together."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, (starts, ends, offsets), (row, first, last, _, _) in runs_on(windows, batch):
                count = last - first + 1
                at = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                row = np.repeat(row, count)
                values = data if len(starts) == len(data) else span_hashes(data, starts, ends)
                rows_at = pa.array(part.start + row)
                high, low = (span_hashes(values ^ values.dtype.type(salt), at, at + windows.length) for salt in (0, 0x5B))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), batch.column("doc").take(rows_at), batch.column("text_hash").take(rows_at), pa.array(at - offsets[row])],
                    names=["high", "low", "doc", "text_hash", "first"],
                )

    return rows.mapInArrow(single, "high long, low long, doc long, text_hash long, first long")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the (first, last) window spans of each as an array, null where it has none."""
    per_doc = spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(per_doc, ["doc", "text_hash"], "left")


def covered(spans, length: int, n: int) -> np.ndarray:
    """Which of ``n`` units the windows in ``spans`` (an Arrow list of first and last) cover."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, spans.field("first").to_numpy(zero_copy_only=False), 1)
    np.add.at(steps, np.minimum(spans.field("last").to_numpy(zero_copy_only=False) + length, n), -1)
    return np.cumsum(steps[:-1]) > 0
