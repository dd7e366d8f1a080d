"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut twice, each time after a drawn number of units.  Where units end
is kept as a compressed set of byte offsets: one container for every 65,536
bytes, which is an array, a bitmap or a list of runs, whichever is smallest.
Running counts lead to the container and the place in it that hold the n-th
end, so a cut needs neither the units themselves nor a second look at the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ROWS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class Container:
    """Sorted 16-bit values in their smallest form."""

    def __init__(self, values: np.ndarray):
        breaks = np.flatnonzero(np.diff(values) != 1) + 1
        size = {"array": 2 * len(values), "bitmap": 8192, "runs": 4 * (len(breaks) + 1)}
        self.kind = min(size, key=size.get)
        if self.kind == "array":
            self.values = values.astype(np.uint16)
        elif self.kind == "bitmap":
            bits = np.zeros(65536, np.uint8)
            bits[values] = 1
            self.values = np.packbits(bits).reshape(-1, 8)
            self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))])
        else:
            first = np.concatenate([[0], breaks])
            self.values, self.before = values[first].astype(np.uint16), np.append(first, len(values))

    def select(self, place: int) -> int:
        """The value that ``place`` others precede."""
        if self.kind == "array":
            return int(self.values[place])
        at = int(np.searchsorted(self.before, place, "right")) - 1
        left = place - int(self.before[at])
        if self.kind == "runs":
            return int(self.values[at]) + left
        return 64 * at + int(np.flatnonzero(np.unpackbits(self.values[at]))[left])


class BoundarySet:
    """Increasing offsets in containers, with the number of offsets before each."""

    def __init__(self, offsets: np.ndarray):
        self.high, first = np.unique(offsets >> 16, return_index=True)
        self.before = np.append(first, len(offsets))
        self.containers = [Container(x) for x in np.split(offsets & 0xFFFF, first[1:])] if len(offsets) else []

    def cut(self, units: int) -> int:
        """The offset at which the first ``units`` units end."""
        if not units:
            return 0
        at = int(np.searchsorted(self.before, units - 1, "right")) - 1
        return (int(self.high[at]) << 16) + self.containers[at].select(units - 1 - int(self.before[at]))


def unit_ends(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Offsets after the last byte of every unit in a block of texts.

    A word takes the white space before it along; white space that ends a text
    is a unit of its own.  The other unit is the single character.
    """
    following = np.append(data[1:], 0)
    ends = ~SPACE[data] & SPACE[following] if unit == "word" else following & 0xC0 != 0x80
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def drawn(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as training text in ``output``.

    ``percent`` of the texts are cut into prefix, middle and suffix; of these,
    ``suffix_first`` percent take the form ``spm`` and the others ``psm``, named
    for the order of the parts.  The others are ``plain``, as are empty texts
    and those that hold a marker themselves.  ``n`` counts the units (``word``
    or ``character``); prefix_chars and middle_chars count code points and are
    null for plain texts.  Null texts are empty; the draw depends on the seed
    and doc_id, so repeated rows come out alike; other columns are ignored.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit {unit!r}")

    def row(doc_id: int | None, text: bytes, ends: np.ndarray) -> tuple:
        a, b, chosen, order = drawn(seed, doc_id)
        n = len(ends)
        if not text or chosen % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, n, "plain", None, None, text
        boundaries = BoundarySet(ends)
        start, end = (boundaries.cut(x) for x in sorted((a % (n + 1), b % (n + 1))))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first:
            form, output = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
        else:
            form, output = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
        return doc_id, n, form, len(prefix.decode()), len(middle.decode()), b"".join(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                ends = unit_ends(data, offsets, unit)
                parts = np.searchsorted(ends, offsets, "right")
                ids = batch.column("doc_id")[rows.start : rows.stop].to_pylist()
                done = [
                    row(doc_id, data[start:end].tobytes(), ends[a:b] - start)
                    for doc_id, start, end, a, b in zip(ids, offsets[:-1], offsets[1:], parts[:-1], parts[1:], strict=True)
                ]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns[:5], columns[5].cast(pa.string())], names=[x.split()[0] for x in ROWS.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, ROWS)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``output`` was made of."""
    parts = F.split(output, "<[PSM]>")
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))
