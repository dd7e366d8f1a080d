"""What several operators need: checkpoints, checked broadcasts, and Arrow batches in bounded blocks or whole key groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import shared_root

BLOCK_BYTES = 1 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so lost executors cost no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpointed_alone(df: DataFrame) -> DataFrame:
    """``df`` stored like ``checkpointed``, and the shuffle files that led to it removed at once.

    Otherwise they stay until Spark's driver happens to collect garbage.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return checkpointed(df.select("*"))  # the setting holds for DataFrames made under it
    finally:
        conf.set(setting, before)


def row_key() -> list[Column]:
    """Columns doc and text_hash, which tell rows with one doc_id but other texts apart.

    A null doc_id sorts after every other; a null text is empty.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return [doc.alias("doc"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash")]


def stable_rows(docs: DataFrame) -> DataFrame:
    """(doc, text_hash, text) of ``docs``, with the key of ``row_key`` and no null."""
    return docs.select(*row_key(), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those that ``rows`` (doc, text_hash) names."""
    rows = checkpointed(rows.select("doc", "text_hash").distinct())
    keyed = docs.select(*row_key(), F.struct("*").alias("all"))
    return keyed.join(broadcast_if_small(rows), ["doc", "text_hash"], "left_anti").select("all.*")


def string_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string or binary column and its row offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``batch`` holding about ``most`` bytes of text, or one longer text: (rows, bytes, offsets)."""
    if not batch.num_rows:
        return
    data, offsets = string_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def in_whole_groups(df: DataFrame, key: str, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Applies ``work`` to tables that hold all rows of many values of the long column ``key``, sorted by it.

    A task holds one Arrow batch and the group that is still open, never its whole partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            if open_group and open_group[-1].column(key)[-1].as_py() != keys[0]:
                yield from work(pa.Table.from_batches(open_group))
                open_group = []
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield from work(pa.Table.from_batches([*open_group, batch.slice(0, cut)]))
                open_group = []
            open_group.append(batch.slice(cut))
        if open_group:
            yield from work(pa.Table.from_batches(open_group))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def evaluated_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of an array that is computed once, not again for each element that a lambda in it looks up."""
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(stored: DataFrame, rows: int = 100_000) -> DataFrame:
    """``stored``, a checkpointed table of narrow rows, marked for broadcast if it has at most ``rows`` of them."""
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
