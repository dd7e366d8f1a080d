"""Structured Streaming refine: landed files in, lake tables upserted per micro-batch.

The stream source is a file source over the landing folder: either the
landed item rows as Parquet files, or the JSON envelopes themselves (fixed
schema, one document per file).  Progress lives in the query's
checkpoint, so a restarted query picks up exactly the files it has not
processed; each micro-batch is applied to the lake in ``foreachBatch``.

A query that stopped between the table write and its checkpoint repeats its
last batch.  Both merges below give the same table when a batch is applied
twice, so no row is lost or doubled, also when several queries feed one lake
one after the other.

* Charts: each batch is flattened and replaces the stored rows that share its
  (video, region, run date); rows without a video id match those of the same
  chart.  A late file lands in its own run date's partition.
* Comments: the stored row of a comment must come from its latest run date,
  never from the latest arrival, and within that run be the best row over
  all of the run's files, late ones included.  Each batch therefore merges
  its rows with the stored rows of the partitions involved and keeps, per
  comment id, the row of the latest run date and, within it, the best row;
  null ids keep one best row per run date.  That merge is order-independent,
  so the table does not depend on how files are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import flatten as FL
from trendlake.operators.relational import best_row_per_key, replace_matching
from trendlake.plans.store import PARTITION_COLUMN, LakeStore
from trendlake.schemas import SNAPSHOT_KEY, envelope_schema
from trendlake.sources.envelopes import JSON_TIMESTAMP_FORMAT


def item_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed item rows (``file_path``, ``position``, fields) kept as Parquet files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def envelope_stream(spark: SparkSession, root: str, pattern: str, kind: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed envelope files under ``root`` matching ``pattern``.

    Pass :func:`trendlake.sources.envelopes.envelope_items` bound to ``root``
    as ``items_of`` to the batch writers to turn its rows into items.
    """
    _, schema = envelope_schema(kind)
    reader = (
        spark.readStream.schema(schema)
        .option("multiLine", "true")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.json(f"{root.rstrip('/')}/{pattern}")
    return df.select(F.col("_metadata.file_path").alias("file_path"), "items")


def upsert_snapshots(lake: LakeStore, batch: DataFrame) -> None:
    """Put flattened snapshots of any run dates into the lake video table, replacing those they repeat."""
    rows = batch
    if lake.exists("videos"):
        dates = [r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()]
        rows = replace_matching(lake.read_partitions("videos", dates), batch, [F.col(c) for c in SNAPSHOT_KEY])
    lake.replace_partitions("videos", rows)


def _identity(df: DataFrame) -> DataFrame:
    return df


def charts_batch_writer(lake: LakeStore, items_of=_identity, clock: str = FL.DEFAULT_CLOCK):
    """``foreachBatch`` function upserting each batch of chart items into the lake.

    ``items_of`` turns a micro-batch into item rows (identity for a stream of
    item rows, envelope explosion for a stream of envelope files).
    """

    def apply(files: DataFrame, batch_id: int) -> None:
        batch = FL.flatten_videos(items_of(files), clock).persist()
        try:
            if not batch.isEmpty():
                upsert_snapshots(lake, batch)
        finally:
            batch.unpersist()

    return apply


def _latest_best(rows: DataFrame) -> DataFrame:
    """Per comment id the latest run's best row; null ids keep one best row per run."""
    null_run = F.when(F.col("comment_id").isNull(), F.col(PARTITION_COLUMN))
    rows = rows.withColumn("_null_run", null_run)
    order = FL.comment_preference(first=[F.col(PARTITION_COLUMN).desc_nulls_last()])
    order = [F.col(PARTITION_COLUMN).desc_nulls_last(), *order]
    return best_row_per_key(rows, ["comment_id", "_null_run"], order).drop("_null_run")


def merge_comment_batch(lake: LakeStore, batch: DataFrame) -> None:
    """Merge flattened comment rows (any run dates) into the lake comment table."""
    if not lake.exists("comments"):
        lake.replace_partitions("comments", _latest_best(batch))
        return
    batch = batch.persist()
    try:
        batch_dates = {r[0] for r in batch.select(PARTITION_COLUMN).distinct().collect()}
        ids = batch.select("comment_id").where(F.col("comment_id").isNotNull()).distinct()
        holding = (
            lake.read("comments").select("comment_id", PARTITION_COLUMN).join(ids, "comment_id", "left_semi")
            .select(PARTITION_COLUMN).distinct()
        )
        touched = sorted(batch_dates | {r[0] for r in holding.collect()})
        candidates = lake.read_partitions("comments", touched).unionByName(batch)
        winners = _latest_best(candidates).persist()
        try:
            present = {r[0] for r in winners.select(PARTITION_COLUMN).distinct().collect()}
            lake.replace_partitions("comments", winners, [d for d in touched if d not in present])
        finally:
            winners.unpersist()
    finally:
        batch.unpersist()


def comments_batch_writer(lake: LakeStore, items_of=_identity, clock: str = FL.DEFAULT_CLOCK):
    """``foreachBatch`` function merging each batch of comment items into the lake."""

    def apply(files: DataFrame, batch_id: int) -> None:
        rows = FL.flatten_comments(items_of(files), clock)
        if not rows.isEmpty():
            merge_comment_batch(lake, rows)

    return apply


def run_available(stream: DataFrame, writer, checkpoint: str) -> None:
    """Process every file available now, then stop; progress stays in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
