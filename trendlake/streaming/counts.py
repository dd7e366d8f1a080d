"""Running chart-entry counts per run and region from a stream of landed chart files.

One streaming query keeps both counts: every item gives two keys, its place in
the chart and its video, and the query drops repeated keys and counts what
remains per (run, region).  The deduplication state lives in the query
checkpoint with no watermark, so a file that lands days late, or lands twice,
still counts exactly once.  That state holds two keys per chart entry, the same
order of size as the chart index itself.  The query rewrites its small result
table (one row per chart) on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import columns as C


def chart_keys(items: DataFrame) -> DataFrame:
    """(run_date, region_code, position, video_id) of each streamed chart item."""
    return items.select(
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        "position",
        F.col("id").alias("video_id"),
    )


def chart_counts(keys: DataFrame) -> DataFrame:
    """Per run and region the distinct positions and the distinct non-null video ids."""
    entry = F.struct(F.lit("entry").alias("kind"), F.col("position").cast("string").alias("value"))
    video = F.struct(F.lit("video").alias("kind"), F.col("video_id").alias("value"))
    seen = keys.select("run_date", "region_code", F.inline(F.array(entry, video))).where("value is not null")
    return (
        seen.dropDuplicates(["run_date", "region_code", "kind", "value"])
        .groupBy("run_date", "region_code")
        .agg(F.count_if(F.col("kind") == "entry").alias("entries"), F.count_if(F.col("kind") == "video").alias("videos"))
    )


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_counts(keys: DataFrame, result_root: str, checkpoint_root: str) -> None:
    """Bring the counts up to date with every file available now."""
    query = (
        chart_counts(keys).writeStream.outputMode("complete")
        .foreachBatch(_overwrite_to(f"{result_root}/charts"))
        .option("checkpointLocation", f"{checkpoint_root}/charts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_counts(spark: SparkSession, result_root: str) -> DataFrame:
    """The current counts: entries and distinct videos per run and region."""
    return spark.read.parquet(f"{result_root}/charts").select("run_date", "region_code", "entries", "videos")
