"""Streaming jobs: replay the landing history as files arriving in waves, refining as they land.

Each job writes the landed rows of its feed into an incoming folder in
landing-time order, cut into ``waves`` by equal spans of landing time (every
landed file goes whole into one wave), and after each wave brings its
streaming query up to date (trigger ``availableNow``).  Every wave is a
restart of the query from its checkpoint, so the result also shows that a
restarted stream processes each file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import session
from trendlake.operators.flatten import DEFAULT_CLOCK
from trendlake.plans.store import LakeStore
from trendlake.sources.landed import LandedTables
from trendlake.streaming import counts as SC
from trendlake.streaming import refine as SR


#: Parquet files a wave arrives in.  A micro-batch rewrites the table partitions it meets, so a
#: wave takes the same number of micro-batches however many rows it brings.
FILES_PER_WAVE = 8


def arrival_waves(items: DataFrame, waves: int) -> DataFrame:
    """Tag each item with the wave (0-based) its file lands in, by equal spans of landing time."""
    per_file = items.groupBy("file_path").agg(F.max("landed_at").alias("_landed"))
    lo, hi = per_file.agg(F.min(F.unix_micros("_landed")), F.max(F.unix_micros("_landed"))).first()
    span = max((hi or 0) - (lo or 0) + 1, 1)
    wave = F.least(F.floor((F.unix_micros("_landed") - F.lit(lo or 0)) * waves / F.lit(span)).cast("int"), F.lit(waves - 1))
    return items.join(per_file.select("file_path", wave.alias("wave")), "file_path")


def _replay(items: DataFrame, waves: int, incoming: str, step) -> None:
    """Write the landed rows wave by wave, bringing the stream up to date after each."""
    tagged = arrival_waves(items, waves).persist()
    try:
        for wave in range(waves):
            # All rows of one landed file go to one Parquet file, so a micro-batch never holds half a file.
            wave_rows = tagged.where(F.col("wave") == wave).drop("wave").repartition(FILES_PER_WAVE, "file_path")
            wave_rows.write.mode("errorifexists").parquet(f"{incoming}/{wave}")
            step()
    finally:
        tagged.unpersist()


def stream_refine_charts(spark: SparkSession, tables_dir: str, waves: int = 4, files_per_batch: int = 4) -> DataFrame:
    """The lake video table after streaming every chart file into it."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-charts")
    lake = LakeStore(spark, f"{root}/lake")
    charts = LandedTables(spark, tables_dir).video_charts()

    def step():
        stream = SR.item_stream(spark, f"{root}/incoming/*", charts.schema, files_per_batch)
        SR.run_available(stream, SR.charts_batch_writer(lake, clock=DEFAULT_CLOCK), f"{root}/checkpoints/charts")

    _replay(charts, waves, f"{root}/incoming", step)
    return lake.read("videos")


def stream_refine_comments(spark: SparkSession, tables_dir: str, waves: int = 4, files_per_batch: int = 4) -> DataFrame:
    """The lake comment table after streaming every comment file into it."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-comments")
    lake = LakeStore(spark, f"{root}/lake")
    comments = LandedTables(spark, tables_dir).comment_threads()

    def step():
        stream = SR.item_stream(spark, f"{root}/incoming/*", comments.schema, files_per_batch)
        SR.run_available(stream, SR.comments_batch_writer(lake, clock=DEFAULT_CLOCK), f"{root}/checkpoints/comments")

    _replay(comments, waves, f"{root}/incoming", step)
    return lake.read("comments")


def stream_chart_entry_counts(spark: SparkSession, tables_dir: str, waves: int = 4, files_per_batch: int = 4) -> DataFrame:
    """Entries and distinct videos per run and region, kept up to date as chart files stream in."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "stream-counts")
    charts = LandedTables(spark, tables_dir).video_charts()

    def step():
        items = SR.item_stream(spark, f"{root}/incoming/*", charts.schema, files_per_batch)
        SC.run_counts(SC.chart_keys(items), f"{root}/counts", f"{root}/checkpoints")

    _replay(charts, waves, f"{root}/incoming", step)
    return SC.read_counts(spark, f"{root}/counts")
