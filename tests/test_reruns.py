"""Repeated, interrupted and partial loads end with the same tables as one plain load."""

import pytest
from pyspark.sql import functions as F

from trendlake.functions import columns as C
from trendlake.jobs.loads import JobContext
from trendlake.operators import flatten as FL
from trendlake.plans import runs as RUN
from trendlake.plans import warehouse as WH
from trendlake.plans.store import LakeStore
from trendlake.streaming import refine as SR


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    return JobContext(spark, odd_dir, "feeds")


def on_dates(items, dates):
    return items.where(C.run_date_text("file_path").isin(dates))


def test_chart_batches_survive_repeats_and_a_second_stream(spark, feeds, tmp_path):
    dates = feeds.landing.run_dates()[:3]
    charts = feeds.tables.video_charts()
    lake = LakeStore(spark, str(tmp_path / "lake"))
    first, second = SR.charts_batch_writer(lake), SR.charts_batch_writer(lake)
    first(on_dates(charts, dates[:2]), 0)
    first(on_dates(charts, dates[:2]), 0)  # the query stopped before its checkpoint and repeats the batch
    second(on_dates(charts, dates[2:]), 0)  # another query starts counting its batches anew
    assert same_rows(lake.read("videos"), FL.flatten_videos(on_dates(charts, dates)))


def test_comment_batches_survive_repeats_and_a_second_stream(spark, feeds, tmp_path):
    dates = feeds.landing.run_dates("comment")[:3]
    comments = feeds.tables.comment_threads()
    plain, lake = LakeStore(spark, str(tmp_path / "plain")), LakeStore(spark, str(tmp_path / "lake"))
    SR.comments_batch_writer(plain)(on_dates(comments, dates), 0)
    first, second = SR.comments_batch_writer(lake), SR.comments_batch_writer(lake)
    first(on_dates(comments, dates[1:]), 0)
    first(on_dates(comments, dates[1:]), 0)
    second(on_dates(comments, dates[:1]), 0)
    assert same_rows(lake.read("comments"), plain.read("comments"))


def test_a_missing_warehouse_table_stops_the_run_and_is_named(spark, odd_dir):
    job = JobContext(spark, odd_dir, "missing")
    for table in ("regions", "categories", "videos", "comments"):
        job.stores.warehouse.create(table)
    with pytest.raises(WH.MissingTables, match="video_stats"):
        RUN.weekly_run(spark, job.landing, job.stores, job.landing.run_dates()[0])
    assert job.stores.warehouse.read("regions").isEmpty()
    assert not job.stores.warehouse.exists("video_stats")


def test_runs_without_success_files_and_a_late_refine(spark, odd_dir):
    option = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(option.removeprefix("spark.hadoop."), "false")
    try:
        plain, early = JobContext(spark, odd_dir, "plain"), JobContext(spark, odd_dir, "early")
        dates = plain.landing.run_dates()[:2]
        plan = RUN.RunPlan(export=False)
        RUN.backfill(spark, plain.landing, plain.stores, dates, plan)
        RUN.backfill(spark, early.landing, early.stores, dates[:1], plan)
        WH.warehouse_run(early.stores.warehouse, early.stores.lake, dates[1])  # asked for before its refine
        RUN.refine(early.landing, early.stores, dates[1], plan)
        WH.warehouse_run(early.stores.warehouse, early.stores.lake, dates[1], stop_after="videos")
        WH.warehouse_run(early.stores.warehouse, early.stores.lake, dates[1])
        for table in WH.TABLE_ORDER:
            assert same_rows(plain.stores.warehouse.read(table), early.stores.warehouse.read(table)), table
    finally:
        conf.unset(option.removeprefix("spark.hadoop."))


def test_single_feeds_load_runs_that_lack_the_other(spark, odd_dir, feeds, tmp_path):
    dates = feeds.landing.run_dates()[:3]
    on_dates(feeds.tables.video_charts(), dates[:2]).write.parquet(str(tmp_path / "video_charts.parquet"))
    on_dates(feeds.tables.comment_threads(), dates[1:]).write.parquet(str(tmp_path / "comment_threads.parquet"))
    job = JobContext(spark, str(tmp_path), "single-feeds")
    assert job.replay(["videos"]) == dates[:2]
    assert job.replay(["comments"]) == dates[1:]
    stored = job.stores.lake.read("comments").where(F.col("comment_id").isNotNull())
    landed = job.tables.comment_threads().select("snippet.topLevelComment.id").where("id is not null").distinct()
    assert stored.count() == landed.count()
