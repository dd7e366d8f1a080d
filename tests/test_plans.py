"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import tempfile

from trendlake.jobs import reports
from trendlake.operators import flatten as FL
from trendlake.plans.store import LakeStore
from trendlake.sources.landed import LandedTables
from trendlake.sources.landing import TableLanding


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_run_inputs_push_the_path_prefix_and_prune_columns(spark, sf001):
    landing = TableLanding(LandedTables(spark, sf001))
    plan = _plan(FL.flatten_videos(landing.chart_items("2025-09-10")).select("video_id", "view_count"))
    assert "StringStartsWith(file_path,raw/2025-09-10/)" in plan
    assert "ReadSchema: struct<file_path:string,id:string,statistics:struct<viewCount:string>>" in plan


def test_lake_partition_reads_are_pruned(spark, sf001):
    lake = LakeStore(spark, tempfile.mkdtemp(prefix="lake-"))
    lake.write("videos", FL.flatten_videos(LandedTables(spark, sf001).video_charts()), "errorifexists")
    plan = _plan(lake.read_partitions("videos", ["2025-09-10"]))
    assert "PartitionFilters: [isnotnull(ingestion_date_utc" in plan
    assert "2025-09-10" in plan


def test_best_row_cuts_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(reports.dedup_best_row(spark, sf001), "simple")
    exchange = plan.index("Exchange hashpartitioning(comment_id")
    partial = plan.index("WindowGroupLimit", exchange)
    assert "Partial" in plan[partial:].split("\n")[0]


def test_reports_run_without_python_evaluation(spark, sf001):
    for job in (reports.flatten_videos, reports.video_weekly_growth, reports.data_quality_report,
                reports.comment_engagement_per_video, reports.latest_video_state):
        plan = _plan(job(spark, sf001), "simple")
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
