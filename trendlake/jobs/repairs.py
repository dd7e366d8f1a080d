"""Jobs that repair lake and warehouse after inputs came late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.jobs.loads import JobContext
from trendlake.operators.quality import late_landing_report
from trendlake.plans import repair
from trendlake.plans import runs as RUN
from trendlake.sources.landed import LandedTables
from trendlake.sources.landing import TableLanding


def mend_category_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the categories that landed after the first run; the videos that gained a category key."""
    job = JobContext(spark, tables_dir, "mend-categories")
    job.replay(["categories", "videos"], ["categories", "videos"])
    repair.append_missing_categories(job.stores, job.tables.category_lists())
    return repair.mend_video_keys(job.stores)


class TablesWithout(LandedTables):
    """The landed tables as they are without some chart and comment files."""

    def __init__(self, tables: LandedTables, files: DataFrame):
        super().__init__(tables.spark, tables.tables_dir)
        self.left_out = files.select("file_path")

    def video_charts(self) -> DataFrame:
        return super().video_charts().join(self.left_out, "file_path", "left_anti")

    def comment_threads(self) -> DataFrame:
        return super().comment_threads().join(self.left_out, "file_path", "left_anti")


def run_in_time(job: JobContext, late_files: DataFrame) -> None:
    """Run every date from the files that had landed by its end; a date may lack charts or comments."""
    landing = TableLanding(TablesWithout(job.tables, late_files), f"{job.root}/in_time")
    charts, comments = landing.run_dates("chart"), landing.run_dates("comment")
    for d in sorted({*charts, *comments}):
        lake, warehouse = ["regions", "categories"], ["regions", "categories"]
        if d in charts:
            lake.append("videos")
            warehouse += ["videos", "video_stats"]
        if d in comments:
            lake.append("comments")
            warehouse.append("comments")
        RUN.backfill(job.spark, landing, job.stores, [d], RUN.RunPlan(tuple(lake), tuple(warehouse), export=False))


def catch_up_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every date from its files in time, then load the late files; what those brought, by run date."""
    job = JobContext(spark, tables_dir, "catch-up")
    charts, comments = job.tables.video_charts(), job.tables.comment_threads()
    late = late_landing_report(charts, comments).select("file_path", "run_date").checkpoint()
    run_in_time(job, late)
    repair.catch_up(job.stores, *(items.join(late, "file_path", "left_semi") for items in (charts, comments)))
    return repair.late_arrivals(late, charts, comments)
