"""Read-only jobs over the landed feeds.

Every function takes a session and the folder holding the landed tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing is collected.
They pin the session to UTC first, since every ``_utc`` column depends on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import session
from trendlake.functions import columns as C
from trendlake.functions.dates import require_run_date
from trendlake.operators import comments as CM
from trendlake.operators import flatten as FL
from trendlake.operators import forecast as FC
from trendlake.operators import overlap as OV
from trendlake.operators import quality as Q
from trendlake.operators import regions as R
from trendlake.operators import snapshots as SN
from trendlake.operators import titles as TI
from trendlake.operators.relational import union_global_member as _union_global_member
from trendlake.sources.landed import LandedTables


def _tables(spark: SparkSession, tables_dir: str) -> LandedTables:
    session.prepare(spark)
    return LandedTables(spark, tables_dir)


def _series(t: LandedTables) -> DataFrame:
    return SN.video_snapshot_series(FL.flatten_videos(t.video_charts()))


# ---- flatten -------------------------------------------------------------------


def flatten_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code and name of every region-list row, with its fetch date."""
    return FL.flatten_regions(_tables(spark, tables_dir).region_lists())


def flatten_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed category rows with the region taken from each file name."""
    return FL.flatten_categories(_tables(spark, tables_dir).category_lists())


def flatten_videos(spark: SparkSession, tables_dir: str, clock: str = FL.DEFAULT_CLOCK) -> DataFrame:
    """The 22 typed snapshot columns of every chart row."""
    return FL.flatten_videos(_tables(spark, tables_dir).video_charts(), clock)


def flatten_comments(spark: SparkSession, tables_dir: str, clock: str = FL.DEFAULT_CLOCK) -> DataFrame:
    """Each run's comments, one best row per comment id within the run."""
    return FL.flatten_comments(_tables(spark, tables_dir).comment_threads(), clock)


def dedup_best_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment id's most liked observation over all runs."""
    return CM.dedup_best_row(_tables(spark, tables_dir).comment_threads())


def union_global_member(
    spark: SparkSession, tables_dir: str, sentinel_code: str = "GL", sentinel_name: str = "Global"
) -> DataFrame:
    """The earliest region-list fetch plus the global sentinel row."""
    lists = _tables(spark, tables_dir).region_lists()
    earliest = lists.join(lists.agg(F.min("fetched_on").alias("fetched_on")), "fetched_on", "left_semi")
    return _union_global_member(FL.flatten_regions(earliest), sentinel_code, sentinel_name)


# ---- snapshot analytics --------------------------------------------------------


def video_snapshot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One counter row per video, region and run date."""
    return _series(_tables(spark, tables_dir))


def video_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter changes since the previous snapshot in the same region."""
    return SN.video_weekly_growth(_series(_tables(spark, tables_dir)))


def counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose view count fell against the previous one."""
    return SN.counter_regressions(_series(_tables(spark, tables_dir)))


def chart_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and how widely each video charted."""
    return SN.chart_tenure(_series(_tables(spark, tables_dir)))


def cross_region_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and video, regional charts reached and the best view count."""
    return SN.cross_region_reach(_series(_tables(spark, tables_dir)))


def global_regional_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how much of the global chart also charts regionally."""
    return SN.global_regional_overlap(_series(_tables(spark, tables_dir)))


def new_entries_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and region, first entries, returns and stays."""
    t = _tables(spark, tables_dir)
    run_dates = t.video_charts().select(C.run_date("file_path").alias("run_date"))
    return SN.new_entries_per_run(_series(t), run_dates)


def chart_exits_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and region, videos that dropped out of the chart since the run before."""
    t = _tables(spark, tables_dir)
    run_dates = t.video_charts().select(C.run_date("file_path").alias("run_date"))
    return SN.chart_exits_per_run(_series(t), run_dates)


def category_mix_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and region, charted videos per category id."""
    return SN.category_mix_per_region(FL.flatten_videos(_tables(spark, tables_dir).video_charts()))


def channel_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: videos, snapshots, regions, best views and latest name."""
    return SN.channel_leaderboard(FL.flatten_videos(_tables(spark, tables_dir).video_charts()))


def publish_to_chart_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from publication to first chart appearance per video."""
    return SN.publish_to_chart_lag(FL.flatten_videos(_tables(spark, tables_dir).video_charts()))


def latest_video_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's most recent snapshot."""
    return SN.latest_video_state(FL.flatten_videos(_tables(spark, tables_dir).video_charts()))


def approx_view_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and region, approximate median and 90th percentile of views."""
    return SN.approx_view_percentiles(_series(_tables(spark, tables_dir)))


def approx_distinct_videos_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, runs charted and an approximate count of distinct videos."""
    return SN.approx_distinct_videos_per_region(_tables(spark, tables_dir).video_charts())


def top_n_per_group(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most viewed entries of each chart."""
    return SN.top_n_per_group(_tables(spark, tables_dir).video_charts(), n)


# ---- comment analytics ---------------------------------------------------------


def comment_engagement_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, distinct top comments, summed likes and the most liked one."""
    return CM.comment_engagement_per_video(CM.dedup_best_row(_tables(spark, tables_dir).comment_threads()))


def commenter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author, comments, videos, runs and best likes."""
    return CM.commenter_activity(_tables(spark, tables_dir).comment_threads())


def comment_volume_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, landed comment volume and the hottest video's share."""
    return CM.comment_volume_per_run(_tables(spark, tables_dir).comment_threads())


def top_comments_per_video(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most liked comments of each video in each run."""
    return CM.top_comments_per_video(FL.flatten_comments(_tables(spark, tables_dir).comment_threads()), n)


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, an approximate count of distinct comment authors."""
    return CM.approx_distinct_commenters(_tables(spark, tables_dir).comment_threads())


# ---- region lists --------------------------------------------------------------


def region_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each region-list fetch added, removed or renamed."""
    return R.region_list_changes(_tables(spark, tables_dir).region_lists())


def refresh_region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored region list after replaying every fetch in order."""
    lists = _tables(spark, tables_dir).region_lists()
    return R.refresh_region_list(lists, R.stored_list_history(lists))


def except_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, the item ids the stored list did not hold."""
    lists = _tables(spark, tables_dir).region_lists()
    return R.except_missing_codes(lists, R.stored_list_history(lists))


def backfill_category_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed regions that still need a category file."""
    t = _tables(spark, tables_dir)
    return R.backfill_category_files(t.region_lists(), t.category_lists())


def pending_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested collect date, regions whose chart file has not landed."""
    t = _tables(spark, tables_dir)
    requests = t.run_requests().where(F.col("stage") == "collect").where(C.is_valid_run_date("run_date"))
    run_dates = requests.select(F.to_date("run_date").alias("run_date"))
    return R.pending_captures(run_dates, t.region_lists(), t.video_charts())


def region_dir_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart directories whose region is not in the list in force."""
    t = _tables(spark, tables_dir)
    return R.region_dir_orphans(t.video_charts(), t.region_lists())


# ---- landed-file checks --------------------------------------------------------


def landed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file with its lineage and item count."""
    t = _tables(spark, tables_dir)
    return Q.landed_file_manifest(t.video_charts(), t.comment_threads(), t.category_lists())


def comment_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries numbered as comment requests, with found flags."""
    t = _tables(spark, tables_dir)
    return Q.comment_fanout(t.video_charts(), t.comment_threads())


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, rows failing each validation rule."""
    t = _tables(spark, tables_dir)
    return Q.data_quality_report(t.video_charts(), t.comment_threads())


def quarantine_invalid_videos(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Chart rows that cannot form a snapshot, with a reason; both they and the other rows are stored in ``folder``."""
    charts = _tables(spark, tables_dir).video_charts()
    split = Q.store_split(charts, Q.video_quarantine_rules(), folder or session.new_work_dir(spark, "quarantine-videos"))
    return Q.invalid_videos(split.quarantined)


def quarantine_invalid_comments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Comment rows that cannot be keyed or attributed, with a reason; both they and the other rows are stored in ``folder``."""
    comments = _tables(spark, tables_dir).comment_threads()
    split = Q.store_split(comments, Q.comment_quarantine_rules(), folder or session.new_work_dir(spark, "quarantine-comments"))
    return Q.invalid_comments(split.quarantined)


def duplicate_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart files with repeated rows or repeated videos."""
    return Q.duplicate_landing_report(_tables(spark, tables_dir).video_charts())


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after their run date."""
    t = _tables(spark, tables_dir)
    return Q.late_landing_report(t.video_charts(), t.comment_threads())


def category_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ids titled differently across regions."""
    return Q.category_title_conflicts(_tables(spark, tables_dir).category_lists())


def unknown_category_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart snapshots whose category id is not in their region's list."""
    t = _tables(spark, tables_dir)
    return Q.unknown_category_refs(t.video_charts(), FL.flatten_categories(t.category_lists()))


def comment_video_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows filed under the wrong chart position."""
    t = _tables(spark, tables_dir)
    return Q.comment_video_mismatch(t.video_charts(), t.comment_threads())


def validate_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each requested run date argument is valid."""
    return Q.validate_run_dates(_tables(spark, tables_dir).run_requests())


def channel_region_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and channel, regions reached and the global chart's share of its snapshots."""
    return SN.channel_region_spread(FL.flatten_videos(_tables(spark, tables_dir).video_charts()))


def comment_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment, the change of its like count between consecutive runs that hold it."""
    return CM.comment_like_growth(FL.flatten_comments(_tables(spark, tables_dir).comment_threads()))


def channel_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of channels, how many comment authors they share, and their share of the joint audience."""
    return OV.channel_audience_overlap(_tables(spark, tables_dir).comment_threads())


def region_chart_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of regions, how alike their charts are and which picks up shared videos first."""
    return OV.region_chart_similarity(_series(_tables(spark, tables_dir)))


def forecast_view_counts(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Per charting video of ``run_date``, by default the latest run, its view count as forecast from earlier runs."""
    t = _tables(spark, tables_dir)
    dates = t.video_charts().select(C.run_date("file_path").alias("run_date"))
    latest = dates.agg(F.max("run_date")).first()[0] if run_date is None else dt.date.fromisoformat(require_run_date(run_date))
    return FC.forecast_view_counts(_series(t), latest or dt.date(1970, 1, 1))


def trending_title_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per run, the n title terms whose share of charting videos rose most since the run before."""
    return TI.trending_title_terms(_tables(spark, tables_dir).video_charts(), n)
