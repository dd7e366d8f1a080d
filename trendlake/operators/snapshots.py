"""Reports over the video snapshot series.

A snapshot is one (video, region, run date) observation of a chart.  The
series resolves repeated snapshots once; the reports below are grouped
aggregations and keyed windows over it, so every one is a shuffle on its
grouping key with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import columns as C
from trendlake.operators.relational import best_row_per_key, top_n_per_key
from trendlake.schemas import VIDEO_COLUMNS

GLOBAL_CODE = "GL"


def count_if(cond) -> F.Column:
    """Number of rows where ``cond`` holds, as ``bigint``."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def video_snapshot_series(videos: DataFrame) -> DataFrame:
    """One row per (video_id, region_code, run_date) from flattened videos.

    Repeats and a video listed twice in one chart collapse to the row with
    the largest view count, then like count, then comment count (nulls
    last); null video ids are left out.
    """
    rows = videos.where(F.col("video_id").isNotNull()).select(
        "video_id",
        "region_code",
        F.to_date("ingestion_date_utc").alias("run_date"),
        "view_count",
        "like_count",
        "comment_count",
    )
    order = [F.col(c).desc_nulls_last() for c in ("view_count", "like_count", "comment_count")]
    return best_row_per_key(rows, ["video_id", "region_code", "run_date"], order)


def _previous_in_region(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("video_id", "region_code").orderBy("run_date")
    return (
        series.withColumn("prev_run_date", F.lag("run_date").over(w))
        .withColumn("prev_view_count", F.lag("view_count").over(w))
        .withColumn("prev_like_count", F.lag("like_count").over(w))
        .withColumn("prev_comment_count", F.lag("comment_count").over(w))
    )


def video_weekly_growth(series: DataFrame) -> DataFrame:
    """Change of each counter since the previous snapshot in the same region."""
    s = _previous_in_region(series).where(F.col("prev_run_date").isNotNull())
    return s.select(
        "video_id",
        "region_code",
        "run_date",
        F.datediff("run_date", "prev_run_date").alias("days"),
        F.try_subtract("view_count", "prev_view_count").alias("view_delta"),
        F.try_subtract("like_count", "prev_like_count").alias("like_delta"),
        F.try_subtract("comment_count", "prev_comment_count").alias("comment_delta"),
    )


def counter_regressions(series: DataFrame) -> DataFrame:
    """Snapshots whose view count fell below the previous one in the same region."""
    s = _previous_in_region(series)
    return s.where(
        F.col("view_count").isNotNull()
        & F.col("prev_view_count").isNotNull()
        & (F.col("view_count") < F.col("prev_view_count"))
    ).select("video_id", "region_code", "run_date", "prev_run_date", "view_count", "prev_view_count")


def chart_tenure(series: DataFrame) -> DataFrame:
    """First and last run, runs on chart, regions reached and global presence."""
    is_global = F.col("region_code") == GLOBAL_CODE
    return series.groupBy("video_id").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.countDistinct("run_date").alias("runs"),
        F.countDistinct(F.when(~is_global, F.col("region_code"))).alias("regions"),
        F.max(is_global).alias("in_global"),
    )


def cross_region_reach(series: DataFrame) -> DataFrame:
    """Per run and video: regional charts reached and the largest view count there."""
    regional = series.where(F.col("region_code") != GLOBAL_CODE)
    return regional.groupBy("run_date", "video_id").agg(
        F.countDistinct("region_code").alias("regions"),
        F.max("view_count").alias("max_views"),
    )


def global_regional_overlap(series: DataFrame) -> DataFrame:
    """Per run: global chart size, how much of it also charts regionally, regional size."""
    is_global = F.col("region_code") == GLOBAL_CODE
    per_video = series.groupBy("run_date", "video_id").agg(
        F.max(is_global).alias("in_global"), F.max(~is_global).alias("in_region")
    )
    out = per_video.groupBy("run_date").agg(
        count_if(F.col("in_global")).alias("global_videos"),
        count_if(F.col("in_global") & F.col("in_region")).alias("shared_videos"),
        count_if(F.col("in_region")).alias("regional_videos"),
    )
    return out.where(F.col("global_videos") > 0)


def run_calendar(run_dates: DataFrame) -> DataFrame:
    """Each distinct run date with the run date immediately before it.

    The window has no partition key, but it runs over the distinct run dates
    only: one row per weekly run, which stays tiny at any data volume.
    """
    dates = run_dates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    return dates.withColumn("prior_run_date", F.lag("run_date").over(Window.orderBy("run_date")))


def new_entries_per_run(series: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per run and region: first entries, returns after a gap, and stays.

    ``run_dates`` holds every run date of the charts in a ``run_date``
    column; a return is a snapshot whose previous snapshot in the region is
    not on the immediately preceding run date.
    """
    w = Window.partitionBy("video_id", "region_code").orderBy("run_date")
    s = series.select("video_id", "region_code", "run_date").withColumn(
        "prev_run_date", F.lag("run_date").over(w)
    )
    cal = F.broadcast(run_calendar(run_dates))
    s = s.join(cal, "run_date", "left")
    first = F.col("prev_run_date").isNull()
    stay = ~first & (F.col("prev_run_date") == F.col("prior_run_date"))
    ret = ~first & ~stay
    return s.groupBy("run_date", "region_code").agg(
        count_if(first).alias("entries"), count_if(ret).alias("returns"), count_if(stay).alias("stays")
    )


def chart_exits_per_run(series: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per run and region, videos charted there at the run before but not at this run.

    The counterpart of :func:`new_entries_per_run`: a video exits at the run
    following its last snapshot of a stay.  Regions with no exit give no row.
    """
    w = Window.partitionBy("video_id", "region_code").orderBy("run_date")
    s = series.select("video_id", "region_code", "run_date").withColumn("next_run_date", F.lead("run_date").over(w))
    dates = run_dates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    following = dates.withColumn("following_run_date", F.lead("run_date").over(Window.orderBy("run_date")))
    s = s.join(F.broadcast(following), "run_date", "left")
    exited = F.col("following_run_date").isNotNull() & (
        F.col("next_run_date").isNull() | (F.col("next_run_date") != F.col("following_run_date"))
    )
    return (
        s.where(exited)
        .groupBy(F.col("following_run_date").alias("run_date"), "region_code")
        .agg(F.count("*").alias("exits"))
    )


def category_mix_per_region(videos: DataFrame) -> DataFrame:
    """Per run and region, distinct charted videos in each category id."""
    rows = videos.where(F.col("video_id").isNotNull()).select(
        F.to_date("ingestion_date_utc").alias("run_date"), "region_code", "category_id", "video_id"
    )
    return rows.groupBy("run_date", "region_code", "category_id").agg(
        F.countDistinct("video_id").alias("videos")
    )


def channel_leaderboard(videos: DataFrame) -> DataFrame:
    """Per channel: distinct videos, snapshots, regions, best views, latest name.

    The name is taken from the channel's latest ingestion date, ties going to
    the smallest name; it is picked by a ``min`` over an ordering struct so
    the whole report is a single grouped aggregation.
    """
    rows = videos.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())
    newest_first = -F.datediff(F.to_date("ingestion_date_utc"), F.lit("1970-01-01").cast("date"))
    name_key = F.struct(
        newest_first.alias("d"), F.col("channel_name").isNull().alias("n"), F.col("channel_name").alias("name")
    )
    return rows.groupBy("channel_id").agg(
        F.min(name_key).getField("name").alias("channel_name"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("video_id", "region_code", "ingestion_date_utc").alias("snapshots"),
        F.countDistinct("region_code").alias("regions"),
        F.max("view_count").alias("max_views"),
    ).select("channel_id", "channel_name", "videos", "snapshots", "regions", "max_views")


def publish_to_chart_lag(videos: DataFrame) -> DataFrame:
    """Days from a video's publication to its first chart appearance anywhere."""
    per_video = videos.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.min("published_date_utc").alias("published_date"),
        F.min(F.to_date("ingestion_date_utc")).alias("first_run"),
    )
    return per_video.withColumn("lag_days", F.datediff("first_run", "published_date"))


def latest_video_state(videos: DataFrame) -> DataFrame:
    """Each video's most recent snapshot, and the regions it charted in that run.

    Built from grouped aggregations and a top-1 window, whose partial steps
    run before the shuffle, so a video that charts everywhere does not pull
    all of its rows into one task.
    """
    rows = videos.where(F.col("video_id").isNotNull())
    latest_date = rows.groupBy("video_id").agg(F.max("ingestion_date_utc").alias("ingestion_date_utc"))
    latest = rows.join(latest_date, ["video_id", "ingestion_date_utc"], "left_semi")
    regions = latest.groupBy("video_id").agg(F.countDistinct("region_code").alias("regions_latest"))
    rest = [c for c in VIDEO_COLUMNS if c not in ("view_count", "region_code")]
    order = [F.col("view_count").desc_nulls_last(), F.col("region_code").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    best = best_row_per_key(latest, ["video_id"], order).join(regions, "video_id")
    return best.select(
        "video_id",
        F.to_date("ingestion_date_utc").alias("run_date"),
        "region_code",
        "video_title",
        "channel_id",
        "category_id",
        "view_count",
        "like_count",
        "comment_count",
        "regions_latest",
    )


def approx_view_percentiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run and region: snapshot count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across partitions, so a group of any size costs a fixed
    amount of memory; the result is always a value present in the group.
    """
    values = series.where(F.col("view_count").isNotNull())
    return values.groupBy("run_date", "region_code").agg(
        F.count("*").alias("snapshots"),
        F.percentile_approx("view_count", 0.5, accuracy).alias("p50"),
        F.percentile_approx("view_count", 0.9, accuracy).alias("p90"),
    )


def approx_distinct_videos_per_region(charts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per region: exact number of runs with a chart, approximate distinct videos."""
    rows = charts.select(
        C.region_from_directory("file_path").alias("region_code"),
        C.run_date_text("file_path").alias("run"),
        "id",
    )
    return rows.groupBy("region_code").agg(
        F.countDistinct("run").alias("runs"),
        F.approx_count_distinct("id", rsd).cast("double").alias("videos_approx"),
    )


def top_n_per_group(charts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed entries of each chart (run and region).

    Exact repeated rows count once; entries without a numeric view count
    rank last, ties go to the earlier position.
    """
    entries = charts.dropDuplicates(["file_path", "position"]).select(
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        F.col("id").alias("video_id"),
        C.counter("statistics.viewCount").alias("view_count"),
        "position",
    )
    order = [F.col("view_count").desc_nulls_last(), F.col("position").asc()]
    ranked = top_n_per_key(entries, ["run_date", "region_code"], order, n)
    return ranked.select("run_date", "region_code", F.col("rank").cast("int"), "video_id", "view_count", "position")


def channel_region_spread(videos: DataFrame) -> DataFrame:
    """Per run and channel, the regions it reached and the global chart's share of its snapshots.

    A snapshot is a distinct (video, region) of the channel at that run.
    """
    snapshots = (
        videos.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull())
        .select(F.to_date("ingestion_date_utc").alias("run_date"), "channel_id", "video_id", "region_code")
        .distinct()
    )
    in_global = F.col("region_code") == GLOBAL_CODE
    return snapshots.groupBy("run_date", "channel_id").agg(
        F.countDistinct(F.when(~in_global, F.col("region_code"))).alias("regions"),
        (count_if(in_global) / F.count("*")).alias("global_share"),
    )
