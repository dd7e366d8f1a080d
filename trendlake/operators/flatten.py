"""Flatten landed items into typed lake rows.

Each function takes a DataFrame of items (one row per element of an envelope's
``items`` array, with the file it came from in ``file_path``) and returns the
lake columns in table order with one ``select``, so Catalyst sees a single
projection over the scan and prunes every nested field it does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import columns as C
from trendlake.operators.relational import best_row_per_key
from trendlake.schemas import COMMENT_COLUMNS, VIDEO_COLUMNS

DEFAULT_CLOCK = "02:30:00"


def flatten_regions(items: DataFrame) -> DataFrame:
    """Region code and name of each region-list item; nothing is deduplicated.

    The fetch date is carried along when the input has one.
    """
    cols = [F.col("snippet.gl").alias("region_code"), F.col("snippet.name").alias("region_name")]
    if "fetched_on" in items.columns:
        cols.insert(0, F.col("fetched_on"))
    return items.select(*cols)


def flatten_categories(items: DataFrame) -> DataFrame:
    """Typed category rows with the region taken from the file name.

    ``id`` becomes an ``int`` when it is decimal integer text in range and
    null otherwise; the region is the file name up to its first dot, so a
    region's second file (``AB.v2.json``) maps to the same region.
    """
    return items.select(
        C.category_id_int("id").alias("category_id"),
        F.col("snippet.title").alias("category_title"),
        C.region_from_file_stem("file_path").alias("region_code"),
    )


def flatten_videos(items: DataFrame, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """The 22 video snapshot columns of each chart item; repeats are kept.

    Region and run date come from the ``raw/<date>/<region>/`` path, the
    ingestion time is the fixed ``clock`` of the run.
    """
    rating = C.first_map_entry("contentDetails.contentRating")
    published = F.col("snippet.publishedAt")
    out = items.select(
        F.col("id").alias("video_id"),
        F.col("snippet.categoryId").alias("category_id"),
        C.published_date(published).alias("published_date_utc"),
        C.published_time(published).alias("published_time_utc"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.title").alias("video_title"),
        F.col("snippet.channelTitle").alias("channel_name"),
        F.col("snippet.defaultLanguage").alias("default_language"),
        F.col("snippet.liveBroadcastContent").alias("live_broadcast_content"),
        F.col("snippet.defaultAudioLanguage").alias("default_audio_language"),
        F.col("contentDetails.definition").alias("content_definition"),
        F.col("status.madeForKids").alias("content_made_for_kids"),
        C.counter("statistics.viewCount").alias("view_count"),
        C.counter("statistics.likeCount").alias("like_count"),
        C.counter("statistics.commentCount").alias("comment_count"),
        F.col("paidProductPlacementDetails.hasPaidProductPlacement").alias("paid_product_placement"),
        rating.getField("key").alias("rating_type"),
        rating.getField("value").alias("rating_value"),
        C.region_from_directory("file_path").alias("region_code"),
        C.duration_seconds("contentDetails.duration").alias("content_duration_seconds"),
        C.run_date_text("file_path").alias("ingestion_date_utc"),
        F.lit(clock).alias("ingestion_time_utc"),
    )
    return out.select(*VIDEO_COLUMNS)


def comment_rows(items: DataFrame, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """The 11 comment columns of each comment item, before deduplication."""
    top = "snippet.topLevelComment"
    published = F.col(f"{top}.snippet.publishedAt")
    return items.select(
        F.col(f"{top}.id").alias("comment_id"),
        C.strip_handle_prefix(f"{top}.snippet.authorDisplayName").alias("author_display_name"),
        F.col(f"{top}.snippet.channelId").alias("content_channel_id"),
        F.col(f"{top}.snippet.textOriginal").alias("author_comment_original"),
        C.published_date(published).alias("published_date_utc"),
        C.published_time(published).alias("published_time_utc"),
        F.col(f"{top}.snippet.likeCount").alias("like_count"),
        F.col("snippet.totalReplyCount").alias("total_replies_count"),
        F.col("snippet.videoId").alias("video_id"),
        F.lit(clock).alias("ingestion_time_utc"),
        C.run_date_text("file_path").alias("ingestion_date_utc"),
    )


def comment_preference(first: list | None = None) -> list:
    """Order that picks a comment's best row: most likes, then every column.

    Ties on likes are broken by the remaining columns ascending with nulls
    last, so the winner never depends on partitioning or input order.
    """
    rest = [c for c in COMMENT_COLUMNS if c != "like_count"]
    return [F.col("like_count").desc_nulls_last(), *(first or []), *(F.col(c).asc_nulls_last() for c in rest)]


def flatten_comments(items: DataFrame, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """One best row per comment id within each run's batch.

    The batch is the run date of the path; all null ids of a batch form one
    group.  The region is not kept.
    """
    rows = comment_rows(items, clock)
    # The id comes first: it tells rows apart sooner than the date they share, which makes sorting faster.
    return best_row_per_key(rows, ["comment_id", "ingestion_date_utc"], comment_preference())
