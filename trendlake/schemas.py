"""Fixed schemas: the four landed JSON envelopes and the lake and warehouse tables.

Envelopes are always read with one of these schemas and never inferred, so
fields outside them are ignored and a broken file cannot change a type.
Field names inside the envelopes keep the feed's camelCase spelling; table
columns are lower snake case.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- one element of each envelope's ``items`` array -------------------------

REGION_ITEM = _struct(("id", S), ("snippet", _struct(("gl", S), ("name", S))))

CATEGORY_ITEM = _struct(("id", S), ("snippet", _struct(("title", S))))

VIDEO_ITEM = _struct(
    ("id", S),
    (
        "snippet",
        _struct(
            ("categoryId", S),
            ("publishedAt", TS),
            ("channelId", S),
            ("title", S),
            ("channelTitle", S),
            ("defaultLanguage", S),
            ("liveBroadcastContent", S),
            ("defaultAudioLanguage", S),
        ),
    ),
    (
        "contentDetails",
        _struct(
            ("duration", S),
            ("definition", S),
            ("regionRestriction", _struct(("blocked", T.ArrayType(S, True)))),
            ("contentRating", T.MapType(S, S, True)),
        ),
    ),
    ("status", _struct(("madeForKids", B))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
    ("paidProductPlacementDetails", _struct(("hasPaidProductPlacement", B))),
)

COMMENT_ITEM = _struct(
    (
        "snippet",
        _struct(
            (
                "topLevelComment",
                _struct(
                    ("id", S),
                    (
                        "snippet",
                        _struct(
                            ("authorDisplayName", S),
                            ("channelId", S),
                            ("textOriginal", S),
                            ("publishedAt", TS),
                            ("likeCount", I),
                        ),
                    ),
                ),
            ),
            ("totalReplyCount", I),
            ("videoId", S),
        ),
    ),
)


def envelope(item: T.StructType) -> T.StructType:
    return _struct(("items", T.ArrayType(item, True)))


# Envelope kinds as the collector names them, each with its fixed schema.
ENVELOPE_KINDS = {
    "i18n": envelope(REGION_ITEM),
    "video_categories": envelope(CATEGORY_ITEM),
    "video": envelope(VIDEO_ITEM),
    "comment": envelope(COMMENT_ITEM),
}


def envelope_schema(kind: str) -> tuple[str, T.StructType]:
    """Resolve a kind case-insensitively; an unknown kind is an error."""
    key = str(kind).lower()
    if key not in ENVELOPE_KINDS:
        raise ValueError(f"unknown envelope kind {kind!r}; expected one of {sorted(ENVELOPE_KINDS)}")
    return key, ENVELOPE_KINDS[key]


# ---- lake tables --------------------------------------------------------------

LAKE_REGIONS = _struct(("region_code", S), ("region_name", S))

LAKE_CATEGORIES = _struct(("category_id", I), ("category_title", S), ("region_code", S))

LAKE_VIDEOS = _struct(
    ("video_id", S),
    ("category_id", S),
    ("published_date_utc", D),
    ("published_time_utc", S),
    ("channel_id", S),
    ("video_title", S),
    ("channel_name", S),
    ("default_language", S),
    ("live_broadcast_content", S),
    ("default_audio_language", S),
    ("content_definition", S),
    ("content_made_for_kids", B),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("paid_product_placement", B),
    ("rating_type", S),
    ("rating_value", S),
    ("region_code", S),
    ("content_duration_seconds", I),
    ("ingestion_date_utc", S),
    ("ingestion_time_utc", S),
)

LAKE_COMMENTS = _struct(
    ("comment_id", S),
    ("author_display_name", S),
    ("content_channel_id", S),
    ("author_comment_original", S),
    ("published_date_utc", D),
    ("published_time_utc", S),
    ("like_count", I),
    ("total_replies_count", I),
    ("video_id", S),
    ("ingestion_time_utc", S),
    ("ingestion_date_utc", S),
)

# ---- warehouse tables ---------------------------------------------------------

WAREHOUSE_REGIONS = LAKE_REGIONS

WAREHOUSE_CATEGORIES = _struct(
    ("category_key", I), ("category_id", I), ("category_title", S), ("region_code", S)
)

# The video dimension: descriptive columns of a snapshot plus the category key.
WAREHOUSE_VIDEOS = _struct(
    ("video_id", S),
    ("published_date_utc", D),
    ("published_time_utc", S),
    ("channel_id", S),
    ("video_title", S),
    ("channel_name", S),
    ("default_language", S),
    ("live_broadcast_content", S),
    ("default_audio_language", S),
    ("content_definition", S),
    ("content_made_for_kids", B),
    ("paid_product_placement", B),
    ("rating_type", S),
    ("rating_value", S),
    ("content_duration_seconds", I),
    ("category_key", I),
)

# The snapshot fact: counters per video, region and run date.
WAREHOUSE_VIDEO_STATS = _struct(
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
    ("region_code", S),
    ("ingestion_date_utc", S),
    ("ingestion_time_utc", S),
    ("video_id", S),
)

WAREHOUSE_COMMENTS = _struct(
    ("comment_id", S),
    ("author_display_name", S),
    ("content_channel_id", S),
    ("author_comment_original", S),
    ("published_date_utc", D),
    ("published_time_utc", S),
    ("like_count", I),
    ("total_replies_count", I),
    ("video_id", S),
    ("ingestion_date_utc", S),
    ("ingestion_time_utc", S),
)

WAREHOUSE_TABLES = {
    "regions": WAREHOUSE_REGIONS,
    "categories": WAREHOUSE_CATEGORIES,
    "videos": WAREHOUSE_VIDEOS,
    "video_stats": WAREHOUSE_VIDEO_STATS,
    "comments": WAREHOUSE_COMMENTS,
}

# Column lists in table order, for ``select(*cols)``.
VIDEO_COLUMNS = LAKE_VIDEOS.fieldNames()
COMMENT_COLUMNS = LAKE_COMMENTS.fieldNames()
STATS_COLUMNS = WAREHOUSE_VIDEO_STATS.fieldNames()
WAREHOUSE_VIDEO_COLUMNS = WAREHOUSE_VIDEOS.fieldNames()
WAREHOUSE_COMMENT_COLUMNS = WAREHOUSE_COMMENTS.fieldNames()

# Keys of each entity.
SNAPSHOT_KEY = ["video_id", "region_code", "ingestion_date_utc"]
