"""Checks over the landed files: manifests, gaps, late files, rule violations.

Each report is a grouped aggregation or an equi-join over the landed items.
Rows that are equal in ``file_path`` and ``position`` are copies of one
landed item, so "distinct rows" is counted on that pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions import columns as C
from trendlake.operators.flatten import flatten_categories
from trendlake.operators.snapshots import count_if

# A well-formed ISO-8601 duration of days and time parts, case-sensitive.
DURATION_SHAPE = r"^P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?\z"


def landed_file_manifest(video_charts: DataFrame, comment_threads: DataFrame, category_lists: DataFrame) -> DataFrame:
    """One row per landed file: kind, run date, region, comment ordinal, landing time, items."""
    cols = ["file_path", "position", "landed_at"]
    items = video_charts.select(*cols).unionByName(comment_threads.select(*cols)).unionByName(
        category_lists.select(*cols)
    )
    per_file = items.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"), F.countDistinct("position").alias("items")
    )
    kind = C.file_kind("file_path")
    is_category = kind == "categories"
    return per_file.select(
        "file_path",
        kind.alias("kind"),
        F.when(~is_category, C.run_date("file_path")).alias("run_date"),
        F.when(is_category, C.region_from_file_stem("file_path"))
        .otherwise(C.region_from_directory("file_path"))
        .alias("region_code"),
        C.comment_ordinal("file_path").alias("ordinal"),
        "landed_at",
        "items",
    )


def comment_fanout(video_charts: DataFrame, comment_threads: DataFrame) -> DataFrame:
    """Each chart entry as its comment request, flagged when its comment file exists."""
    entries = video_charts.dropDuplicates(["file_path", "position"]).select(
        C.run_date_text("file_path").alias("run"),
        C.region_from_directory("file_path").alias("region_code"),
        F.col("position").alias("ordinal"),
        F.col("id").alias("video_id"),
    )
    files = (
        comment_threads.select(
            C.run_date_text("file_path").alias("run"),
            C.region_from_directory("file_path").alias("region_code"),
            C.comment_ordinal("file_path").alias("ordinal"),
        )
        .where(F.col("ordinal").isNotNull())
        .distinct()
        .withColumn("comments_found", F.lit(True))
    )
    joined = entries.join(files, ["run", "region_code", "ordinal"], "left")
    return joined.select(
        F.to_date("run").alias("run_date"),
        "region_code",
        "ordinal",
        "video_id",
        F.coalesce("comments_found", F.lit(False)).alias("comments_found"),
    )


def _blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def _chart_rules() -> list[tuple[str, Column]]:
    return [
        ("null_video_id", F.col("id").isNull()),
        ("bad_view_count", ~C.all_digits("statistics.viewCount")),
        ("null_like_count", F.col("statistics.likeCount").isNull()),
        ("null_comment_count", F.col("statistics.commentCount").isNull()),
        ("bad_category", ~C.all_digits("snippet.categoryId")),
        ("null_published_at", F.col("snippet.publishedAt").isNull()),
        (
            "bad_duration",
            ~F.coalesce(
                F.col("contentDetails.duration").rlike(DURATION_SHAPE)
                & F.col("contentDetails.duration").rlike("[0-9]"),
                F.lit(False),
            ),
        ),
    ]


def _comment_rules() -> list[tuple[str, Column]]:
    top = "snippet.topLevelComment"
    return [
        ("null_comment_id", F.col(f"{top}.id").isNull()),
        ("null_video_id", F.col("snippet.videoId").isNull()),
        ("null_like_count", F.col(f"{top}.snippet.likeCount").isNull()),
        ("null_author", F.col(f"{top}.snippet.authorDisplayName").isNull()),
        ("empty_text", _blank(F.col(f"{top}.snippet.textOriginal"))),
    ]


def _rule_counts(items: DataFrame, table_name: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Failures per rule and run date, as one aggregation and one unpivot."""
    names = [n for n, _ in rules] + ["exact_repeat"]
    agg = items.groupBy(C.run_date("file_path").alias("run_date")).agg(
        F.count("*").alias("rows"),
        F.countDistinct("file_path", "position").alias("_distinct"),
        *(count_if(cond).alias(n) for n, cond in rules),
    )
    agg = agg.withColumn("exact_repeat", F.col("rows") - F.col("_distinct"))
    stacked = agg.select(
        "run_date",
        "rows",
        F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in names))).alias("r"),
    )
    return stacked.select(
        "run_date", F.lit(table_name).alias("table_name"), "r.rule", "r.failures", "rows"
    )


def data_quality_report(video_charts: DataFrame, comment_threads: DataFrame) -> DataFrame:
    """Per run date, rows failing each named rule in charts and comments (zeros included)."""
    return _rule_counts(video_charts, "video_charts", _chart_rules()).unionByName(
        _rule_counts(comment_threads, "comment_threads", _comment_rules())
    )


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, cond in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def video_quarantine_rules() -> list[tuple[str, Column]]:
    """Rules a chart row must pass to form a snapshot, in the order they are tried."""
    return [
        ("null_video_id", F.col("id").isNull()),
        ("bad_view_count", ~C.all_digits("statistics.viewCount")),
        ("null_published_at", F.col("snippet.publishedAt").isNull()),
        ("bad_category", ~C.all_digits("snippet.categoryId")),
    ]


def comment_quarantine_rules() -> list[tuple[str, Column]]:
    """Rules a comment row must pass to be keyed and attributed, in order."""
    top = "snippet.topLevelComment"
    end_of_run = F.timestamp_add(
        "MICROSECOND",
        F.lit(-1),
        F.timestamp_add("DAY", F.lit(1), F.to_timestamp(C.run_date("file_path"))),
    )
    return [
        ("null_comment_id", F.col(f"{top}.id").isNull()),
        ("null_video_id", F.col("snippet.videoId").isNull()),
        ("null_like_count", F.col(f"{top}.snippet.likeCount").isNull()),
        ("late_published", F.coalesce(F.col(f"{top}.snippet.publishedAt") > end_of_run, F.lit(False))),
    ]


@dataclass
class Split:
    """Stored landed items: those that passed, unchanged, and those that broke a rule, with ``reason``."""

    passed: DataFrame
    quarantined: DataFrame


def store_split(items: DataFrame, rules: list[tuple[str, Column]], folder: str) -> Split:
    """Store each distinct item under ``folder`` as passed or quarantined, and read both back.

    One job writes both outputs, so the items are read and judged once.  The
    refine stage goes on with the passed items.
    """
    judged = items.dropDuplicates(["file_path", "position"]).withColumn("reason", _first_failure(rules))
    outcome = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    judged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    stored = items.sparkSession.read.schema(judged.schema.add("outcome", "string")).parquet(folder)
    return Split(stored.where("outcome = 'passed'").select(*items.columns), stored.where("outcome = 'quarantined'").drop("outcome"))


def invalid_videos(quarantined: DataFrame) -> DataFrame:
    """Quarantined chart items with their place and the first rule they break."""
    return quarantined.select(
        "file_path",
        "position",
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        F.col("id").alias("video_id"),
        "reason",
    )


def invalid_comments(quarantined: DataFrame) -> DataFrame:
    """Quarantined comment items with their place and the first rule they break."""
    return quarantined.select(
        "file_path",
        "position",
        C.run_date("file_path").alias("run_date"),
        F.col("snippet.topLevelComment.id").alias("comment_id"),
        F.col("snippet.videoId").alias("video_id"),
        "reason",
    )


def duplicate_landing_report(video_charts: DataFrame) -> DataFrame:
    """Chart files holding repeated rows or listing one video at several positions."""
    per_file = video_charts.groupBy("file_path").agg(
        (F.count("*") - F.countDistinct("position")).alias("repeated_rows")
    )
    per_video = (
        video_charts.where(F.col("id").isNotNull())
        .groupBy("file_path", "id")
        .agg(F.countDistinct("position").alias("positions"))
        .where(F.col("positions") >= 2)
        .groupBy("file_path")
        .agg(F.count("*").alias("repeated_videos"))
    )
    out = per_file.join(per_video, "file_path", "left").withColumn(
        "repeated_videos", F.coalesce("repeated_videos", F.lit(0).cast("bigint"))
    )
    return out.where((F.col("repeated_rows") > 0) | (F.col("repeated_videos") > 0)).select(
        "file_path",
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        "repeated_rows",
        "repeated_videos",
    )


def late_landing_report(video_charts: DataFrame, comment_threads: DataFrame) -> DataFrame:
    """Files that landed on a day after their run date."""
    files = (
        video_charts.select("file_path", "landed_at")
        .unionByName(comment_threads.select("file_path", "landed_at"))
        .groupBy("file_path")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    dated = files.select(
        "file_path",
        C.file_kind("file_path").alias("kind"),
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        "landed_at",
        F.datediff(F.to_date("landed_at"), C.run_date("file_path")).alias("days_late"),
    )
    return dated.where(F.col("days_late") > 0)


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def category_title_conflicts(category_lists: DataFrame) -> DataFrame:
    """Category ids whose trimmed title differs between regions' files."""
    rows = (
        flatten_categories(category_lists)
        .where(F.col("category_id").isNotNull() & F.col("category_title").isNotNull())
        .select("category_id", "region_code", _trim_space(F.col("category_title")).alias("title"))
    )
    per_id = rows.groupBy("category_id").agg(
        F.countDistinct("title").alias("titles"), F.countDistinct("region_code").alias("regions")
    )
    by_title = rows.groupBy("category_id", "title").agg(F.countDistinct("region_code").alias("n"))
    commonest = by_title.groupBy("category_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("title").alias("t"))).getField("t").alias("most_common_title")
    )
    return per_id.where(F.col("titles") >= 2).join(commonest, "category_id").select(
        "category_id", "titles", "regions", "most_common_title"
    )


def unknown_category_refs(video_charts: DataFrame, categories: DataFrame) -> DataFrame:
    """Chart snapshots whose category id is not in their region's category list.

    ``categories`` is flattened category rows of every category file.
    """
    snaps = (
        video_charts.where(F.col("id").isNotNull())
        .select(
            F.col("id").alias("video_id"),
            C.region_from_directory("file_path").alias("region_code"),
            C.run_date("file_path").alias("run_date"),
            F.col("snippet.categoryId").alias("category_id"),
        )
        .distinct()
        .withColumn("_cat", C.category_id_int("category_id"))
    )
    known = categories.select("region_code", F.col("category_id").alias("_cat")).where(F.col("_cat").isNotNull()).distinct()
    return snaps.join(known, ["region_code", "_cat"], "left_anti").select(
        "video_id", "region_code", "run_date", "category_id"
    )


def comment_video_mismatch(video_charts: DataFrame, comment_threads: DataFrame) -> DataFrame:
    """Comment rows whose file does not belong to the video at that chart position."""
    comments = comment_threads.select(
        "file_path",
        "position",
        F.col("snippet.topLevelComment.id").alias("comment_id"),
        F.col("snippet.videoId").alias("video_id"),
        C.run_date_text("file_path").alias("run"),
        C.region_from_directory("file_path").alias("region_code"),
        C.comment_ordinal("file_path").alias("ordinal"),
    )
    chart = (
        video_charts.where(C.file_name("file_path") == "videos.json")
        .select(
            C.run_date_text("file_path").alias("run"),
            C.region_from_directory("file_path").alias("region_code"),
            F.col("position").alias("ordinal"),
            F.col("id").alias("chart_video_id"),
            F.lit(True).alias("_listed"),
        )
        .dropDuplicates(["run", "region_code", "ordinal"])
    )
    joined = comments.join(chart, ["run", "region_code", "ordinal"], "left")
    bad = (
        F.col("_listed").isNull()
        | F.col("chart_video_id").isNull()
        | F.col("video_id").isNull()
        | (F.col("video_id") != F.col("chart_video_id"))
    )
    mismatched = joined.where(bad).dropDuplicates(["file_path", "position"])
    return mismatched.select("file_path", "position", "comment_id", "video_id", "chart_video_id")


def validate_run_dates(run_requests: DataFrame) -> DataFrame:
    """Each stage request with whether its run date argument is valid."""
    return run_requests.select("request_id", "stage", "run_date", C.is_valid_run_date("run_date").alias("valid"))
