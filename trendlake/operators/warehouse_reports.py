"""Reports and audits over the warehouse's dimensions and facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.snapshots import video_snapshot_series

# What identifies a row of each warehouse table, and the lake table it comes from.
WAREHOUSE_KEYS = {
    "regions": ("regions", ["region_code"]),
    "categories": ("categories", ["category_id", "region_code"]),
    "videos": ("videos", ["video_id"]),
    "video_stats": ("videos", ["video_id", "region_code", "ingestion_date_utc"]),
    "comments": ("comments", ["comment_id"]),
}


def category_performance(regions: DataFrame, categories: DataFrame, videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Per run, region and category, the charted videos, their views and their like rate, with readable names.

    Facts are one per video, region and run.  Each dimension is brought down
    to one row per key before it is joined, so a region or category stored
    twice doubles nothing.  Videos without a known category form a group.
    """
    by_key = categories.groupBy("category_key").agg(F.min("category_id").alias("category_id"), F.min("category_title").alias("category_title"))
    of_video = videos.where("video_id is not null").groupBy("video_id").agg(F.min("category_key").alias("category_key"))
    facts = video_snapshot_series(stats).join(of_video, "video_id", "left").join(by_key, "category_key", "left")
    rated = F.col("view_count").isNotNull() & F.col("like_count").isNotNull()
    views = F.sum(F.when(rated, F.col("view_count")))
    report = facts.groupBy("run_date", "region_code", "category_id").agg(
        F.min("category_title").alias("category_title"),
        F.count("*").alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.try_divide(F.sum(F.when(rated, F.col("like_count"))), views).alias("like_rate"),
    )
    names = regions.groupBy("region_code").agg(F.min("region_name").alias("region_name"))
    return report.join(names, "region_code", "left").select(
        "run_date", "region_code", "region_name", "category_id", "category_title", "videos", "total_views", "like_rate"
    )


def reconcile(lake, warehouse) -> DataFrame:
    """Per warehouse table, the lake's keys, those that never arrived, and facts whose video is missing.

    ``lake`` and ``warehouse`` are only read.  Keys with a null part are left
    out and repeated keys count once; orphans are rows of ``video_stats`` and
    ``comments`` that name a video the warehouse does not hold.
    """
    def of_table(rows: DataFrame, table: str, **counts: F.Column) -> DataFrame:
        names = ("lake_keys", "missing_keys", "orphan_rows")
        return rows.select(F.lit(table).alias("table_name"), *(counts.get(name, F.lit(0)).cast("long").alias(name) for name in names))

    videos = warehouse.read("videos").select("video_id").distinct()
    found = []
    for table, (source, keys) in WAREHOUSE_KEYS.items():
        held = lake.read(source).select(*keys).na.drop().distinct()
        stored = warehouse.read(table).select(*keys).distinct().withColumn("stored", F.lit(True))
        found.append(of_table(held.join(stored, keys, "left").agg(F.count("*").alias("n"), F.count_if(F.col("stored").isNull()).alias("missing")), table, lake_keys=F.col("n"), missing_keys=F.col("missing")))
        if table in ("video_stats", "comments"):
            orphans = warehouse.read(table).where("video_id is not null").join(videos, "video_id", "left_anti")
            found.append(of_table(orphans.agg(F.count("*").alias("n")), table, orphan_rows=F.col("n")))
    return reduce(DataFrame.unionByName, found).groupBy("table_name").agg(*(F.sum(x).alias(x) for x in ("lake_keys", "missing_keys", "orphan_rows")))
