"""The refine stage's table loads: landed files of one run into the four lake tables.

:func:`trendlake.plans.runs.refine` runs them in order after validating the
date and resolving the chart and comment inputs (failing before any write
when either is missing).  Each table has its own policy:

* regions: the first run writes the stored list plus the global sentinel;
  later runs append unseen codes only;
* categories: written once, when the table does not exist;
* videos: created on the first run, then upserted on (video, region, date);
  only the run's own partition is read and rewritten;
* comments: upserted on comment id alone, so a comment seen again moves to
  the new date; the partitions it leaves are rewritten, or cleared when
  nothing is left in them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators import flatten as FL
from trendlake.operators.relational import (
    replace_matching,
    require_unambiguous_matches,
    rows_with_new_keys,
    union_global_member,
    upsert,
)
from trendlake.plans.store import PARTITION_COLUMN, LakeStore
from trendlake.schemas import SNAPSHOT_KEY


@dataclass
class RefineSettings:
    clock: str = FL.DEFAULT_CLOCK
    sentinel_code: str = "GL"
    sentinel_name: str = "Global"


def load_regions(lake: LakeStore, region_items: DataFrame, settings: RefineSettings) -> int:
    """Create the regions table with the sentinel, or append unseen codes. Returns rows written."""
    regions = FL.flatten_regions(region_items).select("region_code", "region_name")
    if not lake.exists("regions"):
        rows = union_global_member(regions, settings.sentinel_code, settings.sentinel_name).persist()
        try:
            n = rows.count()
            lake.write("regions", rows, "overwrite")
        finally:
            rows.unpersist()
        return n
    new = rows_with_new_keys(regions, lake.read("regions"), ["region_code"]).persist()
    try:
        n = new.count()
        if n:
            lake.write("regions", new, "append")
    finally:
        new.unpersist()
    return n


def load_categories(lake: LakeStore, category_items: DataFrame) -> bool:
    """Write the categories table only when it does not exist yet."""
    if lake.exists("categories"):
        return False
    lake.write("categories", FL.flatten_categories(category_items), "ignore")
    return True


def load_videos(lake: LakeStore, chart_items: DataFrame, run_date: str, settings: RefineSettings) -> None:
    """Create the video table, or upsert the run's snapshots into its own partition.

    Fails, leaving the table as it was, when two batch rows carry one key that
    is already stored.
    """
    batch = FL.flatten_videos(chart_items, settings.clock)
    if not lake.exists("videos"):
        lake.write("videos", batch, "errorifexists")
        return
    if not lake.has_partition("videos", run_date):
        # A run date not stored yet cannot match a stored key: the upsert is an insert.
        lake.append("videos", batch)
        return
    stored = lake.read_partitions("videos", [run_date])
    require_unambiguous_matches(stored, batch, SNAPSHOT_KEY)
    lake.replace_partitions("videos", upsert(stored, batch, SNAPSHOT_KEY))


def comment_identity() -> list[Column]:
    """What makes two comment rows the same: the id, or for rows without one the run date."""
    return [F.col("comment_id"), F.when(F.col("comment_id").isNull(), F.col(PARTITION_COLUMN))]


def upsert_comments(lake: LakeStore, batch: DataFrame, run_date: str) -> list[str]:
    """Upsert a deduplicated comment batch on comment id; returns the partitions rewritten.

    A semi join of the stored ids with the batch ids finds, per partition, how
    many rows the batch takes away; a count over just those partitions tells
    which of them are left empty, before the single rewrite.
    """
    if not lake.exists("comments"):
        lake.write("comments", batch, "errorifexists")
        return [run_date]
    batch = batch.persist()
    try:
        batch_ids = batch.select("comment_id").where(F.col("comment_id").isNotNull())
        stored = lake.read("comments").select("comment_id", PARTITION_COLUMN)
        # A semi join only ships stored ids that the batch holds (Spark can
        # prefilter the scan with a runtime bloom filter of the batch ids).
        moving = dict(
            stored.join(batch_ids, "comment_id", "left_semi").groupBy(PARTITION_COLUMN).count().collect()
        )
        emptied = []
        if moving:
            totals = dict(lake.read_partitions("comments", sorted(moving)).groupBy(PARTITION_COLUMN).count().collect())
            emptied = [d for d, n in moving.items() if totals.get(d) == n and d != run_date]
        touched = sorted(set(moving) | {run_date})
        affected = lake.read_partitions("comments", touched)
        lake.replace_partitions("comments", replace_matching(affected, batch, comment_identity()), emptied)
    finally:
        batch.unpersist()
    return touched


def load_comments(lake: LakeStore, comment_items: DataFrame, run_date: str, settings: RefineSettings) -> list[str]:
    return upsert_comments(lake, FL.flatten_comments(comment_items, settings.clock), run_date)


def lake_counts(lake: LakeStore) -> list[tuple[str, int]]:
    """Row count of each lake table (0 for a table not written yet)."""
    out = []
    for table in ("regions", "categories", "videos", "comments"):
        out.append((table, lake.read(table).count() if lake.exists(table) else 0))
    return out
