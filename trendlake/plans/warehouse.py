"""The warehouse stage: one refined run into the five append-only warehouse tables.

Order: validate the date, check that all five tables exist (failing before any
write and naming every missing one), then regions, categories, videos,
video_stats and comments - dimensions before facts, and category keys read
back after seeding.  Every write is an append of rows whose key is not stored
yet (rows with a null key pass unless an identical row is stored), so
repeating a stage, or finishing one that stopped midway, adds nothing twice:
the first write of a key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions import columns as C
from trendlake.functions.dates import require_run_date
from trendlake.operators.relational import best_row_per_key, rows_not_stored, rows_with_new_keys
from trendlake.plans.parallel import run_together
from trendlake.plans.store import LakeStore, Warehouse

TABLE_ORDER = ("regions", "categories", "videos", "video_stats", "comments")

class MissingTables(RuntimeError):
    """Some warehouse tables do not exist; nothing was written."""


def preflight(warehouse: Warehouse) -> list[tuple[str, bool, bool]]:
    """(table, present, has_rows) for the five tables, in load order."""
    out = []
    for table in TABLE_ORDER:
        present = warehouse.exists(table)
        out.append((table, present, present and warehouse.has_rows(table)))
    return out


def require_tables(warehouse: Warehouse) -> None:
    missing = [t for t in TABLE_ORDER if not warehouse.exists(t)]
    if missing:
        raise MissingTables(f"these warehouse tables are missing: {', '.join(missing)}")


def seed_category_keys(categories: DataFrame) -> DataFrame:
    """Number category rows 1..N by region, then category id, then title (nulls last).

    The numbering is distributed: rows are numbered within their region by a
    window partitioned on the region, and each region's offset is the running
    total of the regions before it, computed over one row per region.
    """
    order = [F.col("category_id").asc_nulls_last(), F.col("category_title").asc_nulls_last()]
    within = categories.withColumn("_n", F.row_number().over(Window.partitionBy("region_code").orderBy(*order)))
    sizes = categories.groupBy("region_code").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy(F.col("region_code").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("region_code", "_offset")
    keyed = within.join(F.broadcast(offsets), within["region_code"].eqNullSafe(offsets["region_code"]), "left")
    return keyed.select(
        (within["_n"] + offsets["_offset"]).cast("int").alias("category_key"),
        within["category_id"],
        within["category_title"],
        within["region_code"],
    )


def join_category_key(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``category_key`` by (category id as int, region); a miss gives null.

    Non-numeric or out-of-range category text never matches.  A region with
    two category files matches twice.
    """
    dim = categories.select(
        F.col("category_id").alias("_dim_cat"), F.col("region_code").alias("_dim_region"), "category_key"
    ).where(F.col("_dim_cat").isNotNull())
    v = videos.withColumn("_cat", C.category_id_int("category_id"))
    cond = (F.col("_cat") == F.col("_dim_cat")) & (F.col("region_code") == F.col("_dim_region"))
    return v.join(dim, cond, "left").drop("_cat", "_dim_cat", "_dim_region")


def dedup_by_key(keyed: DataFrame) -> DataFrame:
    """One keyed video row per video id, preferring a known category key.

    Then the lowest region, the lowest key, then the remaining columns; all
    null ids form one group.
    """
    rest = [c for c in schemas.VIDEO_COLUMNS if c not in ("video_id", "region_code")]
    order = [
        F.col("category_key").isNull().asc(),
        F.col("region_code").asc_nulls_last(),
        F.col("category_key").asc_nulls_last(),
        *(F.col(c).asc_nulls_last() for c in rest),
    ]
    return best_row_per_key(keyed, ["video_id"], order)


def _append_new(warehouse: Warehouse, table: str, rows: DataFrame, count: bool = True) -> int | None:
    """Append rows; with ``count`` the rows are materialized once for the count and the write."""
    if not count:
        warehouse.append(table, rows)
        return None
    rows = rows.persist()
    try:
        n = rows.count()
        if n:
            warehouse.append(table, rows)
    finally:
        rows.unpersist()
    return n


def load_regions(warehouse: Warehouse, lake: LakeStore, count: bool = True) -> int | None:
    """Append lake regions whose code the warehouse lacks (all of them when it is empty)."""
    new = rows_not_stored(lake.read("regions"), warehouse.read("regions"), ["region_code"])
    return _append_new(warehouse, "regions", new, count)


def seed_categories(warehouse: Warehouse, lake: LakeStore, count: bool = True) -> int | None:
    """Seed the category dimension with surrogate keys, only while it has no rows."""
    if warehouse.has_rows("categories"):
        return 0
    return _append_new(warehouse, "categories", seed_category_keys(lake.read("categories")), count)


def run_videos(lake: LakeStore, run_date: str) -> DataFrame:
    """The lake snapshots of one run (a single pruned partition)."""
    return lake.read_partitions("videos", [run_date])


def load_videos(warehouse: Warehouse, lake: LakeStore, run_date: str, count: bool = True) -> int | None:
    """Append the run's unseen videos, one per id, with their category key.

    A rerun adds whatever has arrived since.  A run's row without an id matches
    no stored row, so it always goes in on the run's first load; a repeated
    load, whether or not the first one finished, adds it only if no identical
    row is stored.
    """
    keyed = join_category_key(run_videos(lake, run_date), warehouse.read("categories"))
    chosen = dedup_by_key(keyed).select(*schemas.WAREHOUSE_VIDEO_COLUMNS)
    repeated = warehouse.step_begun(run_date, "videos")
    warehouse.mark_step(run_date, "videos")
    unseen = rows_not_stored if repeated else rows_with_new_keys
    return _append_new(warehouse, "videos", unseen(chosen, warehouse.read("videos"), ["video_id"]), count)


def load_stats(warehouse: Warehouse, lake: LakeStore, run_date: str, count: bool = True) -> int | None:
    """Append the run's counters whose snapshot is not stored; only that date's keys are read."""
    stats = run_videos(lake, run_date).select(*schemas.STATS_COLUMNS)
    stored = warehouse.read("video_stats").where(F.col("ingestion_date_utc") == F.lit(run_date))
    new = rows_not_stored(stats, stored, ["video_id", "ingestion_date_utc", "region_code"])
    return _append_new(warehouse, "video_stats", new, count)


def load_comments(warehouse: Warehouse, lake: LakeStore, run_date: str, count: bool = True) -> int | None:
    """Append the run's lake comments whose id the warehouse lacks, and its row without an id once."""
    comments = lake.read_partitions("comments", [run_date]).select(*schemas.WAREHOUSE_COMMENT_COLUMNS)
    stored = warehouse.read("comments")
    of_run = stored.where(F.col("ingestion_date_utc") == F.lit(run_date))
    new = rows_not_stored(comments, stored, ["comment_id"], of_run)
    return _append_new(warehouse, "comments", new, count)


def warehouse_run(
    warehouse: Warehouse,
    lake: LakeStore,
    run_date: str,
    stop_after: str | None = None,
    tables: tuple[str, ...] = TABLE_ORDER,
    count: bool = True,
) -> list[tuple[str, int | None]]:
    """Load one refined run into the warehouse; returns rows added per table.

    ``tables`` limits the stage to some tables (in load order).  ``stop_after``
    names a table after which the stage stops, as a crash would; running the
    stage again completes it without doubling a row.  With ``count`` the rows
    added to each table are counted (one more job per table).
    """
    require_run_date(run_date)
    require_tables(warehouse)
    steps = {
        "regions": lambda: load_regions(warehouse, lake, count),
        "categories": lambda: seed_categories(warehouse, lake, count),
        "videos": lambda: load_videos(warehouse, lake, run_date, count),
        "video_stats": lambda: load_stats(warehouse, lake, run_date, count),
        "comments": lambda: load_comments(warehouse, lake, run_date, count),
    }
    order = [t for t in TABLE_ORDER if t in tables]
    if stop_after is not None:
        added = []
        for table in order:
            added.append((table, steps[table]()))
            if stop_after == table:
                break
        return added
    # Dimensions first, in order, so no fact is stored without its video; then
    # the two fact appends, which touch different tables, side by side.
    added = [(t, steps[t]()) for t in order if t in ("regions", "categories", "videos")]
    facts = [t for t in order if t not in ("regions", "categories", "videos")]
    added += list(zip(facts, run_together([steps[t] for t in facts])))
    return added


def warehouse_counts(warehouse: Warehouse) -> list[tuple[str, int]]:
    return [(t, warehouse.read(t).count() if warehouse.exists(t) else 0) for t in TABLE_ORDER]
