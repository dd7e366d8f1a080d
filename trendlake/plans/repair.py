"""Repairs of lake and warehouse: late categories, late files and a lost warehouse.

Every repair may be repeated: done again, or finished after a stop, it adds
and changes nothing twice.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions import columns as C
from trendlake.operators import flatten as FL
from trendlake.operators.relational import best_row_per_key, rows_not_stored
from trendlake.plans import warehouse as WH
from trendlake.plans.export import read_csv
from trendlake.plans.parallel import run_together
from trendlake.plans.refine import RefineSettings, upsert_comments
from trendlake.plans.runs import Stores
from trendlake.plans.store import PARTITION_COLUMN, LakeStore, Warehouse

CATEGORY_KEY = ["category_id", "region_code"]

# ---- categories that landed after they were seeded ----------------------------------


def append_missing_categories(stores: Stores, category_items: DataFrame) -> None:
    """Append the categories that lake and warehouse lack; new keys continue after the highest one.

    Rows without a category id are left out; repeated rows of a missing category all go in.
    """
    landed = FL.flatten_categories(category_items).where("category_id is not null")
    lake, warehouse = stores.lake, stores.warehouse
    new = rows_not_stored(landed, lake.read("categories"), CATEGORY_KEY)
    if not new.isEmpty():
        lake.append("categories", new)
    stored = warehouse.read("categories")
    new = rows_not_stored(landed, stored, CATEGORY_KEY)
    if not new.isEmpty():
        highest = stored.agg(F.max("category_key")).first()[0] or 0
        keyed = WH.seed_category_keys(new)
        warehouse.append("categories", keyed.withColumn("category_key", F.col("category_key") + highest))


def mend_video_keys(stores: Stores) -> DataFrame:
    """Give warehouse videos without a category key the one their snapshots lead to; returns those mended.

    Of several matches the earliest run date wins, then the lowest region and
    key.  Known keys and all other columns stay as they are.
    """
    warehouse = stores.warehouse
    videos = warehouse.read("videos")
    lacking = videos.where("video_id is not null and category_key is null").select("video_id")
    snapshots = stores.lake.read("videos").select("video_id", "region_code", "category_id", PARTITION_COLUMN)
    matches = WH.join_category_key(snapshots.join(lacking, "video_id", "left_semi"), warehouse.read("categories"))
    first = F.min(F.struct(PARTITION_COLUMN, "region_code", "category_key", C.category_id_int("category_id").alias("category_id")))
    mended = (
        matches.where("category_key is not null").groupBy("video_id").agg(first.alias("match"))
        .select("video_id", "match.region_code", "match.category_id", "match.category_key")
        .checkpoint()
    )
    if not mended.isEmpty():
        gained = mended.select("video_id", F.col("category_key").alias("gained"))
        keyed = videos.join(gained, "video_id", "left").withColumn("category_key", F.coalesce("category_key", "gained"))
        warehouse.replace("videos", keyed)
    return mended


# ---- files that landed after their run ----------------------------------------------


def catch_up_videos(lake: LakeStore, chart_items: DataFrame, run_date: str, settings: RefineSettings) -> None:
    """Add the snapshots of late chart files that the lake lacks; stored ones stay."""
    batch = FL.flatten_videos(chart_items, settings.clock)
    if not lake.exists("videos"):
        lake.write("videos", batch, "errorifexists")
        return
    new = rows_not_stored(batch, lake.read_partitions("videos", [run_date]), schemas.SNAPSHOT_KEY)
    if not new.isEmpty():
        lake.append("videos", new)


def catch_up_comments(lake: LakeStore, comment_items: DataFrame, run_date: str, settings: RefineSettings) -> None:
    """Load late comment files as if they had been there for their run.

    A comment stored at a later run stays there.  One stored at the same run
    keeps the better of both rows, as if both had come in one batch; the
    run's rows without an id are compared in the same way.
    """
    late = FL.flatten_comments(comment_items, settings.clock)
    if not lake.exists("comments"):
        upsert_comments(lake, late, run_date)
        return
    stored = lake.read("comments").join(late.select("comment_id"), "comment_id", "left_semi")
    unnamed = lake.read_partitions("comments", [run_date]).where("comment_id is null")
    rows = late.withColumn("late", F.lit(True)).unionByName(stored.unionByName(unnamed).withColumn("late", F.lit(False)))
    order = [F.col(PARTITION_COLUMN).desc(), *FL.comment_preference(), F.col("late")]
    # Stored apart, since the upsert rewrites the partitions these rows are compared with.
    better = best_row_per_key(rows, ["comment_id"], order).where("late").drop("late").checkpoint()
    if not better.isEmpty():
        upsert_comments(lake, better, run_date)


def catch_up(stores: Stores, charts: DataFrame, comments: DataFrame, settings: RefineSettings | None = None) -> list[str]:
    """Load the items of late files into lake and warehouse, run by run; returns the run dates.

    The lake ends as if the files had been there in time.  In the warehouse
    stored rows stay, and snapshots, videos and comments it lacks are appended.
    """
    settings = settings or RefineSettings()
    run = C.run_date_text("file_path")
    dates = sorted(x[0] for x in charts.select(run).union(comments.select(run)).distinct().collect())
    for d in dates:
        run_together([
            partial(catch_up_videos, stores.lake, charts.where(run == d), d, settings),
            partial(catch_up_comments, stores.lake, comments.where(run == d), d, settings),
        ])
        WH.warehouse_run(stores.warehouse, stores.lake, d, tables=("videos", "video_stats", "comments"), count=False)
    return dates


def late_arrivals(late_files: DataFrame, charts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per run date with late files, what they bring: snapshots, and videos and comments not seen otherwise.

    An id is new at the first run date of its late files if no file that came
    in time holds it.  Rows without an id are not counted.
    """
    marked = late_files.select("file_path", F.lit(True).alias("late"))

    def ids(items: DataFrame, column: str) -> DataFrame:
        rows = items.where(F.col(column).isNotNull()).join(marked, "file_path", "left")
        return rows.select(C.run_date("file_path").alias("run_date"), C.region_from_directory("file_path").alias("region_code"), F.col(column).alias("id"), F.coalesce("late", F.lit(False)).alias("late"))

    def unseen(rows: DataFrame, name: str) -> DataFrame:
        found = rows.groupBy("id").agg(F.min("run_date").alias("run_date"), F.every("late").alias("only_late"))
        return found.where("only_late").groupBy("run_date").agg(F.count("*").alias(name))

    videos = ids(charts, "id")
    parts = [
        late_files.groupBy("run_date").agg(F.count("*").alias("late_files")),
        videos.where("late").groupBy("run_date").agg(F.countDistinct("id", "region_code").alias("new_snapshots")),
        unseen(videos, "new_videos"),
        unseen(ids(comments, "snippet.topLevelComment.id"), "new_comments"),
    ]
    return reduce(lambda a, b: a.join(b, "run_date", "left"), parts).na.fill(0)


# ---- a lost warehouse ---------------------------------------------------------------


def restore_warehouse(spark: SparkSession, warehouse: Warehouse, export_dir: str) -> list[tuple[str, int]]:
    """Fill an empty warehouse from the CSV files of one export; returns (table, rows).

    All five files must be there and match their tables, and no table may hold
    rows yet.  If a restore stops, repeat it into a new, empty warehouse.  Each
    file is read by one task, since line breaks inside texts keep it whole.
    """
    warehouse.create_all()
    filled = [t for t in WH.TABLE_ORDER if warehouse.has_rows(t)]
    if filled:
        raise ValueError(f"these warehouse tables already hold rows: {', '.join(filled)}")
    rows = {t: read_csv(spark, f"{export_dir.rstrip('/')}/{t}.csv", schemas.WAREHOUSE_TABLES[t], strict=True) for t in WH.TABLE_ORDER}
    run_together([partial(warehouse.append, t, rows[t]) for t in WH.TABLE_ORDER])
    # The runs in the export are loaded: repeating one must not add its rows without an id again.
    for run in warehouse.read("video_stats").select(PARTITION_COLUMN).na.drop().distinct().collect():
        warehouse.mark_step(run[0], "videos")
    return WH.warehouse_counts(warehouse)
