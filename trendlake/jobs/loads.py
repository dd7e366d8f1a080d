"""Jobs that build and maintain the lake and the warehouse from the landed feeds.

Each job takes a session and the folder of landed tables, builds its lake and
warehouse in a fresh folder under the cluster's shared checkpoint folder (see
:mod:`trendlake.session`) and returns a DataFrame read back from what it
wrote.  Jobs that replay history run every run date in ascending order, as
the weekly schedule would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake import schemas, session
from trendlake.functions import columns as C
from trendlake.functions.dates import require_run_date
from trendlake.operators import flatten as FL
from trendlake.operators.relational import best_row_per_key, rows_with_new_keys
from trendlake.operators.warehouse_reports import category_performance
from trendlake.plans import export as EX
from trendlake.plans import refine as RF
from trendlake.plans import runs as RUN
from trendlake.plans import warehouse as WH
from trendlake.plans.store import check_warehouse_table
from trendlake.sources.landed import LandedTables
from trendlake.sources.landing import TableLanding


class JobContext:
    """Landed tables, their landing view and a fresh set of stores."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str):
        session.prepare(spark)
        self.spark = spark
        self.tables = LandedTables(spark, tables_dir)
        self.root = session.new_work_dir(spark, label)
        self.landing = TableLanding(self.tables, f"{self.root}/landed")
        self.stores = RUN.Stores.under(spark, self.root)

    def replay(self, lake_tables=RUN.LAKE_TABLES, warehouse_tables=(), dates=None) -> list[str]:
        plan = RUN.RunPlan(tuple(lake_tables), tuple(warehouse_tables), export=False)
        return RUN.backfill(self.spark, self.landing, self.stores, dates, plan)


def first_run(job: JobContext) -> str:
    return job.landing.run_dates()[0]


# ---- lake ----------------------------------------------------------------------------


def lake_load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake regions table after every run: first list plus sentinel, then unseen codes."""
    job = JobContext(spark, tables_dir, "lake-regions")
    job.replay(["regions"])
    return job.stores.lake.read("regions")


def lake_load_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake categories table, written once at the first run."""
    job = JobContext(spark, tables_dir, "lake-categories")
    job.replay(["categories"])
    return job.stores.lake.read("categories")


def lake_load_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitioned lake video table after creating it and upserting every later run."""
    job = JobContext(spark, tables_dir, "lake-videos")
    job.replay(["videos"])
    return job.stores.lake.read("videos")


def lake_load_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitioned lake comment table after upserting every run on comment id."""
    job = JobContext(spark, tables_dir, "lake-comments")
    job.replay(["comments"])
    return job.stores.lake.read("comments")


def refine_run(spark: SparkSession, tables_dir: str, run_date: str = "2025-08-06") -> DataFrame:
    """Refine every run up to ``run_date`` from an empty lake; row count per lake table.

    The date is validated and its inputs resolved before anything is written.
    """
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "refine")
    job.landing.resolve_run(run_date)
    job.replay(RUN.LAKE_TABLES, (), [d for d in job.landing.run_dates() if d <= run_date])
    return spark.createDataFrame(RF.lake_counts(job.stores.lake), "table_name string, row_count bigint")


# ---- warehouse -----------------------------------------------------------------------


def warehouse_load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse regions table after every run."""
    job = JobContext(spark, tables_dir, "wh-regions")
    job.replay(["regions"], ["regions"])
    return job.stores.warehouse.read("regions")


def warehouse_seed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse categories table, seeded once with surrogate keys."""
    job = JobContext(spark, tables_dir, "wh-categories")
    job.replay(["categories"], ["categories"])
    return job.stores.warehouse.read("categories")


def warehouse_load_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse video dimension after every run; the first write of a video wins."""
    job = JobContext(spark, tables_dir, "wh-videos")
    job.replay(["categories", "videos"], ["categories", "videos"])
    return job.stores.warehouse.read("videos")


def warehouse_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse snapshot fact table after every run."""
    job = JobContext(spark, tables_dir, "wh-stats")
    job.replay(["videos"], ["video_stats"])
    return job.stores.warehouse.read("video_stats")


def warehouse_load_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse comments after every run; the first run bringing a comment fixes it."""
    job = JobContext(spark, tables_dir, "wh-comments")
    job.replay(["comments"], ["comments"])
    return job.stores.warehouse.read("comments")


def warehouse_run(spark: SparkSession, tables_dir: str, run_date: str = "2025-08-06") -> DataFrame:
    """The warehouse stage of ``run_date`` after all earlier runs; rows added per table."""
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "wh-run")
    earlier = [d for d in job.landing.run_dates() if d < run_date]
    job.replay(RUN.LAKE_TABLES, WH.TABLE_ORDER, earlier)
    RUN.refine(job.landing, job.stores, run_date, RUN.RunPlan(export=False))
    added = WH.warehouse_run(job.stores.warehouse, job.stores.lake, run_date)
    return spark.createDataFrame(added, "table_name string, rows_added bigint")


def category_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, region and category, charted videos, views and like rate from the warehouse after every run."""
    job = JobContext(spark, tables_dir, "category-report")
    job.replay(["regions", "categories", "videos"], ["regions", "categories", "videos", "video_stats"])
    return category_performance(*(job.stores.warehouse.read(x) for x in ("regions", "categories", "videos", "video_stats")))


# ---- whole runs ----------------------------------------------------------------------


def weekly_run_end_to_end(spark: SparkSession, tables_dir: str, run_date: str = "2025-08-06") -> DataFrame:
    """Refine, warehouse and export ``run_date`` after all earlier runs; nine table counts."""
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "weekly")
    earlier = [d for d in job.landing.run_dates() if d < run_date]
    job.replay(RUN.LAKE_TABLES, WH.TABLE_ORDER, earlier)
    RUN.weekly_run(spark, job.landing, job.stores, run_date)
    return RUN.table_counts(spark, job.stores)


def backfill_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build lake and warehouse from nothing over every run date; nine table counts."""
    job = JobContext(spark, tables_dir, "backfill")
    RUN.backfill(spark, job.landing, job.stores)
    return RUN.table_counts(spark, job.stores)


def export_snapshot_csv(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Export the backfilled warehouse as one headed CSV per table; records read back per file."""
    if run_date is not None:
        require_run_date(run_date)
    job = JobContext(spark, tables_dir, "export")
    dates = job.replay(RUN.LAKE_TABLES, WH.TABLE_ORDER)
    run_date = run_date or dates[-1]
    folder = RUN.export(spark, job.stores, run_date)
    written = [(t, f"{t}.csv", f"{folder}/{t}.csv") for t in WH.TABLE_ORDER]
    rows = []
    for table, file_name, path in written:
        back = EX.read_csv(spark, path, schemas.WAREHOUSE_TABLES[table])
        rows.append((table, file_name, back.count()))
    return spark.createDataFrame(rows, "table_name string, file_name string, rows bigint")


def scan_warehouse_table(spark: SparkSession, tables_dir: str, table: str = "video_stats") -> DataFrame:
    """One whole warehouse table after the backfill; names outside the five fail."""
    check_warehouse_table(table)
    job = JobContext(spark, tables_dir, "wh-scan")
    job.replay(RUN.LAKE_TABLES, WH.TABLE_ORDER)
    return job.stores.warehouse.read(table)


def process_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execute the scheduler's stage requests in order, retries and manual replays included.

    Starts from an empty lake and warehouse; one outcome row per request
    (done, failed with the error, or rejected for an invalid date).
    """
    job = JobContext(spark, tables_dir, "requests")
    job.stores.warehouse.create_all()
    return RUN.process_requests(spark, job.landing, job.stores, job.tables.run_requests())


def replay_old_run(spark: SparkSession, tables_dir: str, run_date: str = "2025-08-06") -> DataFrame:
    """Replay an old run's comment refine after the backfill: comments that move back to it.

    The lake comments as they were before the replay are written out first,
    since the replay rewrites the very partitions they are read from.
    """
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "replay")
    job.replay(RUN.LAKE_TABLES, WH.TABLE_ORDER)
    lake, wh = job.stores.lake, job.stores.warehouse
    before_path = f"{job.root}/comments_before_replay"
    lake.read("comments").select("comment_id", "ingestion_date_utc", "like_count").write.parquet(before_path)
    before = spark.read.parquet(before_path)
    counts_before = WH.warehouse_counts(wh)
    batch = FL.flatten_comments(job.landing.comment_items(run_date))
    RF.upsert_comments(lake, batch, run_date)
    WH.warehouse_run(wh, lake, run_date)
    if WH.warehouse_counts(wh) != counts_before:
        raise RuntimeError("replaying an old run changed the warehouse")
    moved = batch.where(F.col("comment_id").isNotNull()).select(
        "comment_id", F.col("like_count").alias("like_count_after")
    ).join(
        before.select(
            "comment_id",
            F.col("ingestion_date_utc").alias("previous_date"),
            F.col("like_count").alias("like_count_before"),
        ),
        "comment_id",
    )
    return moved.where(F.col("previous_date") > F.lit(run_date)).select(
        "comment_id", "previous_date", "like_count_before", "like_count_after"
    )


# ---- sinks and scans -----------------------------------------------------------------


def sink_lake_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all flattened videos partitioned by ingestion date; rows read back per partition."""
    job = JobContext(spark, tables_dir, "sink-partitioned")
    lake = job.stores.lake
    lake.write("videos", FL.flatten_videos(job.tables.video_charts()), "errorifexists")
    return lake.read("videos").groupBy("ingestion_date_utc").agg(F.count("*").alias("rows"))


def scan_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all flattened videos to the lake and read the table back with its declared schema."""
    job = JobContext(spark, tables_dir, "scan-lake")
    lake = job.stores.lake
    lake.write("videos", FL.flatten_videos(job.tables.video_charts()), "errorifexists")
    return lake.read("videos")


# ---- keyed steps of one run ----------------------------------------------------------


def _seeded_categories(job: JobContext) -> DataFrame:
    """The category dimension as the first run seeds it."""
    lake_categories = FL.flatten_categories(job.landing.category_items(first_run(job)))
    return WH.seed_category_keys(lake_categories)


def join_category_key(spark: SparkSession, tables_dir: str, run_date: str = "2025-07-30") -> DataFrame:
    """Each video row of ``run_date`` with its category key (null on a miss)."""
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "category-key")
    videos = FL.flatten_videos(job.landing.chart_items(run_date))
    keyed = WH.join_category_key(videos, _seeded_categories(job))
    return keyed.select("video_id", "region_code", "category_id", "category_key")


def dedup_by_key(spark: SparkSession, tables_dir: str, run_date: str = "2025-07-30") -> DataFrame:
    """One keyed row per video id of ``run_date``, preferring a known category key."""
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "dedup-key")
    videos = FL.flatten_videos(job.landing.chart_items(run_date))
    chosen = WH.dedup_by_key(WH.join_category_key(videos, _seeded_categories(job)))
    return chosen.select("video_id", "region_code", "category_key")


def anti_join_new_keys(spark: SparkSession, tables_dir: str, run_date: str = "2025-10-08") -> DataFrame:
    """Comment rows of ``run_date``'s batch whose id no earlier run has stored.

    The ids stored after loading the earlier runs are exactly the ids of
    their batches, so only that key set is built.
    """
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "new-keys")
    comments = job.tables.comment_threads()
    batch = FL.flatten_comments(job.landing.comment_items(run_date))
    earlier = comments.where(C.run_date_text("file_path") < F.lit(run_date)).select(
        F.col("snippet.topLevelComment.id").alias("comment_id")
    )
    return rows_with_new_keys(batch, earlier, ["comment_id"]).select(
        "comment_id", "video_id", "like_count", "ingestion_date_utc"
    )


def merge_comments(spark: SparkSession, tables_dir: str, run_date: str = "2025-12-03") -> DataFrame:
    """Upsert ``run_date``'s comment batch into the lake comments of the earlier runs.

    The stored table is built directly in its loaded form (each comment at
    the latest earlier run holding it, one null-id row per run), then the
    batch is merged through the same partition-rewriting upsert the refine
    stage uses.
    """
    require_run_date(run_date)
    job = JobContext(spark, tables_dir, "merge-comments")
    lake = job.stores.lake
    comments = job.tables.comment_threads()
    earlier = FL.flatten_comments(comments.where(C.run_date_text("file_path") < F.lit(run_date)))
    keyed = best_row_per_key(
        earlier.where(F.col("comment_id").isNotNull()), ["comment_id"], [F.col("ingestion_date_utc").desc()]
    )
    stored = keyed.unionByName(earlier.where(F.col("comment_id").isNull()))
    lake.write("comments", stored, "errorifexists")
    batch = FL.flatten_comments(job.landing.comment_items(run_date))
    RF.upsert_comments(lake, batch, run_date)
    return lake.read("comments")
