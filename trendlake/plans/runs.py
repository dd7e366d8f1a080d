"""Scheduled runs: refine, warehouse and export chained for one date, and backfills.

A weekly run refines its date into the lake, loads that date into the
warehouse and exports the warehouse.  Runs are strictly in date order with one
writer at a time; each stage is re-runnable, so a run that stopped is simply
repeated.  The loop over run dates is the schedule itself (one iteration per
week); all data work inside an iteration is Spark jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.dates import require_run_date
from trendlake.operators import flatten as FL
from trendlake.operators.relational import require_unambiguous_matches
from trendlake.schemas import SNAPSHOT_KEY
from trendlake.plans import export as EX
from trendlake.plans.parallel import run_together
from trendlake.plans import refine as RF
from trendlake.plans import warehouse as WH
from trendlake.plans.store import LakeStore, ParquetWarehouse, Warehouse

LAKE_TABLES = ("regions", "categories", "videos", "comments")


@dataclass
class Stores:
    """The lake, the warehouse and the export folder of one deployment."""

    lake: LakeStore
    warehouse: Warehouse
    export_root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Stores:
        """Parquet lake, Parquet warehouse and exports side by side under ``root``."""
        root = root.rstrip("/")
        return cls(LakeStore(spark, f"{root}/lake"), ParquetWarehouse(spark, f"{root}/warehouse"), f"{root}/export")


@dataclass
class RunPlan:
    """Which tables a run touches; the default is all of them."""

    lake_tables: tuple[str, ...] = LAKE_TABLES
    warehouse_tables: tuple[str, ...] = WH.TABLE_ORDER
    export: bool = True
    settings: RF.RefineSettings = field(default_factory=RF.RefineSettings)


def refine(landing, stores: Stores, run_date: str, plan: RunPlan) -> None:
    """The refine stage for one date, limited to ``plan.lake_tables``.

    Inputs are resolved and a repeated run's video upsert is checked before
    anything is written; the four tables are then loaded side by side.
    """
    require_run_date(run_date)
    tables = set(plan.lake_tables)
    charts = comments = None
    if {"videos", "comments"} <= tables:
        charts, comments = landing.resolve_run(run_date)
    elif "videos" in tables:
        charts = landing.chart_items(run_date)
    elif "comments" in tables:
        comments = landing.comment_items(run_date)
    lake = stores.lake
    if "videos" in tables and lake.exists("videos") and lake.has_partition("videos", run_date):
        # A repeated run: reject an ambiguous video upsert before anything is written.
        stored = lake.read_partitions("videos", [run_date])
        require_unambiguous_matches(stored, FL.flatten_videos(charts, plan.settings.clock), SNAPSHOT_KEY)
    steps = []
    if "regions" in tables:
        region_items = landing.region_items(run_date)
        steps.append(lambda: RF.load_regions(lake, region_items, plan.settings))
    if "categories" in tables and not lake.exists("categories"):
        category_items = landing.category_items(run_date)
        steps.append(lambda: RF.load_categories(lake, category_items))
    if "videos" in tables:
        steps.append(lambda: RF.load_videos(lake, charts, run_date, plan.settings))
    if "comments" in tables:
        steps.append(lambda: RF.load_comments(lake, comments, run_date, plan.settings))
    run_together(steps)


def load_warehouse(
    stores: Stores, run_date: str, plan: RunPlan, stop_after: str | None = None, count: bool = False
) -> list[tuple[str, int | None]]:
    """The warehouse stage for one date, limited to ``plan.warehouse_tables``."""
    return WH.warehouse_run(stores.warehouse, stores.lake, run_date, stop_after, tuple(plan.warehouse_tables), count)


def weekly_run(spark: SparkSession, landing, stores: Stores, run_date: str, plan: RunPlan | None = None) -> None:
    """Refine, then warehouse, then export one date; stops at the first failed stage.

    The warehouse tables are created once, when a deployment is set up
    (``stores.warehouse.create_all()``); a run that misses one fails.
    """
    plan = plan or RunPlan()
    require_run_date(run_date)
    refine(landing, stores, run_date, plan)
    if plan.warehouse_tables:
        load_warehouse(stores, run_date, plan)
    if plan.export:
        export(spark, stores, run_date)


def export(spark: SparkSession, stores: Stores, run_date: str) -> str:
    """Export the warehouse into a fresh folder under the run's date; returns the folder.

    Every export gets its own folder, so a repeated export never meets files
    of an earlier one.
    """
    folder = f"{stores.export_root}/{run_date}/{uuid.uuid4().hex[:12]}"
    EX.export_snapshot(spark, stores.warehouse, folder, run_date)
    return folder


def backfill(
    spark: SparkSession,
    landing,
    stores: Stores,
    run_dates: Iterable[str] | None = None,
    plan: RunPlan | None = None,
) -> list[str]:
    """Run every date in ascending order, creating the warehouse tables where none exists yet.

    The dates are those of the chart files, or of the comment files when the
    plan loads comments without charts.  Returns the dates run.
    """
    plan = plan or RunPlan()
    if not any(stores.warehouse.exists(t) for t in WH.TABLE_ORDER):
        stores.warehouse.create_all()
    comments_only = "comments" in plan.lake_tables and "videos" not in plan.lake_tables
    if run_dates is None:
        run_dates = landing.run_dates("comment" if comments_only else "chart")
    dates = sorted(run_dates)
    for d in dates:
        weekly_run(spark, landing, stores, d, plan)
    return dates


def table_counts(spark: SparkSession, stores: Stores) -> DataFrame:
    """Row count of the four lake and five warehouse tables."""
    rows = [("lake", t, n) for t, n in RF.lake_counts(stores.lake)]
    rows += [("warehouse", t, n) for t, n in WH.warehouse_counts(stores.warehouse)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


STAGES = ("collect", "refine", "warehouse", "export")


def run_stage(spark: SparkSession, landing, stores: Stores, stage: str, run_date: str) -> str:
    """Run one requested stage for one date; returns a short account of what it did.

    The collect stage fetches from the remote service, which is outside this
    library; here it reports how many expected chart files have not landed
    for the date, which is what a restarted collector would fetch.
    """
    require_run_date(run_date)
    if stage == "collect":
        pending = landing.pending_regions(run_date) if hasattr(landing, "pending_regions") else None
        return "landing checked" if pending is None else f"{pending} chart files pending"
    if stage == "refine":
        refine(landing, stores, run_date, RunPlan(export=False))
        return "lake refined"
    if stage == "warehouse":
        added = WH.warehouse_run(stores.warehouse, stores.lake, run_date)
        return ", ".join(f"{t} +{n}" for t, n in added)
    if stage == "export":
        return f"exported to {export(spark, stores, run_date)}"
    raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")


def process_requests(spark: SparkSession, landing, stores: Stores, requests: DataFrame) -> DataFrame:
    """Execute stage requests in request order; one outcome row per request.

    ``requests`` has ``request_id``, ``stage``, ``run_date``, ``requested_at``
    and ``try_number``.  It is the scheduler's control table (a few rows per
    week), so it is read on the driver.  A request with an invalid date is
    rejected before anything is read; a stage that raises is recorded as
    failed and leaves the tables as they were before its failing write.
    """
    from trendlake.functions.dates import is_valid_run_date

    ordered = requests.orderBy("requested_at", "request_id").collect()
    outcomes = []
    for r in ordered:
        if not is_valid_run_date(r.run_date):
            outcomes.append((r.request_id, r.stage, r.run_date, r.try_number, "rejected", "invalid run date"))
            continue
        try:
            detail = run_stage(spark, landing, stores, r.stage, r.run_date)
            outcomes.append((r.request_id, r.stage, r.run_date, r.try_number, "done", detail))
        except Exception as err:
            outcomes.append((r.request_id, r.stage, r.run_date, r.try_number, "failed", str(err)))
    return spark.createDataFrame(
        outcomes, "request_id bigint, stage string, run_date string, try_number int, status string, detail string"
    )
