"""The collector's landing area as seen by the refine stage.

The refine stage asks four things of a landing: the stored region list, the
category files present at a date, and one run's chart and comment files.
``TableLanding`` answers them from the landed tables; ``EnvelopeLanding``
(in :mod:`trendlake.sources.envelopes`) answers them from the landed JSON
documents themselves.  Both return item rows with ``file_path``, so the
flatten steps never know which one they read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import columns as C
from trendlake.operators import regions as R
from trendlake.sources.landed import LandedTables


def run_day(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


class MissingInput(FileNotFoundError):
    """A run's chart or comment files, or the region list, have not landed."""


#: Partition column of charts and comments that are kept by run.
RUN_FOLDER = "run_folder"


class TableLanding:
    """The landing area backed by the landed tables of one folder.

    A table holds the items of all runs.  With ``work_dir``, a fresh folder,
    charts and comments are stored there by run as soon as a second run asks
    for them, so that going through all runs does not read all rows each time.
    """

    def __init__(self, tables: LandedTables, work_dir: str | None = None):
        self.tables = tables
        self.work_dir = work_dir
        self._first_run: dict[str, str] = {}
        self._by_run: dict[str, DataFrame] = {}
        self._history: list | None = None
        self._landed_runs: dict[str, set[str]] | None = None

    def run_dates(self, kind: str = "chart") -> list[str]:
        """Distinct run dates of the chart or comment files, ascending (one per weekly run)."""
        return sorted(d for d in self._runs_with_files()[kind] if d is not None)

    def _stored_fetch(self, run_date: str):
        """The fetch date of the region list stored as of ``run_date``.

        The keep-or-replace history has one row per weekly fetch and holds
        dates only, so it is computed once and kept on the driver.
        """
        if self._history is None:
            history = R.stored_list_history(self.tables.region_lists())
            self._history = sorted(r[0] for r in history.where("replaced").select("fetched_on").collect())
        target = run_day(run_date)
        stored = [d for d in self._history if d <= target]
        return stored[-1] if stored else None

    def region_items(self, run_date: str) -> DataFrame:
        """Items of the stored region list as it stands at ``run_date``.

        The stored list is the last fetch on or before the run that replaced
        it (see :func:`trendlake.operators.regions.stored_list_history`);
        exact repeated rows of that fetch count once.
        """
        stored = self._stored_fetch(run_date)
        if stored is None:
            raise MissingInput(f"no region list is stored as of {run_date}")
        lists = self.tables.region_lists()
        return lists.where(F.col("fetched_on") == F.lit(stored)).distinct()

    def pending_regions(self, run_date: str) -> int:
        """Expected regions (the list in force plus the global chart) with no chart file yet."""
        from trendlake.operators.regions import pending_captures

        runs = self.tables.spark.createDataFrame([(run_day(run_date),)], "run_date date")
        return pending_captures(runs, self.tables.region_lists(), self.tables.video_charts()).count()

    def category_items(self, as_of: str) -> DataFrame:
        """Category file items that had landed by the end of ``as_of`` (UTC)."""
        cats = self.tables.category_lists()
        return cats.where(F.to_date("landed_at") <= F.to_date(F.lit(as_of)))

    def _split(self, name: str, items: DataFrame) -> DataFrame:
        """``items`` stored under the work folder with one partition per run.

        Every task writes its own share of each run, so no row is shuffled and
        a run is later read from several files at once.
        """
        folder = f"{self.work_dir}/{name}"
        keyed = items.withColumn(RUN_FOLDER, C.run_date_text("file_path"))
        keyed.write.partitionBy(RUN_FOLDER).parquet(folder)
        return items.sparkSession.read.schema(keyed.schema).parquet(folder)

    def _run_items(self, name: str, items: DataFrame, run_date: str, file_pattern: str) -> DataFrame:
        if self.work_dir is not None and self._first_run.setdefault(name, run_date) != run_date:
            if name not in self._by_run:
                self._by_run[name] = self._split(name, items)
            items = self._by_run[name].where(F.col(RUN_FOLDER) == F.lit(run_date)).drop(RUN_FOLDER)
        prefix = f"raw/{run_date}/"
        return items.where(F.col("file_path").startswith(prefix)).where(C.file_name("file_path").rlike(file_pattern))

    def chart_items(self, run_date: str) -> DataFrame:
        """Items of ``raw/<run_date>/<any region>/videos.json``."""
        return self._run_items("charts", self.tables.video_charts(), run_date, r"^videos\.json$")

    def comment_items(self, run_date: str) -> DataFrame:
        """Items of ``raw/<run_date>/<any region>/comments_<i>.json``."""
        return self._run_items("comments", self.tables.comment_threads(), run_date, r"^comments_[0-9]+\.json$")

    def _runs_with_files(self) -> dict[str, set[str]]:
        """Run dates that have chart files and comment files, found once per landing."""
        if self._landed_runs is None:
            def dates(df: DataFrame, pattern: str) -> set[str]:
                rows = df.where(C.file_name("file_path").rlike(pattern)).select(C.run_date_text("file_path")).distinct()
                return {r[0] for r in rows.collect()}

            self._landed_runs = {
                "chart": dates(self.tables.video_charts(), r"^videos\.json$"),
                "comment": dates(self.tables.comment_threads(), r"^comments_[0-9]+\.json$"),
            }
        return self._landed_runs

    def resolve_run(self, run_date: str) -> tuple[DataFrame, DataFrame]:
        """Both inputs of a run, failing before any write when either is missing."""
        landed = self._runs_with_files()
        missing = [kind for kind in ("chart", "comment") if run_date not in landed[kind]]
        if missing:
            raise MissingInput(f"run {run_date} has no {' and no '.join(missing)} files")
        return self.chart_items(run_date), self.comment_items(run_date)
