"""The landed feeds as Parquet tables of items.

Each row of a landed table is one element of the ``items`` array of one landed
JSON document: ``file_path`` and ``position`` (1-based place in the array)
record its lineage and ``landed_at`` when the file was written.  The same
shape comes out of :mod:`trendlake.sources.envelopes` when the JSON documents
themselves are read, so every flatten step accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("region_lists", "category_lists", "video_charts", "comment_threads", "run_requests")


class LandedTables:
    """Reads the landed feeds from a folder holding ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; the file listing and schema are resolved once."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def region_lists(self) -> DataFrame:
        return self.read("region_lists")

    def category_lists(self) -> DataFrame:
        return self.read("category_lists")

    def video_charts(self) -> DataFrame:
        return self.read("video_charts")

    def comment_threads(self) -> DataFrame:
        return self.read("comment_threads")

    def run_requests(self) -> DataFrame:
        return self.read("run_requests")
