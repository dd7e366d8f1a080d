"""Landed JSON envelopes: writing them at the collector's paths and reading them back.

An envelope is one JSON document per file holding an ``items`` array; its
path carries the run date, the region and, for comments, the chart position.

Writing: Spark shuffles the items by file path and sorts each task's share
by (path, position); each task then streams its files out one after the
other, so no file's items are ever gathered in memory.  A file is written under
a hidden name and renamed once it is whole, so no reader meets half a document
and a retried task simply lands the same files again.  Files are written through
``pyarrow.fs``, which reaches local, HDFS and object-store roots alike.

Reading: always with one of the four fixed schemas, never inferred.  The scan
is permissive, so an empty, blank or truncated document yields no items and
no error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import envelope_schema
from trendlake.sources.landing import MissingInput

# Timestamps keep their microseconds and zone in the JSON text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Item fields of each landed table, as they appear in an envelope.
CHART_FIELDS = ("id", "snippet", "contentDetails", "status", "statistics", "paidProductPlacementDetails")
COMMENT_FIELDS = ("snippet",)
CATEGORY_FIELDS = ("id", "snippet")
REGION_FIELDS = ("id", "snippet")


SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?"


def filesystem_uri(root: str) -> str:
    """``root``, written as Spark takes it, in the form that ``pyarrow.fs`` takes: a URI escapes its path."""
    scheme = re.match(SCHEME, root)
    return scheme[0] + quote(root[scheme.end() :]) if scheme else root


def filesystem_for(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(filesystem_uri(root))


def _write_files(uri: str):
    """A ``mapInPandas`` function writing sorted (path, item JSON) rows as envelopes.

    The returned function refers to nothing from this package, so Spark ships
    it to the Python workers by value and they need only pandas and pyarrow.
    """

    def write(batches):
        import uuid

        from pyarrow import fs as arrow_fs

        filesystem, base = arrow_fs.FileSystem.from_uri(uri)
        written = []
        state = {"path": None, "stream": None, "count": 0}

        def land():
            if state["stream"] is not None:
                state["stream"].write(b"]}\n")
                state["stream"].close()
                filesystem.move(state["hidden"], base.rstrip("/") + "/" + state["path"])
                written.append((state["path"], state["count"]))

        try:
            for batch in batches:
                for path, item in zip(batch["file_path"], batch["item"]):
                    if path != state["path"]:
                        land()
                        folder, name = (base.rstrip("/") + "/" + path).rsplit("/", 1)
                        filesystem.create_dir(folder, recursive=True)
                        hidden = f"{folder}/_{name}.{uuid.uuid4().hex}"
                        state.update(path=path, hidden=hidden, count=0, stream=filesystem.open_output_stream(hidden))
                        state["stream"].write(b'{"items":[')
                    state["stream"].write((b"," if state["count"] else b"") + item.encode("utf-8"))
                    state["count"] += 1
            land()
        except BaseException:
            if state["stream"] is not None and not state["stream"].closed:
                state["stream"].close()
                filesystem.delete_file(state["hidden"])
            raise
        yield pd.DataFrame(written, columns=["file_path", "items"])

    return write


def land_envelopes(items: DataFrame, root: str, fields: Sequence[str], once: Sequence[str] | None = ("file_path", "position")) -> DataFrame:
    """Write one envelope per distinct ``file_path`` under ``root``; returns (file_path, items).

    Items go in ascending position, one for each value of the columns ``once``,
    so exact repeated rows land once.  Existing files are replaced.  The result
    is computed eagerly (the files are written when this returns).
    """
    rows = (items.dropDuplicates(list(once)) if once else items).select(
        "file_path",
        "position",
        F.to_json(F.struct(*fields), {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias("item"),
    )
    ordered = rows.repartition("file_path").sortWithinPartitions("file_path", "position", "item").select("file_path", "item")
    out = ordered.mapInPandas(_write_files(filesystem_uri(root)), "file_path string, items bigint")
    # An eager reliable checkpoint runs the write exactly once and keeps the
    # per-file summary in the shared checkpoint folder, off the driver.
    return out.checkpoint(eager=True)


def read_envelopes(spark: SparkSession, paths: str | Sequence[str], kind: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read envelopes with the fixed schema of ``kind``: one row per file.

    Columns: ``file_path`` (as Spark resolves it) and ``items``.  An unknown
    kind is rejected before anything is read.  ``mode='FAILFAST'`` turns a
    broken document into an error instead of an empty file.

    Where only the last part of a path is open (``comments_*.json``), Spark is
    given the folder and that pattern: it then lists folders, not every file by
    itself.
    """
    _, schema = envelope_schema(kind)
    reader = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", mode)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )
    folders: dict[str | None, list[str]] = {}
    for path in [paths] if isinstance(paths, str) else paths:
        folder, name = path.rsplit("/", 1)
        by_folder = "*" in name
        folders.setdefault(name if by_folder else None, []).append(folder if by_folder else path)
    parts = [
        (reader.json(found) if name is None else reader.json(found, pathGlobFilter=name)).select(
            F.col("_metadata.file_path").alias("file_path"), "items"
        )
        for name, found in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def relative_path(path_col: str, root: str):
    """A scanned file path relative to ``root``.

    Scanned paths are URIs (``file:/...``, ``hdfs://host/...``) with escaped
    characters; both sides are compared on their plain path part only.
    """
    plain = F.url_decode(F.replace(F.regexp_replace(path_col, SCHEME, ""), F.lit("+"), F.lit("%2B")))
    prefix = re.sub(SCHEME, "", root).rstrip("/") + "/"
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(F.col(path_col))


def envelope_items(envelopes: DataFrame, root: str) -> DataFrame:
    """One row per item with its 1-based ``position`` and the file path relative to ``root``."""
    exploded = envelopes.select(
        relative_path("file_path", root).alias("file_path"), F.posexplode("items").alias("_pos", "_item")
    )
    return exploded.select("file_path", (F.col("_pos") + 1).alias("position"), "_item.*")


def item_counts(envelopes: DataFrame, root: str, kind: str) -> DataFrame:
    """Per file: kind, path relative to ``root`` and the number of items read (0 when broken)."""
    key, _ = envelope_schema(kind)
    return envelopes.select(
        F.lit(key).alias("kind"),
        relative_path("file_path", root).alias("file_path"),
        F.coalesce(F.size("items").cast("bigint"), F.lit(0).cast("bigint")).alias("items"),
    )


RUN_FILES = {"chart": "videos.json", "comment": "comments_*.json"}


class EnvelopeLanding:
    """The landing area read from the landed JSON documents under one root.

    Layout: ``raw/<date>/<region>/videos.json``, ``raw/<date>/<region>/comments_<i>.json``,
    ``util/categories/<REGION>.json`` and the stored region list at ``regions_file``.
    """

    def __init__(self, spark: SparkSession, root: str, regions_file: str = "util/regions.json"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.regions_file = regions_file

    def names(self, pattern: str) -> list[str]:
        """Landed files and folders that match ``pattern``, relative to the root."""
        return list(self._matches(pattern))

    def _matches(self, pattern: str) -> Iterator[str]:
        jvm = self.spark.sparkContext._jvm
        root, path = (jvm.org.apache.hadoop.fs.Path(x) for x in (self.root, f"{self.root}/{pattern}"))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        start = len(root.toUri().getPath()) + 1
        names = (status.getPath().toUri().getPath()[start:] for status in found or [])
        return (name for name in names if not name.split("/")[-1].startswith(("_", ".")))

    def has(self, pattern: str) -> bool:
        """Whether anything matches; folders are listed one by one, up to the first match."""
        folder, _, name = pattern.rpartition("/")
        folders = (f"{found}/{name}" for found in self._matches(folder)) if folder else [name]
        return any(next(self._matches(found), None) is not None for found in folders)

    def items(self, pattern: str, kind: str) -> DataFrame:
        """The items of all landed files that match ``pattern``."""
        return envelope_items(read_envelopes(self.spark, f"{self.root}/{pattern}", kind), self.root)

    def run_dates(self, kind: str = "chart") -> list[str]:
        """Run dates that have chart or comment files, ascending."""
        return sorted({name.split("/")[1] for name in self.names(f"raw/*/*/{RUN_FILES[kind]}")})

    def region_items(self, run_date: str) -> DataFrame:
        if not self.has(self.regions_file):
            raise MissingInput(f"no region list at {self.regions_file}")
        return self.items(self.regions_file, "i18n")

    def category_items(self, as_of: str) -> DataFrame:
        return self.items("util/categories/*.json", "video_categories")

    def chart_items(self, run_date: str) -> DataFrame:
        return self.items(f"raw/{run_date}/*/videos.json", "video")

    def comment_items(self, run_date: str) -> DataFrame:
        return self.items(f"raw/{run_date}/*/comments_*.json", "comment")

    def resolve_run(self, run_date: str) -> tuple[DataFrame, DataFrame]:
        """Both inputs of a run, failing before any write when either glob matches nothing."""
        missing = [
            kind
            for kind, pattern in RUN_FILES.items()
            if not self.has(f"raw/{run_date}/*/{pattern}")
        ]
        if missing:
            raise MissingInput(f"run {run_date} has no {' and no '.join(missing)} files")
        return self.chart_items(run_date), self.comment_items(run_date)
