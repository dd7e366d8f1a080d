"""The export stage: every warehouse table, whole, as one headed CSV file.

CSV follows RFC 4180: fields holding commas, quotes or line breaks are
quoted, quotes inside are doubled, and outer spaces are kept.  Empty text is
written as ``""`` and null as nothing, so :func:`read_csv` gives every value
back unchanged.  The run date is validated but filters nothing.

Publication wants exactly one file per table.  A small table is written by one
task (``coalesce(1)``).  Several tasks turn the rows of a larger one into CSV
side by side, and one more task joins their part files byte by byte, without
parsing a row.  No row is shuffled.  ``single_file=False`` leaves the
part files in a folder, for consumers that accept one.
"""

from __future__ import annotations

import csv
import io
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.dates import require_run_date
from trendlake.plans.parallel import run_together
from trendlake.plans.store import Warehouse, FileSystemHelper
from trendlake.plans.warehouse import TABLE_ORDER
from trendlake.sources.envelopes import filesystem_for, filesystem_uri

NOTES_FILE = "notes.txt"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


# Stored bytes of a table for each task that writes them as CSV.
TASK_BYTES = 2 << 20


def header_line(columns: list[str]) -> bytes:
    out = io.StringIO()
    csv.writer(out, lineterminator=CSV_OPTIONS["lineSep"]).writerow(columns)
    return out.getvalue().encode()


def _join_parts(uri: str, parts: list[str], header: bytes):
    """A ``mapInPandas`` function joining headed part files of a folder into a new file there; returns its name.

    It refers to nothing from this package, so the workers need only pandas and pyarrow.
    """

    def join(batches):
        import shutil
        import uuid

        import pandas as pd
        from pyarrow import fs as arrow_fs

        filesystem, folder = arrow_fs.FileSystem.from_uri(uri)
        for _ in batches:
            name = f"_joined-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{folder}/{name}") as out:
                out.write(header)
                for part in parts:
                    with filesystem.open_input_stream(f"{folder}/{part}", compression=None) as rows:
                        if rows.read(len(header)) != header:
                            raise ValueError(f"{part} does not start with the header")
                        shutil.copyfileobj(rows, out, 8 << 20)
            yield pd.DataFrame({"name": [name]})

    return join


def write_csv(df: DataFrame, folder: str, name: str, single_file: bool = True) -> str:
    """Write ``df`` as ``<folder>/<name>.csv``; returns the path written."""
    spark = df.sparkSession
    files = FileSystemHelper(spark)
    target = f"{folder.rstrip('/')}/{name}.csv"
    if not single_file:
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
        return target
    staging = f"{folder.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    try:
        stored = sum(files.size(x) for x in {path.rsplit("/", 1)[0] for path in df.inputFiles()})
        df.coalesce(1 + stored // TASK_BYTES).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
        parts = sorted(n for n in files.list_names(staging) if n.startswith("part-"))
        whole = parts[0]
        if len(parts) > 1:
            join = _join_parts(filesystem_uri(staging), parts, header_line(df.columns))
            whole = spark.range(1, numPartitions=1).mapInPandas(join, "name string").first()[0]
        if files.exists(target):
            raise FileExistsError(f"{target} already exists")
        files.rename(f"{staging}/{whole}", target)
    finally:
        files.remove_own(staging)
    return target


# Stands for a missing value while a file is parsed, so that empty text stays apart from null.
MISSING = "\uffff\ufffe"


def read_csv(spark: SparkSession, path: str, schema, strict: bool = False) -> DataFrame:
    """Read an exported file back with its table schema; ``strict`` fails on other headers and broken lines."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", MISSING)
    if strict:
        reader = reader.option("enforceSchema", "false").option("mode", "FAILFAST")
    return reader.csv(path)


def export_snapshot(
    spark: SparkSession, warehouse: Warehouse, export_dir: str, run_date: str, single_file: bool = True, notes: str | None = None
) -> list[tuple[str, str, str]]:
    """Publish all five tables as the new folder ``export_dir``; returns (table, file name, path).

    ``notes`` go into a text file beside the tables.

    The files are written side by side into a hidden folder, which is renamed
    once all are complete: readers see the whole export or none of it.  On
    object stores a rename is a copy; there, publish to a store that renames.
    """
    require_run_date(run_date)
    files = FileSystemHelper(spark)
    target = export_dir.rstrip("/")
    if files.exists(target):
        raise FileExistsError(f"{target} already exists")
    parent, name = target.rsplit("/", 1)
    hidden = f"{parent}/_publishing-{name}-{uuid.uuid4().hex[:12]}"

    def write_table(table: str) -> str:
        return write_csv(warehouse.read(table), hidden, table, single_file)

    try:
        run_together([partial(write_table, table) for table in TABLE_ORDER])
        if notes is not None:
            filesystem, folder = filesystem_for(hidden)
            with filesystem.open_output_stream(f"{folder}/{NOTES_FILE}") as out:
                out.write(notes.encode())
        files.rename(hidden, target)
    finally:
        files.remove_own(hidden)
    return [(table, f"{table}.csv", f"{target}/{table}.csv") for table in TABLE_ORDER]
