"""Where the lake and the warehouse keep their tables.

``LakeStore`` keeps each lake table as a Parquet folder; videos and comments
are partitioned by ``ingestion_date_utc``.  An upsert rewrites only the
partitions it touches, with a dynamic partition overwrite: Spark stages the
new partitions and swaps them in when the job commits.  A partition whose
rows all moved elsewhere is cleared with a static ``INSERT OVERWRITE`` of no
rows, so no stale copy stays behind.  This assumes a single writer per table,
as the weekly schedule guarantees.

The warehouse is a set of five append-only tables behind one small interface,
with a Parquet implementation and a JDBC implementation.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake import schemas

WRITE_MODES = ("append", "overwrite", "ignore", "errorifexists", "error")

LAKE_SCHEMAS = {
    "regions": schemas.LAKE_REGIONS,
    "categories": schemas.LAKE_CATEGORIES,
    "videos": schemas.LAKE_VIDEOS,
    "comments": schemas.LAKE_COMMENTS,
}
PARTITION_COLUMN = "ingestion_date_utc"
PARTITIONED = ("videos", "comments")


def check_mode(mode: str) -> str:
    """Accept only Spark's four save modes (``error`` is ``errorifexists``)."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    return mode


class FileSystemHelper:
    """Existence checks and removal of folders this process created, via Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def remove_own(self, path: str) -> None:
        """Remove a folder created earlier in the same run (staging only)."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        p, fs = self._fs(path)
        fs.create(p, True).close()

    def rename(self, src: str, dst: str) -> None:
        s, fs = self._fs(src)
        d, _ = self._fs(dst)
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")

    def holds_table(self, path: str) -> bool:
        """Whether a folder holds data files, partitions or the marker of a finished write.

        Clusters may turn the marker off, and a partitioned table without rows
        has nothing but the marker.
        """
        return any(n == "_SUCCESS" or not n.startswith(("_", ".")) for n in self.list_names(path))

    def size(self, uri: str) -> int:
        """Bytes of all files below a folder, given as the URI that Spark reports for it."""
        p = self._jvm.org.apache.hadoop.fs.Path(self._jvm.java.net.URI(uri))
        return p.getFileSystem(self._conf).getContentSummary(p).getLength()

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


def by_partition(rows: DataFrame) -> DataFrame:
    """``rows`` dealt so that each table partition gets few files, and a large one several of even size.

    Without it every task writes a file into every partition, and the table
    soon consists of more files than rows can justify.
    """
    return rows.hint("rebalance", PARTITION_COLUMN)


class LakeStore:
    """Lake tables as Parquet (or another file format) folders under one root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.files = FileSystemHelper(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType:
        return LAKE_SCHEMAS[table]

    def exists(self, table: str) -> bool:
        """A table exists once a write has committed it."""
        return self.files.holds_table(self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read with the declared schema, so the partition column stays text."""
        schema = self.schema(table)
        df = self.spark.read.schema(schema).format(self.fmt).load(self.path(table))
        return df.select(*schema.fieldNames())

    def has_partition(self, table: str, value: str) -> bool:
        """Whether a partition folder of ``table`` exists for ``value``."""
        return self.files.exists(f"{self.path(table)}/{PARTITION_COLUMN}={value}")

    def append(self, table: str, df: DataFrame) -> None:
        self.write(table, df, "append")

    def read_partitions(self, table: str, dates: Iterable[str]) -> DataFrame:
        """Only the given ingestion-date partitions (pruned at the scan)."""
        return self.read(table).where(F.col(PARTITION_COLUMN).isin(list(dates)))

    def write(self, table: str, df: DataFrame, mode: str) -> None:
        """Write a whole table in one of Spark's save modes."""
        check_mode(mode)
        rows = df.select(*self.schema(table).fieldNames())
        if table in PARTITIONED:
            by_partition(rows).write.mode(mode).format(self.fmt).partitionBy(PARTITION_COLUMN).save(self.path(table))
        else:
            rows.write.mode(mode).format(self.fmt).save(self.path(table))

    def replace_partitions(self, table: str, rows: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Make ``rows`` the whole content of the partitions they fall in.

        A dynamic partition overwrite: Spark stages the output and swaps in
        only the partitions present in ``rows`` when the job commits, so the
        rows may be computed from those very partitions, a job that fails
        before its commit leaves the table as it was, and every other
        partition is untouched.  The commit replaces one partition after the
        other; if the driver stops during it, one may be missing, and the run
        dates being written have to be refined again.
        Partitions listed in ``emptied`` lose all their rows.
        """
        cols = self.schema(table).fieldNames()
        (
            by_partition(rows.select(*cols))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .format(self.fmt)
            .partitionBy(PARTITION_COLUMN)
            .save(self.path(table))
        )
        emptied = sorted(set(emptied))
        if emptied:
            self._clear_partitions(table, emptied)

    def _clear_partitions(self, table: str, partitions: list[str]) -> None:
        name = f"trendlake_clear_{uuid.uuid4().hex[:12]}"
        schema = self.schema(table)
        data_cols = [f for f in schema.fields if f.name != PARTITION_COLUMN]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = self.path(table).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING {self.fmt} PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
        )
        try:
            empty_select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for p in partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = '{p}') "
                    f"SELECT * FROM (SELECT {empty_select}) WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


# ---- warehouse ---------------------------------------------------------------------


def check_warehouse_table(name: str) -> str:
    """Only the five warehouse tables may be read or written."""
    if name not in schemas.WAREHOUSE_TABLES:
        raise ValueError(f"unknown warehouse table {name!r}; expected one of {sorted(schemas.WAREHOUSE_TABLES)}")
    return name


class Warehouse:
    """The five append-only warehouse tables; subclasses choose the storage."""

    spark: SparkSession

    def exists(self, table: str) -> bool:
        raise NotImplementedError

    def _read(self, table: str) -> DataFrame:
        raise NotImplementedError

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        raise NotImplementedError

    def read(self, table: str) -> DataFrame:
        check_warehouse_table(table)
        return self._read(table)

    def has_rows(self, table: str) -> bool:
        return self.exists(table) and self._probe_rows(table)

    def _probe_rows(self, table: str) -> bool:
        return not self.read(table).isEmpty()

    def write(self, table: str, df: DataFrame, mode: str = "append") -> None:
        check_warehouse_table(table)
        check_mode(mode)
        self._write(table, df.select(*schemas.WAREHOUSE_TABLES[table].fieldNames()), mode)

    def append(self, table: str, df: DataFrame) -> None:
        self.write(table, df, "append")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows``, which may be computed from the table itself, its whole content."""
        self.write(table, rows.checkpoint(), "overwrite")

    steps_root: str | None = None

    def step_begun(self, run_date: str, step: str) -> bool:
        """Whether a per-run load step has begun to write for ``run_date``."""
        return self.steps_root is not None and FileSystemHelper(self.spark).exists(f"{self.steps_root}/{run_date}/{step}")

    def mark_step(self, run_date: str, step: str) -> None:
        """Record that a per-run load step is about to write."""
        if self.steps_root is not None:
            FileSystemHelper(self.spark).touch(f"{self.steps_root}/{run_date}/{step}")

    def create(self, table: str) -> None:
        """Create an empty table with its declared schema (no-op if present)."""
        check_warehouse_table(table)
        if self.exists(table):
            return
        empty = self.spark.createDataFrame([], schemas.WAREHOUSE_TABLES[table])
        self._write(table, empty, "ignore")

    def create_all(self) -> None:
        for t in schemas.WAREHOUSE_TABLES:
            self.create(t)


class ParquetWarehouse(Warehouse):
    """Warehouse tables as Parquet folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystemHelper(spark)
        self.steps_root = f"{self.root}/_steps"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        check_warehouse_table(table)
        return self.files.holds_table(self.path(table))

    def _read(self, table: str) -> DataFrame:
        schema = schemas.WAREHOUSE_TABLES[table]
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.mode(mode).parquet(self.path(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows``, which may be computed from the table itself, its whole content.

        They are first written to a folder ``_next-<table>-...`` beside the
        table.  If the driver stops while the table is overwritten, that folder
        still holds the whole new content.
        """
        staged = f"{self.root}/_next-{check_warehouse_table(table)}-{uuid.uuid4().hex[:12]}"
        schema = schemas.WAREHOUSE_TABLES[table]
        rows.select(*schema.fieldNames()).write.parquet(staged)
        self.write(table, self.spark.read.schema(schema).parquet(staged), "overwrite")
        self.files.remove_own(staged)


class JdbcWarehouse(Warehouse):
    """Warehouse tables in a relational database reached over JDBC.

    Writes go in batches of ``batch_size`` over at most ``write_connections``
    connections.  ``read_partitions`` maps a table to (numeric column, lower
    bound, upper bound, partitions) so large tables are read in parallel
    ranges instead of one connection.  Table existence is probed with a zero-row query and row
    presence with a ``COUNT(*)`` pushed into the database.  ``steps_root``
    names a shared folder for the per-run step markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        batch_size: int = 5000,
        write_connections: int = 4,
        steps_root: str | None = None,
        read_partitions: dict[str, tuple[str, int, int, int]] | None = None,
    ):
        self.spark = spark
        self.steps_root = steps_root
        self.read_partitions = dict(read_partitions or {})
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.write_connections = write_connections

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def exists(self, table: str) -> bool:
        check_warehouse_table(table)
        try:
            self._reader().option("query", f"SELECT * FROM {table} WHERE 1 = 0").load()
        except Exception:
            # An unreachable database fails here too, and must not read as a missing table.
            self._reader().option("query", "SELECT 1 AS one").load()
            return False
        return True

    def _probe_rows(self, table: str) -> bool:
        probe = self._reader().option("query", f"SELECT COUNT(*) AS n FROM {table}").load()
        return probe.first()[0] > 0

    def _read(self, table: str) -> DataFrame:
        """Read a table; with a configured numeric column the read is split into ranges."""
        schema = schemas.WAREHOUSE_TABLES[table]
        reader = self._reader().option("dbtable", table)
        if table in self.read_partitions:
            column, lower, upper, parts = self.read_partitions[table]
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", parts)
            )
        return reader.load().select(*schema.fieldNames())

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        w = (
            df.write.format("jdbc")
            .mode(mode)
            .option("url", self.url)
            .option("dbtable", table)
            .option("batchsize", self.batch_size)
            .option("numPartitions", self.write_connections)
        )
        for k, v in self.properties.items():
            w = w.option(k, v)
        w.save()
