"""Session settings every job relies on, and where jobs keep working tables.

Jobs receive a session they did not build, so they pin what their results
depend on themselves: the session time zone is UTC, because every ``_utc``
column is computed in the session zone.

Working tables (the lake and warehouse a job builds, staging copies of
rewritten partitions, stream checkpoints) live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only on a local master with no
such folder set does a job create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: UTC and adaptive execution, which also sizes the parts of persisted rows.

    Parts of 4 MB let many tasks write one run date's partition, and read it
    again, where Spark's own 64 MB would leave most cores idle.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a local master with none configured, a fresh folder is created and
    registered as the checkpoint folder.  On a cluster a missing setting is
    an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
        root = sc.getCheckpointDir()
    return str(root).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/trendlake/{label}-{uuid.uuid4().hex[:12]}"
