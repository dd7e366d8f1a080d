"""Stored intermediate results."""

from pathlib import Path

from trendlake.llm.arrow_tasks import checkpointed_alone


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in manager.localDirsString() for f in Path(folder).rglob("shuffle_*")}


def test_a_stored_result_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(0, 1000, 1, 4).repartition(3, "id")
    stored = checkpointed_alone(rows)
    assert not shuffle_files(spark) - before
    assert stored.count() == 1000 == rows.count()
