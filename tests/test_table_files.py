"""The number of files and micro-batches stays small however many tasks write or rows arrive."""

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.jobs.streams import FILES_PER_WAVE, _replay
from trendlake.plans import export as EX
from trendlake.plans.export import write_csv
from trendlake.sources.envelopes import EnvelopeLanding, read_envelopes
from trendlake.sources.landed import LandedTables
from trendlake.sources.landing import TableLanding
from trendlake.plans.store import PARTITION_COLUMN, LakeStore
from trendlake.streaming import counts as SC


def files_per_partition(rows):
    return Counter(path.rsplit("/", 2)[-2] for path in rows.inputFiles())


def test_many_tasks_leave_one_file_per_small_partition(spark, tmp_path):
    lake = LakeStore(spark, str(tmp_path))
    date = F.concat(F.lit("2025-07-0"), (F.col("id") % 3 + 1).cast("string"))
    rows = spark.range(0, 900, 1, 12).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LAKE_VIDEOS if f.name not in ("video_id", PARTITION_COLUMN)),
        F.col("id").cast("string").alias("video_id"),
        date.alias(PARTITION_COLUMN),
    )
    lake.write("videos", rows, "errorifexists")
    assert set(files_per_partition(lake.read("videos")).values()) == {1}
    lake.replace_partitions("videos", rows)
    assert set(files_per_partition(lake.read("videos")).values()) == {1}
    assert lake.read("videos").count() == 900


def test_a_wave_arrives_in_a_fixed_number_of_files(spark, tmp_path):
    items = spark.range(500).select(
        F.concat(F.lit("raw/2025-07-02/"), F.col("id").cast("string"), F.lit("/videos.json")).alias("file_path"),
        F.timestamp_seconds(F.col("id")).alias("landed_at"),
    )
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _replay(items, 2, str(tmp_path / "incoming"), lambda: None)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    landed = spark.read.parquet(str(tmp_path / "incoming" / "*"))
    assert landed.count() == 500
    assert max(files_per_partition(landed).values()) <= FILES_PER_WAVE


def test_one_query_keeps_both_chart_counts(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None)]
    items = spark.createDataFrame([("raw/2025-07-02/AB/videos.json", p, i) for p, i in rows], "file_path string, position int, id string")
    items.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(items.schema).parquet(str(tmp_path / "in"))
    SC.run_counts(SC.chart_keys(stream), str(tmp_path / "out"), str(tmp_path / "state"))
    assert [tuple(r)[1:] for r in SC.read_counts(spark, str(tmp_path / "out")).collect()] == [("AB", 3, 1)]
    assert len(list((tmp_path / "state").iterdir())) == 1


def test_later_runs_read_their_own_rows_only(spark, sf001, tmp_path):
    whole, by_run = TableLanding(LandedTables(spark, sf001)), TableLanding(LandedTables(spark, sf001), str(tmp_path))
    first, second = whole.run_dates()[:2]
    for run in (first, second, first):
        for kind in ("chart_items", "comment_items"):
            mine, expected = getattr(by_run, kind)(run), getattr(whole, kind)(run)
            assert mine.schema == expected.schema and mine.count() == expected.count() > 0
            assert mine.select("file_path", "position").exceptAll(expected.select("file_path", "position")).isEmpty()
    plan = by_run.chart_items(second)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(run_folder" in plan


def test_envelopes_are_listed_by_folder(spark, tmp_path):
    for name in ("comments_1.json", "comments_2.json", "videos.json"):
        (tmp_path / name).write_text('{"items": []}')
    found = read_envelopes(spark, f"{tmp_path}/comments_*.json", "comment")
    assert sorted(r["file_path"].rsplit("/", 1)[1] for r in found.collect()) == ["comments_1.json", "comments_2.json"]
    assert "InMemoryFileIndex(1 paths)" in found._jdf.queryExecution().toString()


def test_an_export_shuffles_nothing(spark, tmp_path):
    spark.range(0, 100, 1, 4).write.parquet(str(tmp_path / "table"))
    sc = spark.sparkContext
    table = spark.read.parquet(str(tmp_path / "table"))
    sc.setJobGroup("one-export", "one export")
    try:
        write_csv(table, str(tmp_path), "table")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("one-export")) == 1
    assert (tmp_path / "table.csv").read_text().count("\n") == 101


def test_many_tasks_write_the_one_file_of_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(EX, "TASK_BYTES", 64)
    spark.range(0, 40, 1, 4).selectExpr("id", "concat('a \"b\",\n', id) text").write.parquet(str(tmp_path / "a table"))

    def with_task(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().partitionId())

    table = spark.read.parquet(str(tmp_path / "a table")).mapInPandas(with_task, "id long, text string, task int")
    path = write_csv(table, str(tmp_path / "out"), "table")
    assert [p.name for p in (tmp_path / "out").iterdir() if p.suffix != ".crc"] == ["table.csv"]
    rows = EX.read_csv(spark, path, table.schema, strict=True).collect()
    assert sorted((r["id"], r["text"]) for r in rows) == [(i, f'a "b",\n{i}') for i in range(40)]
    assert len({r["task"] for r in rows}) > 1


def test_each_run_is_kept_in_several_files(spark, tmp_path):
    paths = F.concat(F.lit("raw/2025-07-0"), (F.col("id") % 2 + 1).cast("string"), F.lit("/AB/videos.json"))
    items = spark.range(0, 80, 1, 4).select(paths.alias("file_path"), "id")
    kept = TableLanding(None, str(tmp_path))._split("charts", items)
    assert set(files_per_partition(kept).values()) == {4} and kept.count() == 80


def test_looking_for_landed_files_stops_at_the_first(spark, tmp_path):
    for region in ("AB", "CD", "EF"):
        (tmp_path / "raw" / "2025-07-02" / region).mkdir(parents=True)
        (tmp_path / "raw" / "2025-07-02" / region / "comments_1.json").write_text('{"items": []}')
    landing, listed = EnvelopeLanding(spark, str(tmp_path)), []
    matches = landing._matches
    landing._matches = lambda pattern: listed.append(pattern) or matches(pattern)
    assert landing.has("raw/2025-07-02/*/comments_*.json") and not landing.has("raw/2025-07-02/*/videos.json")
    assert len([x for x in listed if "comments_" in x]) == 1
