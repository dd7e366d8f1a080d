"""Edge cases of the column expressions, keyed steps, stores and envelopes, on rows built here.

All rows below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.functions import columns as C
from trendlake.functions.dates import is_valid_run_date, require_run_date
from trendlake.jobs import reports
from trendlake.operators import flatten as FL
from trendlake.operators.regions import stored_list_history
from trendlake.operators.relational import (
    best_row_per_key,
    require_unambiguous_matches,
    rows_with_new_keys,
    upsert,
)
from trendlake.plans import export as EX
from trendlake.plans import refine as RF
from trendlake.plans.store import LakeStore, check_mode, check_warehouse_table
from trendlake.sources import envelopes as EV


def _one_column(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_duration_seconds(spark):
    values = ["PT4M13S", "PT1H2S", "P1DT2H3M4S", "pt10m", "P0D", "P1W", "P1M", "PT1.5S", "", None,
              "PT1M1.5S", "P1Y2M3DT4H", "P30000D"]
    expected = [253, 3602, 93784, 600, 0, 0, 0, 0, 0, 0, 60, 273600, None]
    assert _one_column(spark, values, C.duration_seconds) == expected


def test_strip_handle_prefix(spark):
    assert _one_column(spark, ["@ann", "@@ann", "a@b", None], C.strip_handle_prefix) == ["ann", "@ann", "a@b", None]


def test_region_from_file_stem(spark):
    paths = ["util/categories/US.json", "util/categories/US.v2.json"]
    assert _one_column(spark, paths, C.region_from_file_stem) == ["US", "US"]


def test_split_timestamp_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ts = dt.datetime(2024, 1, 2, 1, 30, tzinfo=dt.timezone.utc)  # 2024-01-01T23:30:00-02:00
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(C.published_date("ts"), C.published_time("ts")).first()
    assert row[0] == dt.date(2024, 1, 2) and row[1] == "01:30:00"


def test_counters(spark):
    assert _one_column(spark, ["3000000000", "x", None, "1.5", ""], C.counter) == [3000000000, None, None, None, None]
    assert _one_column(spark, ["17", "c17", "99999999999"], C.category_id_int) == [17, None, None]


def test_first_map_entry(spark):
    df = spark.createDataFrame([({"z": "1"},), ({},), (None,)], "m map<string,string>")
    got = [(r.key, r.value) if r else (None, None) for r in [x[0] for x in df.select(C.first_map_entry("m")).collect()]]
    assert got == [("z", "1"), (None, None), (None, None)]


def test_run_date_validation(spark):
    for bad in ["14-03-2026", "2024-1-5", "2025/08/06", " 2025-08-13", "2025-02-30", "", None]:
        assert not is_valid_run_date(bad)
        with pytest.raises(ValueError):
            require_run_date(bad)
    assert is_valid_run_date("2024-02-29")
    col = _one_column(spark, ["2025-02-30", "2025-08-06", None, "2025-7-16"], C.is_valid_run_date)
    assert col == [False, True, False, False]


def test_best_row_is_independent_of_partitioning(spark):
    rows = [("c1", 5, "a"), ("c1", 9, "b"), ("c1", None, "c"), ("c1", 9, "a"), (None, 1, "x"), (None, 2, "y")]
    df = spark.createDataFrame(rows, "id string, likes int, other string")
    order = [F.col("likes").desc_nulls_last(), F.col("other").asc_nulls_last()]
    for parts in (1, 3, 7):
        got = sorted(best_row_per_key(df.repartition(parts), ["id"], order).collect(), key=str)
        assert got == sorted([("c1", 9, "a"), (None, 2, "y")], key=str)


def test_new_keys_keep_null_and_repeated_source_keys(spark):
    source = spark.createDataFrame([(None,), (1,), (2,), (2,)], "k int")
    target = spark.createDataFrame([(None,), (1,)], "k int")
    got = sorted((r[0] for r in rows_with_new_keys(source, target, ["k"]).collect()), key=lambda v: (v is not None, v))
    assert got == [None, 2, 2]


def test_upsert_takes_every_column_from_the_batch(spark):
    target = spark.createDataFrame([("v", "old", 5), ("w", "keep", 1)], "k string, a string, n int")
    source = spark.createDataFrame([("v", None, None), (None, "new", 2)], "k string, a string, n int")
    got = sorted(upsert(target, source, ["k"]).collect(), key=str)
    assert got == sorted([("v", None, None), ("w", "keep", 1), (None, "new", 2)], key=str)


def test_ambiguous_batch_fails_only_when_the_key_is_stored(spark):
    source = spark.createDataFrame([("v", 1), ("v", 2)], "k string, n int")
    stored = spark.createDataFrame([("v", 0)], "k string, n int")
    with pytest.raises(ValueError):
        require_unambiguous_matches(stored, source, ["k"])
    empty = spark.createDataFrame([], "k string, n int")
    require_unambiguous_matches(empty, source, ["k"])
    assert upsert(empty, source, ["k"]).count() == 2


def _comment(cid, run, likes):
    return (cid, "a", "ch", "text", dt.date(2024, 1, 1), "00:00:00", likes, 0, "v1", "02:30:00", run)


def test_comment_moves_to_its_new_run_and_leaves_no_stale_partition(spark):
    lake = LakeStore(spark, tempfile.mkdtemp(prefix="lake-"))
    first = spark.createDataFrame([_comment("c1", "2024-01-01", 3)], schemas.LAKE_COMMENTS)
    RF.upsert_comments(lake, first, "2024-01-01")
    second = spark.createDataFrame([_comment("c1", "2024-01-08", 7)], schemas.LAKE_COMMENTS)
    RF.upsert_comments(lake, second, "2024-01-08")
    rows = lake.read("comments").collect()
    assert [(r.comment_id, r.ingestion_date_utc, r.like_count) for r in rows] == [("c1", "2024-01-08", 7)]
    assert lake.read_partitions("comments", ["2024-01-01"]).count() == 0


def test_video_upsert_replaces_and_rejects_ambiguous_batches(spark):
    lake = LakeStore(spark, tempfile.mkdtemp(prefix="lake-"))
    base = [None] * len(schemas.VIDEO_COLUMNS)
    idx = {c: i for i, c in enumerate(schemas.VIDEO_COLUMNS)}

    def row(vid, views, run="2024-01-01"):
        r = list(base)
        r[idx["video_id"]], r[idx["region_code"]], r[idx["ingestion_date_utc"]] = vid, "N01", run
        r[idx["view_count"]] = views
        return tuple(r)

    lake.write("videos", spark.createDataFrame([row("v1", 1), row("v2", 2)], schemas.LAKE_VIDEOS), "errorifexists")
    lake.replace_partitions(
        "videos",
        upsert(lake.read("videos"), spark.createDataFrame([row("v1", 10)], schemas.LAKE_VIDEOS), schemas.SNAPSHOT_KEY),
    )
    assert sorted((r.video_id, r.view_count) for r in lake.read("videos").collect()) == [("v1", 10), ("v2", 2)]
    twice = spark.createDataFrame([row("v1", 11), row("v1", 12)], schemas.LAKE_VIDEOS)
    with pytest.raises(ValueError):
        require_unambiguous_matches(lake.read("videos"), twice, schemas.SNAPSHOT_KEY)


def test_region_list_keeps_renames_and_replaces_on_new_codes(spark):
    def fetch(day, items):
        return [(dt.date(2024, 1, day), i + 1, code, (code, name)) for i, (code, name) in enumerate(items)]

    rows = (
        fetch(1, [("AA", "Aland"), ("BB", "Bland")])
        + fetch(8, [("AA", "Renamed"), ("BB", "Bland")])
        + fetch(15, [("AA", "Aland"), ("BB", "Bland"), ("CC", "Cland")])
    )
    lists = spark.createDataFrame(rows, "fetched_on date, position int, id string, snippet struct<gl:string,name:string>")
    history = {r.fetched_on.day: r.replaced for r in stored_list_history(lists).collect()}
    assert history == {1: True, 8: False, 15: True}


def test_lake_regions_hold_one_sentinel_after_two_runs(spark):
    lake = LakeStore(spark, tempfile.mkdtemp(prefix="lake-"))
    items = spark.createDataFrame(
        [("AA", ("AA", "Aland")), ("GL", ("GL", "Glacia"))], "id string, snippet struct<gl:string,name:string>"
    )
    settings = RF.RefineSettings()
    RF.load_regions(lake, items, settings)
    RF.load_regions(lake, items, settings)
    rows = lake.read("regions").collect()
    assert sorted(r.region_code for r in rows) == ["AA", "GL", "GL"]
    assert [r.region_name for r in rows if r.region_code == "GL"].count("Global") == 1


def test_csv_round_trip_keeps_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    text = ' a, "quoted"\nnext line  '
    df = spark.createDataFrame([(1, text), (2, "plain")], "n int, t string")
    path = EX.write_csv(df, folder, "sample")
    assert os.path.isfile(path)
    back = EX.read_csv(spark, path, "n int, t string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_modes_and_table_names_are_checked():
    with pytest.raises(ValueError):
        check_mode("upsert")
    with pytest.raises(ValueError):
        check_warehouse_table("customers")


def test_broken_envelopes_yield_no_items(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # Damaged documents, made up for the test.
    for name, text in {"a.json": '{"items": []}', "b.json": "{}", "c.json": '{"items": [{"id": "x", "sni'}.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    counts = EV.item_counts(EV.read_envelopes(spark, f"{root}/*.json", "video"), root, "VIDEO").collect()
    assert sorted((r.file_path, r.items, r.kind) for r in counts) == [
        ("a.json", 0, "video"), ("b.json", 0, "video"), ("c.json", 0, "video")
    ]
    with pytest.raises(ValueError):
        EV.read_envelopes(spark, f"{root}/*.json", "playlist")


def test_envelopes_round_trip(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="landing-")
    charts = spark.read.parquet(f"{odd_dir}/video_charts.parquet")
    written = EV.land_envelopes(charts, root, EV.CHART_FIELDS)
    assert written.count() == charts.select("file_path").distinct().count()
    back = EV.envelope_items(EV.read_envelopes(spark, f"{root}/raw/*/*/videos.json", "video"), root)
    expected = FL.flatten_videos(charts.dropDuplicates(["file_path", "position"]))
    got = FL.flatten_videos(back)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streaming_envelope_files_into_the_lake(spark, odd_dir):
    from functools import partial

    from trendlake.streaming import refine as SR

    root = tempfile.mkdtemp(prefix="stream-")
    landing, lake = f"{root}/landing", LakeStore(spark, f"{root}/lake")
    charts = spark.read.parquet(f"{odd_dir}/video_charts.parquet")
    EV.land_envelopes(charts, landing, EV.CHART_FIELDS)
    files = SR.envelope_stream(spark, landing, "raw/*/*/videos.json", "video", files_per_batch=50)
    writer = SR.charts_batch_writer(lake, items_of=partial(EV.envelope_items, root=landing))
    SR.run_available(files, writer, f"{root}/checkpoint")
    SR.run_available(files, writer, f"{root}/checkpoint")  # a restart finds nothing new
    expected = FL.flatten_videos(charts.dropDuplicates(["file_path", "position"]))
    got = lake.read("videos")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("text,seconds", [("tPT5M", 300), ("P1DT2H3M4S", 93784), ("pt90s", 90), ("PT7.5S", 0), ("T5X T6M", 360), ("PT", 0)])
def test_duration_text_with_a_stray_t(spark, text, seconds):
    assert spark.range(1).select(C.duration_seconds(F.lit(text))).first()[0] == seconds


def test_quarantine_keeps_every_item_in_one_of_two_outputs(spark, odd_dir, tmp_path):
    for table, job in (("video_charts", reports.quarantine_invalid_videos), ("comment_threads", reports.quarantine_invalid_comments)):
        out = job(spark, odd_dir, f"{tmp_path}/{table}")
        items = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        passed, stopped = (spark.read.schema(items.schema).parquet(f"{tmp_path}/{table}/outcome={x}") for x in ("passed", "quarantined"))
        place = ["file_path", "position"]
        assert out.count() == stopped.count() > 0 and passed.count() > 0
        as_text = lambda df: df.select(*place, F.to_json(F.struct("*")))
        assert as_text(passed.unionByName(stopped)).exceptAll(as_text(items)).count() == 0
        assert passed.unionByName(stopped).select(*place).distinct().count() == items.select(*place).distinct().count() == passed.count() + stopped.count()
