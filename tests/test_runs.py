"""One full backfill on the odd-rows tables: every table, the export and an old-run replay."""

import pytest
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.jobs.loads import JobContext
from trendlake.operators import flatten as FL
from trendlake.operators.warehouse_reports import reconcile
from trendlake.plans import export as EX
from trendlake.plans import refine as RF
from trendlake.plans import runs as RUN
from trendlake.plans import warehouse as WH
from rowcompare import duckdb_rows


@pytest.fixture(scope="module")
def backfilled(spark, odd_dir):
    job = JobContext(spark, odd_dir, "test-backfill")
    dates = RUN.backfill(spark, job.landing, job.stores)
    return job, dates


def test_warehouse_regions_equal_lake_regions(backfilled):
    job, _ = backfilled
    lake, wh = job.stores.lake.read("regions"), job.stores.warehouse.read("regions")
    assert lake.exceptAll(wh).count() == 0 and wh.exceptAll(lake).count() == 0
    assert lake.where(F.col("region_code") == "GL").count() == 1


def test_repeating_a_warehouse_stage_adds_nothing(backfilled):
    job, dates = backfilled
    before = WH.warehouse_counts(job.stores.warehouse)
    added = WH.warehouse_run(job.stores.warehouse, job.stores.lake, dates[-1])
    assert all(n == 0 for _, n in added)
    assert WH.warehouse_counts(job.stores.warehouse) == before


def test_export_reads_back_as_the_tables(spark, backfilled):
    job, dates = backfilled
    folder = RUN.export(spark, job.stores, dates[-1])
    for table in WH.TABLE_ORDER:
        back = EX.read_csv(spark, f"{folder}/{table}.csv", schemas.WAREHOUSE_TABLES[table])
        original = job.stores.warehouse.read(table)
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0, table


def test_a_stopped_export_leaves_no_visible_folder(spark, backfilled, tmp_path):
    job, dates = backfilled

    class StopsAtComments:
        def read(self, table):
            if table == "comments":
                raise OSError("made up for the test: the store is gone")
            return job.stores.warehouse.read(table)

    with pytest.raises(OSError):
        EX.export_snapshot(spark, StopsAtComments(), f"{tmp_path}/v1", dates[-1])
    assert list(tmp_path.iterdir()) == []
    EX.export_snapshot(spark, job.stores.warehouse, f"{tmp_path}/v1", dates[-1])
    assert {x.name for x in (tmp_path / "v1").iterdir() if x.suffix == ".csv"} == {f"{t}.csv" for t in WH.TABLE_ORDER}
    with pytest.raises(FileExistsError):
        EX.export_snapshot(spark, job.stores.warehouse, f"{tmp_path}/v1", dates[-1])


def test_an_undisturbed_backfill_reconciles(backfilled):
    job, _ = backfilled
    found = {x.table_name: x for x in reconcile(job.stores.lake, job.stores.warehouse).collect()}
    assert found.keys() == set(WH.TABLE_ORDER)
    assert all(x.missing_keys == 0 and x.lake_keys > 0 for x in found.values())


def test_old_run_replay_moves_comments_back_and_leaves_the_warehouse(spark, backfilled):
    job, dates = backfilled
    old = dates[len(dates) // 3]
    lake, wh = job.stores.lake, job.stores.warehouse
    before_rows = {r.comment_id: r.ingestion_date_utc for r in lake.read("comments").where("comment_id IS NOT NULL").collect()}
    counts = WH.warehouse_counts(wh)
    batch = FL.flatten_comments(job.landing.comment_items(old))
    batch_ids = {r.comment_id for r in batch.where("comment_id IS NOT NULL").collect()}
    RF.upsert_comments(lake, batch, old)
    WH.warehouse_run(wh, lake, old)
    after = {r.comment_id: r.ingestion_date_utc for r in lake.read("comments").where("comment_id IS NOT NULL").collect()}
    assert set(after) == set(before_rows)
    assert all(after[c] == old for c in batch_ids)
    assert all(after[c] == before_rows[c] for c in after if c not in batch_ids)
    assert WH.warehouse_counts(wh) == counts


def test_refining_a_date_again_fails_before_writing_when_keys_repeat(spark, backfilled, odd_dir):
    job, _ = backfilled
    repeated = duckdb_rows(odd_dir, """
        SELECT split_part(file_path, '/', 2) FROM video_charts WHERE id IS NOT NULL
        GROUP BY split_part(file_path, '/', 2), split_part(file_path, '/', 3), id HAVING count(*) > 1
        ORDER BY 1 LIMIT 1""")
    if not repeated:
        pytest.skip("no run repeats a snapshot key")
    counts = RF.lake_counts(job.stores.lake)
    with pytest.raises(ValueError):
        RUN.refine(job.landing, job.stores, repeated[0][0], RUN.RunPlan(export=False))
    assert RF.lake_counts(job.stores.lake) == counts


def test_stage_requests_run_in_order_and_reject_bad_dates(spark, odd_dir):
    import datetime as dt

    job = JobContext(spark, odd_dir, "test-requests")
    job.stores.warehouse.create_all()
    first = job.landing.run_dates()[0]
    t = dt.datetime(2025, 7, 2, 3, 0)
    # Stage requests made up for the test: one run's four stages, a retry and a malformed date.
    requests = spark.createDataFrame(
        [
            (1, "collect", first, t, 1),
            (2, "refine", first, t + dt.timedelta(minutes=1), 1),
            (3, "warehouse", first, t + dt.timedelta(minutes=2), 1),
            (4, "warehouse", first, t + dt.timedelta(minutes=3), 2),
            (5, "export", first, t + dt.timedelta(minutes=4), 1),
            (6, "refine", "2025-7-16", t + dt.timedelta(minutes=5), 1),
        ],
        "request_id bigint, stage string, run_date string, requested_at timestamp, try_number int",
    )
    out = {r.request_id: r for r in RUN.process_requests(spark, job.landing, job.stores, requests).collect()}
    assert [out[i].status for i in range(1, 7)] == ["done", "done", "done", "done", "done", "rejected"]
    assert all(part.endswith("+0") for part in out[4].detail.split(", "))
