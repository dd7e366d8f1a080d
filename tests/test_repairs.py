"""Repairs: late categories, late files and a warehouse restored from its export."""

import collections

import pytest
from pyspark.sql import functions as F

from trendlake import schemas
from trendlake.jobs import repairs as jobs
from trendlake.jobs import sql as statements
from trendlake.operators.quality import late_landing_report
from trendlake.plans import export as EX
from trendlake.plans import repair
from trendlake.plans import runs as RUN
from trendlake.plans import warehouse as WH
from trendlake.plans.store import LakeStore, ParquetWarehouse
from rowcompare import duckdb_rows


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# ---- late files --------------------------------------------------------------------


def expected_arrivals(tables):
    """What late files bring, worked out file by file."""
    late = {r[0] for r in duckdb_rows(tables, f"SELECT file_path FROM ({statements.statement('late_landing_report')})")}
    out = collections.defaultdict(lambda: [0, 0, 0, 0])
    for path in late:
        out[path.split("/")[1]][0] += 1
    for table, column, place in (("video_charts", "id", 2), ("comment_threads", "snippet.topLevelComment.id", 3)):
        rows = duckdb_rows(tables, f"SELECT DISTINCT file_path, {column} FROM {table} WHERE {column} IS NOT NULL")
        seen = {x for path, x in rows if path not in late}
        arrived = sorted((path.split("/")[1], path.split("/")[2], x) for path, x in rows if path in late)
        if place == 2:
            for (run, _, _), n in collections.Counter(set(arrived)).items():
                out[run][1] += n
        for run, _, x in arrived:
            out[run][place] += x not in seen
            seen.add(x)
    return {(run, *counts) for run, counts in out.items()}


# ---- late categories ---------------------------------------------------------------


@pytest.fixture
def small_stores(spark, tmp_path):
    stores = RUN.Stores.under(spark, str(tmp_path))
    stores.warehouse.create_all()
    return stores


def category_items(spark, *rows):
    return spark.createDataFrame([(f"util/categories/{region}.json", i, key, (title,)) for i, (region, key, title) in enumerate(rows)], "file_path string, position int, id string, snippet struct<title: string>")


def fill(spark, schema, **columns):
    """Rows with the given columns; all others are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(dict(zip(columns, row)).get(n) for n in names) for row in zip(*columns.values())], schema)


def test_missing_categories_and_keys_are_added_once(spark, small_stores):
    lake, warehouse = small_stores.lake, small_stores.warehouse
    first = category_items(spark, ("AA", "1", "Film"), ("AA", "2", "Music"))
    lake.write("categories", jobs.repair.FL.flatten_categories(first), "errorifexists")
    WH.seed_categories(warehouse, lake)
    days = ["2025-01-08", "2025-01-01", "2025-01-01", "2025-01-01", "2025-01-01", "2025-01-01"]
    lake.write("videos", fill(spark, schemas.LAKE_VIDEOS, video_id=["v", "v", "v", "w", None, "x"], region_code=["AA", "CC", "BB", "AA", "BB", "AA"], category_id=["1", "7", "7", "2", "7", "none"], ingestion_date_utc=days), "errorifexists")
    warehouse.append("videos", fill(spark, schemas.WAREHOUSE_VIDEOS, video_id=["v", "w", None, "x"], video_title=["kept", "", None, "x"], category_key=[None, 2, None, None]))

    # The same category twice in one file, one without an id, and one that is stored.
    landed = category_items(spark, ("CC", "7", "Late"), ("BB", "7", "Late"), ("BB", "7", "Late"), ("BB", None, "none"), ("AA", "1", "Film"))
    repair.append_missing_categories(small_stores, landed)
    keys = {tuple(r) for r in warehouse.read("categories").select("category_key", "region_code", "category_id").collect()}
    assert keys == {(1, "AA", 1), (2, "AA", 2), (3, "BB", 7), (4, "BB", 7), (5, "CC", 7)}
    assert lake.read("categories").count() == 5
    assert [tuple(r) for r in repair.mend_video_keys(small_stores).collect()] == [("v", "BB", 7, 3)]
    stored = warehouse.read("videos").select("video_id", "video_title", "category_key").collect()
    assert {tuple(r) for r in stored} == {("v", "kept", 3), ("w", "", 2), (None, None, None), ("x", "x", None)}

    repair.append_missing_categories(small_stores, landed)
    assert repair.mend_video_keys(small_stores).isEmpty() and warehouse.read("categories").count() == 5


# ---- a lost warehouse --------------------------------------------------------------

# Texts made up for the test that CSV files often change.
AWKWARD = ["", None, " outer spaces ", 'a "quoted" word', '"', "two\nlines", "with\r\nreturn", "ends in return\r", "a,b", "007", "2025-01-01", "1e5", "null", "\\", "\\\"", "# note", "\t", "'", "é 漢字 😀", "true"]


def test_a_restored_warehouse_equals_the_lost_one(spark, small_stores, tmp_path):
    warehouse = small_stores.warehouse
    warehouse.append("regions", fill(spark, schemas.WAREHOUSE_REGIONS, region_code=AWKWARD, region_name=AWKWARD[::-1]))
    comments = fill(spark, schemas.WAREHOUSE_COMMENTS, comment_id=AWKWARD * 2, author_comment_original=AWKWARD * 2, like_count=[None, *range(39)])
    warehouse.append("comments", comments.withColumn("published_date_utc", F.when(F.col("like_count") > 5, F.lit("0999-12-31").cast("date"))))
    warehouse.append("categories", fill(spark, schemas.WAREHOUSE_CATEGORIES, category_key=[5, 9], category_title=["a", "a"]))
    folder = RUN.export(spark, small_stores, "2025-01-01")
    restored = ParquetWarehouse(spark, f"{tmp_path}/restored")
    counts = dict(repair.restore_warehouse(spark, restored, folder))
    assert counts == {"regions": 20, "categories": 2, "videos": 0, "video_stats": 0, "comments": 40}
    for table in WH.TABLE_ORDER:
        assert restored.read(table).dtypes == warehouse.read(table).dtypes
        assert same(restored.read(table), warehouse.read(table)), table
    with pytest.raises(ValueError):
        repair.restore_warehouse(spark, restored, folder)
