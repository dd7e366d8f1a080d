"""Region-list jobs against a plain Python replay of the keep-or-replace rule."""

import pandas as pd
import pytest

from trendlake.jobs import loads, reports


def _replay(lists: pd.DataFrame):
    """Stored list after each fetch, replayed row by row in Python."""
    stored_ids, stored_fetch = None, None
    before = {}
    for fetched_on in sorted(lists["fetched_on"].unique()):
        fetch = lists[lists["fetched_on"] == fetched_on]
        ids = {i for i in fetch["id"] if i is not None and not pd.isna(i)}
        before[fetched_on] = set(stored_ids) if stored_ids is not None else set()
        if stored_ids is None or ids - stored_ids:
            stored_ids, stored_fetch = ids, fetched_on
    return stored_fetch, before


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _lists(spark, tables):
    pdf = spark.read.parquet(f"{tables}/region_lists.parquet").toPandas()
    pdf["gl"] = pdf["snippet"].map(lambda s: s["gl"] if s is not None else None)
    pdf["name"] = pdf["snippet"].map(lambda s: s["name"] if s is not None else None)
    return pdf


def test_refresh_region_list(spark, tables):
    lists = _lists(spark, tables)
    last, _ = _replay(lists)
    fetch = lists[lists["fetched_on"] == last][["fetched_on", "position", "id", "gl", "name"]].drop_duplicates()
    expected = sorted(tuple(None if pd.isna(v) else v for v in r) for r in fetch.itertuples(index=False))
    got = sorted(tuple(r) for r in reports.refresh_region_list(spark, tables).collect())
    assert got == expected


def test_except_missing_codes(spark, tables):
    lists = _lists(spark, tables)
    _, before = _replay(lists)
    expected = set()
    for fetched_on, held in before.items():
        ids = {i for i in lists[lists["fetched_on"] == fetched_on]["id"] if i is not None and not pd.isna(i)}
        expected |= {(fetched_on, i) for i in ids - held}
    got = {(r.fetched_on, r.id) for r in reports.except_missing_codes(spark, tables).collect()}
    assert got == expected


def test_lake_regions_follow_the_stored_lists(spark, data_root):
    tables = f"{data_root}/odd"
    lists = _lists(spark, tables)
    runs = sorted({p.split("/")[1] for p in spark.read.parquet(f"{tables}/video_charts.parquet").toPandas()["file_path"]})
    table = []
    for run in runs:
        upto = lists[lists["fetched_on"] <= pd.Timestamp(run).date()]
        if upto.empty:
            continue
        stored, _ = _replay(upto)
        fetch = lists[lists["fetched_on"] == stored].drop_duplicates(["fetched_on", "position", "id", "gl", "name"])
        rows = [(g if not pd.isna(g) else None, n if not pd.isna(n) else None) for g, n in zip(fetch["gl"], fetch["name"])]
        if not table:
            table = rows + [("GL", "Global")]
        else:
            codes = {c for c, _ in table if c is not None}
            table += [r for r in rows if r[0] is None or r[0] not in codes]
    got = sorted((tuple(r) for r in loads.lake_load_regions(spark, tables).collect()), key=str)
    assert got == sorted(table, key=str)
    assert [c for c, _ in got].count("GL") == 1
