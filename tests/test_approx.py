"""Approximate reports stay within their error bounds of the exact answers."""

import math

import pytest

from trendlake.jobs import reports
from rowcompare import duckdb_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_commenters_within_bound(spark, tables):
    exact = dict(duckdb_rows(tables, """
        SELECT snippet.videoId, count(DISTINCT regexp_replace(snippet.topLevelComment.snippet.authorDisplayName, '^@', ''))
        FROM comment_threads
        WHERE snippet.videoId IS NOT NULL AND snippet.topLevelComment.snippet.authorDisplayName IS NOT NULL
        GROUP BY 1"""))
    got = {r.video_id: r.authors_approx for r in reports.approx_distinct_commenters(spark, tables).collect()}
    assert set(got) == set(exact)
    for video, n in exact.items():
        assert got[video] > 0 and abs(got[video] - n) <= 0.08 * n


def test_distinct_videos_per_region_within_bound(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(tables, """
        SELECT split_part(file_path, '/', 3), count(DISTINCT split_part(file_path, '/', 2)), count(DISTINCT id)
        FROM video_charts GROUP BY 1""")}
    got = {r.region_code: (r.runs, r.videos_approx) for r in reports.approx_distinct_videos_per_region(spark, tables).collect()}
    assert set(got) == set(exact)
    for region, (runs, n) in exact.items():
        assert got[region][0] == runs
        assert abs(got[region][1] - n) <= 0.08 * n


def test_view_percentiles_within_rank_bound(spark, tables):
    series = reports.video_snapshot_series(spark, tables).where("view_count IS NOT NULL")
    groups = {}
    for r in series.collect():
        groups.setdefault((r.run_date, r.region_code), []).append(r.view_count)
    got = reports.approx_view_percentiles(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.run_date, r.region_code)])
        n = len(values)
        assert r.snapshots == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a percentile must be a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
