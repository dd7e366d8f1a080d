"""Overlaps of busy groups, forecasts, and reports over the warehouse's dimensions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from trendlake.jobs import reports
from trendlake.operators import flatten as FL
from trendlake.operators import snapshots as SN
from trendlake.operators.forecast import forecast_view_counts
from trendlake.operators.overlap import channel_audience_overlap, pairs_sharing_members
from trendlake.operators.warehouse_reports import category_performance
from trendlake.sources.landed import LandedTables


def test_an_author_who_comments_everywhere(spark):
    rng = random.Random(4)
    # Made-up channels; one author is on all of them, in two spellings.
    rows = [(f"c{i:03}", author) for i in range(60) for author in ("@everywhere", "everywhere", f"@fan {rng.randrange(30)}", f"fan {rng.randrange(30)}")]
    rows += [("c000", None), (None, "fan 1"), ("alone", "@@everywhere")]
    threads = spark.createDataFrame(rows, "channelId string, authorDisplayName string").select(F.struct(F.struct(F.struct("*").alias("snippet")).alias("topLevelComment")).alias("snippet"))
    audience = {}
    for channel, author in rows:
        if channel and author:
            audience.setdefault(channel, set()).add(author.removeprefix("@"))
    expected = set()
    for a, b in itertools.combinations(sorted(audience), 2):
        if shared := len(audience[a] & audience[b]):
            expected.add((a, b, shared, shared / len(audience[a] | audience[b])))
    for block in (7, 256):
        assert {tuple(x) for x in channel_audience_overlap(threads, block).collect()} == expected


def test_blocks_split_the_pairs_of_a_busy_member(spark):
    rows = spark.range(200).select(F.lit("busy").alias("member"), F.struct("id").alias("group"))
    pairs = pairs_sharing_members(rows, block=20)
    assert pairs.count() == pairs.distinct().count() == 200 * 199 // 2


@pytest.mark.parametrize("weeks_back", [0, 3, 12])
def test_forecasts_halve_the_error_of_the_last_count(spark, data_root, weeks_back):
    run_date = dt.date(2025, 12, 24) - dt.timedelta(weeks=weeks_back)
    series = SN.video_snapshot_series(FL.flatten_videos(LandedTables(spark, f"{data_root}/sf0.01").video_charts())).cache()
    rows = {(x.video_id, x.region_code): x for x in forecast_view_counts(series, run_date).collect()}
    last = {}
    for x in series.where(F.col("run_date") < F.lit(run_date)).where("view_count is not null").orderBy("run_date").collect():
        last[x.video_id, x.region_code] = x.view_count
    charting = {(x.video_id, x.region_code) for x in series.where(F.col("run_date") == F.lit(run_date)).collect()}
    assert rows.keys() == charting & last.keys() and len(rows) > 20
    assert all(math.isfinite(x.predicted_views) and x.predicted_views >= 0 for x in rows.values())

    def error(forecast):
        return sum(abs(math.log1p(forecast(k)) - math.log1p(x.view_count)) for k, x in rows.items() if x.view_count is not None)

    assert error(lambda k: rows[k].predicted_views) < 0.5 * error(last.get)
    changed = series.withColumn("view_count", F.when(F.col("run_date") < F.lit(run_date), F.col("view_count")).otherwise(7))
    later = {(x.video_id, x.region_code): x.predicted_views for x in forecast_view_counts(changed, run_date).collect()}
    assert later == {k: x.predicted_views for k, x in rows.items()}


def test_forecasts_of_odd_counts(spark):
    day = dt.date(2025, 1, 1)
    week = dt.timedelta(weeks=1)
    counts = {"a": [-5, 2**62, None], "b": [None, 9, 4], "c": [3, None, None], "d": [None, None, 8], "new": [None, None, 1]}
    rows = [(v, "R", day + i * week, n, None, None) for v, all_n in counts.items() for i, n in enumerate(all_n) if v != "new" or i == 2]
    series = spark.createDataFrame(rows, "video_id string, region_code string, run_date date, view_count long, like_count long, comment_count long")
    found = {x.video_id: x.predicted_views for x in forecast_view_counts(series, day + 2 * week).collect()}
    assert found.keys() == {"a", "b", "c"} and all(math.isfinite(x) and x >= 0 for x in found.values())
    assert forecast_view_counts(series, day).count() == 0


def test_repeated_dimension_rows_double_nothing(spark):
    regions = spark.createDataFrame([("AA", "Zed"), ("AA", "Alpha"), ("AA", None), ("BB", None)], "region_code string, region_name string")
    categories = spark.createDataFrame([(1, 10, "Music", "AA"), (2, 10, "Hits", "BB"), (3, 20, None, "AA")], "category_key int, category_id int, category_title string, region_code string")
    videos = spark.createDataFrame([("v1", 1), ("v2", 2), ("v3", None), ("v4", 3), (None, 1)], "video_id string, category_key int")
    stats = [("v1", "AA", 100, 10), ("v1", "AA", 90, 50), ("v2", "AA", 300, None), ("v3", "AA", 0, 5), ("v4", "BB", None, 1), (None, "AA", 1, 1), ("gone", "BB", 5, 1)]
    rows = [(v, r, "2025-01-01", views, likes, None) for v, r, views, likes in stats]
    facts = spark.createDataFrame(rows, "video_id string, region_code string, ingestion_date_utc string, view_count long, like_count long, comment_count long")
    day = dt.date(2025, 1, 1)
    assert {tuple(x) for x in category_performance(regions, categories, videos, facts).collect()} == {
        (day, "AA", "Alpha", 10, "Hits", 2, 400, 0.1),
        (day, "AA", "Alpha", None, None, 1, 0, None),
        (day, "BB", None, 20, None, 1, None, None),
        (day, "BB", None, None, None, 1, 5, 0.2),
    }


def test_a_folder_of_empty_charts_has_no_forecast(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/odd/video_charts.parquet").limit(0).write.parquet(f"{tmp_path}/video_charts.parquet")
    assert reports.forecast_view_counts(spark, str(tmp_path)).count() == 0


def test_terms_that_rise(spark, data_root):
    import regex

    term = regex.compile(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*")
    runs = {}
    for path, video, title in spark.read.parquet(f"{data_root}/odd/video_charts.parquet").select("file_path", "id", "snippet.title").collect():
        videos = runs.setdefault(path.split("/")[1], {})
        if video is not None and title is not None:
            videos.setdefault(video, set()).update(term.findall(title.lower()))
    expected = set()
    for before, run in itertools.pairwise(sorted(runs)):
        old, new = (Counter(t for terms in runs[d].values() for t in terms) for d in (before, run))
        rise = {t: Fraction(n, len(runs[run])) - Fraction(old[t], max(1, len(runs[before]))) for t, n in new.items()}
        best = sorted((t for t in rise if rise[t] > 0), key=lambda t: (-rise[t], t.encode()))[:20]
        expected |= {(run, i, t, new[t], round(new[t] / len(runs[run]), 9), round(float(rise[t]), 9)) for i, t in enumerate(best, 1)}
    found = {(str(x[0]), *x[1:4], round(x[4], 9), round(x[5], 9)) for x in reports.trending_title_terms(spark, f"{data_root}/odd").collect()}
    assert found == expected and len(found) > 100
