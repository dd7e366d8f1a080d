"""Region-list maintenance and the checks that depend on the list in force.

Region lists arrive as weekly fetches.  Most questions here need, for some
date, "the latest fetch on or before it" - an as-of lookup.  It is done by
putting fetch dates and the dates to resolve on one timeline and carrying the
last fetch date forward with a window.  That window runs over distinct dates
only (one row per week), never over data rows, and its result is a small
date-to-date map joined back on equality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import columns as C

GLOBAL_CODE = "GL"


def fetch_codes(region_lists: DataFrame) -> DataFrame:
    """Distinct non-null ``snippet.gl`` codes of each fetch."""
    return (
        region_lists.select("fetched_on", F.col("snippet.gl").alias("region_code"))
        .where(F.col("region_code").isNotNull())
        .distinct()
    )


def fetch_as_of(dates: DataFrame, region_lists: DataFrame) -> DataFrame:
    """Map each ``run_date`` in ``dates`` to the latest fetch on or before it.

    Output: ``run_date``, ``fetched_on`` (null when no fetch precedes it).
    """
    runs = dates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    fetches = region_lists.select(F.col("fetched_on").alias("run_date")).distinct()
    timeline = (
        runs.withColumn("is_run", F.lit(True))
        .unionByName(fetches.withColumn("is_run", F.lit(False)))
        .groupBy("run_date")
        .agg(F.max("is_run").alias("is_run"), F.min("is_run").alias("no_fetch"))
    )
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn(
        "fetched_on", F.last(F.when(~F.col("no_fetch"), F.col("run_date")), ignorenulls=True).over(w)
    )
    return carried.where("is_run").select("run_date", "fetched_on")


def region_list_changes(region_lists: DataFrame) -> DataFrame:
    """What each fetch added, removed or renamed against the fetch before it."""
    names = (
        region_lists.select("fetched_on", F.col("snippet.gl").alias("region_code"), F.col("snippet.name").alias("name"))
        .where(F.col("region_code").isNotNull())
        .groupBy("fetched_on", "region_code")
        .agg(F.min("name").alias("name"))
    )
    fetches = region_lists.select("fetched_on").distinct()
    following = fetches.withColumn("next_fetch", F.lead("fetched_on").over(Window.orderBy("fetched_on")))
    current = names.select("fetched_on", "region_code", F.col("name").alias("new_name"), F.lit(True).alias("in_cur"))
    previous = (
        names.join(F.broadcast(following), "fetched_on")
        .where(F.col("next_fetch").isNotNull())
        .select(
            F.col("next_fetch").alias("fetched_on"),
            "region_code",
            F.col("name").alias("old_name"),
            F.lit(True).alias("in_prev"),
        )
    )
    both = current.join(previous, ["fetched_on", "region_code"], "full_outer")
    in_cur = F.coalesce(F.col("in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("in_prev"), F.lit(False))
    change = (
        F.when(in_cur & ~in_prev, F.lit("added"))
        .when(in_prev & ~in_cur, F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("fetched_on", "region_code", "change", "old_name", "new_name")
    )


def latest_fetch_ids(region_lists: DataFrame) -> DataFrame:
    """Distinct non-null item ids of the latest fetch."""
    latest = region_lists.agg(F.max("fetched_on").alias("fetched_on"))
    return (
        region_lists.join(latest, "fetched_on", "left_semi")
        .select(F.col("id").alias("region_code"))
        .where(F.col("region_code").isNotNull())
        .distinct()
    )


def backfill_category_files(region_lists: DataFrame, category_lists: DataFrame) -> DataFrame:
    """Listed regions of the latest fetch that have no category file yet."""
    have = category_lists.select(C.region_from_file_stem("file_path").alias("region_code")).distinct()
    return latest_fetch_ids(region_lists).join(have, "region_code", "left_anti")


def pending_captures(run_dates: DataFrame, region_lists: DataFrame, video_charts: DataFrame) -> DataFrame:
    """Per run date, expected regions (the list in force plus ``GL``) with no chart file.

    ``run_dates`` holds the requested dates in a ``run_date`` column of type
    date.  A chart file alone counts as captured.
    """
    as_of = fetch_as_of(run_dates, region_lists)
    listed = as_of.join(fetch_codes(region_lists), "fetched_on").select("run_date", "region_code")
    expected = listed.unionByName(
        as_of.select("run_date", F.lit(GLOBAL_CODE).alias("region_code"))
    ).distinct()
    captured = (
        video_charts.select(
            C.run_date("file_path").alias("run_date"),
            C.region_from_directory("file_path").alias("region_code"),
        )
        .where(C.file_name("file_path") == "videos.json")
        .distinct()
    )
    return expected.join(captured, ["run_date", "region_code"], "left_anti")


def region_dir_orphans(video_charts: DataFrame, region_lists: DataFrame) -> DataFrame:
    """Chart directories whose region is not in the list in force at that run."""
    charts = video_charts.select(
        C.run_date("file_path").alias("run_date"),
        C.region_from_directory("file_path").alias("region_code"),
        "position",
    ).where(F.col("region_code") != GLOBAL_CODE)
    per_dir = charts.groupBy("run_date", "region_code").agg(F.countDistinct("position").alias("entries"))
    as_of = fetch_as_of(per_dir, region_lists)
    dirs = per_dir.join(as_of, "run_date", "left")
    listed = fetch_codes(region_lists)
    orphans = dirs.join(listed, ["fetched_on", "region_code"], "left_anti")
    return orphans.select("run_date", "region_code", "entries")


def fetch_ids(region_lists: DataFrame) -> DataFrame:
    """Distinct non-null item ids of each fetch: ``fetched_on``, ``id``."""
    return region_lists.select("fetched_on", "id").where(F.col("id").isNotNull()).distinct()


def replacing_fetches(region_lists: DataFrame) -> list[dt.date]:
    """Dates of the fetches that replaced the stored list, ascending.

    The stored list starts empty and is replaced whole by a fetch that brings
    an item id it does not hold (exact comparison, null ids ignored); a
    rename or a removal alone keeps the old list.

    Each decision depends on the list stored before it, but while a list is
    stored the next replacement is simply the earliest later fetch holding an
    id outside it.  So one anti join over all later fetches finds it, and the
    number of Spark jobs is the number of replacements, not of fetches.  The
    held list is one fetch, which names each region at most once, so it is
    small by construction and is broadcast.
    """
    ids = fetch_ids(region_lists).persist()
    try:
        first = region_lists.agg(F.min("fetched_on")).first()[0]
        chain = [] if first is None else [first]
        while chain:
            held = F.broadcast(ids.where(F.col("fetched_on") == F.lit(chain[-1])).select("id"))
            later = ids.where(F.col("fetched_on") > F.lit(chain[-1]))
            nxt = later.join(held, "id", "left_anti").agg(F.min("fetched_on")).first()[0]
            if nxt is None:
                break
            chain.append(nxt)
    finally:
        ids.unpersist()
    return chain


def stored_fetch(region_lists: DataFrame) -> dt.date | None:
    """The fetch whose list is stored after all fetches of ``region_lists``."""
    return next(reversed(replacing_fetches(region_lists)), None)


def stored_list_history(region_lists: DataFrame) -> DataFrame:
    """The keep-or-replace decisions of :func:`replacing_fetches`, one row per fetch.

    Columns: ``fetched_on``, ``stored_before`` (the fetch whose list was stored
    when it arrived, null for the first) and ``replaced``.
    """
    chain = replacing_fetches(region_lists)
    replacing = region_lists.sparkSession.createDataFrame([(d, True) for d in chain], "fetched_on date, replaced boolean")
    dates = region_lists.select("fetched_on").distinct()
    steps = dates.join(F.broadcast(replacing), "fetched_on", "left").withColumn(
        "replaced", F.coalesce("replaced", F.lit(False))
    )
    before = Window.orderBy("fetched_on").rowsBetween(Window.unboundedPreceding, -1)
    return steps.withColumn(
        "stored_before", F.last(F.when(F.col("replaced"), F.col("fetched_on")), ignorenulls=True).over(before)
    ).select("fetched_on", "stored_before", "replaced")


def refresh_region_list(region_lists: DataFrame, history: DataFrame) -> DataFrame:
    """The stored region list after the last fetch: distinct rows of the last replacing fetch."""
    last = history.where("replaced").agg(F.max("fetched_on").alias("fetched_on"))
    rows = region_lists.join(last, "fetched_on", "left_semi")
    return rows.select(
        "fetched_on",
        "position",
        F.col("id").alias("item_id"),
        F.col("snippet.gl").alias("region_code"),
        F.col("snippet.name").alias("region_name"),
    ).distinct()


def except_missing_codes(region_lists: DataFrame, history: DataFrame) -> DataFrame:
    """Per fetch, the distinct item ids absent from the list stored before it."""
    ids = fetch_ids(region_lists)
    steps = F.broadcast(history.select("fetched_on", "stored_before"))
    incoming = ids.join(steps, "fetched_on")
    held = ids.select(F.col("fetched_on").alias("stored_before"), "id")
    return incoming.join(held, ["stored_before", "id"], "left_anti").select("fetched_on", "id")
