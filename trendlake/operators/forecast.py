"""Forecasts of view counts, learned from how all videos grew.

Videos gain views fastest when they first chart, and at much the same pace at
the same time after that.  The pace of each week is the mean growth, in
logarithms, of all videos that were seen in that week and the next.  A forecast
carries a video's last known count along these paces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST = 700.0  # the exponential of much more is no finite number


def weeks_between(start: str | Column, end: str | Column) -> Column:
    return F.floor(F.datediff(end, start) / 7).cast("int")


def growth_by_week(known: DataFrame, until: Column) -> DataFrame:
    """Per ``week`` since a video first charted, how much it has ``grown`` by then; one row per week up to ``until``.

    ``known`` has video_id, region_code, run_date, first_run and log_views.
    Paces are averaged as decimals, so the order of the rows changes nothing.
    A week in which no video was seen twice keeps the pace of the week before.
    """
    in_region = Window.partitionBy("video_id", "region_code").orderBy("run_date")
    steps = known.withColumns({"seen": F.lag("run_date").over(in_region), "growth": F.col("log_views") - F.lag("log_views").over(in_region)})
    weekly = steps.where(F.datediff("run_date", "seen") == 7)
    paces = weekly.groupBy(weeks_between("first_run", "seen").alias("week")).agg(F.avg(F.col("growth").cast("decimal(18,9)")).cast("double").alias("pace"))
    start = known.agg(F.min("first_run").alias("start"))
    weeks = start.select(F.explode(F.sequence(F.lit(0), weeks_between("start", until))).alias("week"))
    in_order = Window.orderBy("week")
    paced = weeks.join(paces, "week", "left").withColumn("pace", F.coalesce(F.last("pace", ignorenulls=True).over(in_order), F.lit(0.0)))
    return paced.select("week", (F.sum("pace").over(in_order) - F.col("pace")).alias("grown"))


def forecast_view_counts(series: DataFrame, run_date: dt.date) -> DataFrame:
    """A forecast for each snapshot of ``run_date`` whose video has an earlier count in the same region.

    Only earlier runs are learned from; of ``run_date`` itself no more is used
    than which videos chart where.  ``view_count`` is the actual count.
    Negative counts are read as 0.
    """
    now = F.lit(run_date)
    first_run = F.min("run_date").over(Window.partitionBy("video_id"))
    earlier = series.where(F.col("run_date") < now).withColumn("first_run", first_run)
    known = earlier.where("view_count is not null").withColumn("log_views", F.log1p(F.greatest("view_count", F.lit(0)).cast("double")))
    grown = growth_by_week(known, now)
    last = known.groupBy("video_id", "region_code").agg(F.max(F.struct("run_date", "log_views", "first_run")).alias("last"))
    weeks = last.select("video_id", "region_code", "last.log_views", weeks_between("last.first_run", "last.run_date").alias("then"), weeks_between("last.first_run", now).alias("now"))
    carried = weeks.join(F.broadcast(grown.toDF("then", "grown_then")), "then").join(F.broadcast(grown.toDF("now", "grown_now")), "now")
    log_views = F.least(F.col("log_views") + F.col("grown_now") - F.col("grown_then"), F.lit(LARGEST))
    forecasts = carried.select("video_id", "region_code", F.greatest(F.expm1(log_views), F.lit(0.0)).alias("predicted_views"))
    return series.where(F.col("run_date") == now).join(forecasts, ["video_id", "region_code"]).select("video_id", "region_code", "run_date", "view_count", "predicted_views")
