"""What charting videos are about, from the words of their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import columns as C

# A letter or digit of any script with the letters, digits and combining marks after it.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def trending_title_terms(video_charts: DataFrame, n: int = 20) -> DataFrame:
    """Per run but the first, the ``n`` title terms whose share of charting videos rose most since the run before.

    All charts of a run count together, and a video once for each term that
    any of its titles has, in lower case.  Within a run all rises share one
    denominator, so whole numerators rank them exactly; ties go to the term
    that comes first by code point.  Windows over run dates hold a row a week.
    """
    rows = video_charts.select(C.run_date("file_path").alias("run_date"), "id", "snippet.title").where("run_date is not null")
    titled = F.when(F.col("title").isNotNull(), F.col("id"))
    by_date = Window.orderBy("run_date")
    runs = rows.groupBy("run_date").agg(F.countDistinct(titled).alias("all")).select(
        "run_date", "all", F.lag("run_date").over(by_date).alias("run_before"), F.lag("all").over(by_date).alias("all_before")
    )
    terms = rows.where("id is not null").select("run_date", "id", F.explode(F.regexp_extract_all(F.lower("title"), F.lit(TERM), 0)).alias("term"))
    counts = terms.distinct().groupBy("run_date", "term").agg(F.count("*").alias("videos"))
    of_term = Window.partitionBy("term").orderBy("run_date")
    seen = counts.withColumns({"seen_on": F.lag("run_date").over(of_term), "seen": F.lag("videos").over(of_term)})
    risen = seen.join(F.broadcast(runs), "run_date").where("run_before is not null")
    whole = lambda column: F.col(column).cast("decimal(18)")
    before = F.when(F.col("seen_on") == F.col("run_before"), whole("seen")).otherwise(F.lit(0))
    risen = risen.withColumn("before", before).withColumn("rise", whole("videos") * F.greatest(whole("all_before"), F.lit(1)) - F.col("before") * whole("all"))
    ranked = risen.where("rise > 0").withColumn("rank", F.row_number().over(Window.partitionBy("run_date").orderBy(F.desc("rise"), "term")))
    share = F.col("videos") / F.col("all")
    earlier = F.col("before").cast("double") / F.greatest("all_before", F.lit(1))
    return ranked.where(F.col("rank") <= n).select("run_date", "rank", "term", "videos", share.alias("share"), (share - earlier).alias("rise"))
