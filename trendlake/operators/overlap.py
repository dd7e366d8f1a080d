"""How much groups have in common: regions sharing videos, channels sharing commenters.

Two groups are compared through the members they share, never with each other
directly.  A member of very many groups, such as an author who comments
everywhere, would fill one task with pairs; its groups are therefore dealt into
blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import columns as C

BLOCK = 256


def pairs_sharing_members(memberships: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two groups with each member they share.

    ``memberships`` has one row per ``member`` and ``group``, a struct whose
    first field names the group.  Returns ``member``, ``a`` and ``b``, the two
    structs in ascending order.
    """
    groups_of = memberships.groupBy("member").agg(F.count("*").alias("groups")).where("groups > 1")
    blocks = F.ceil(F.col("groups") / block).cast("int")
    dealt = memberships.join(groups_of, "member").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("group"), F.col("blocks")).cast("int"))
    left = dealt.select("member", F.col("group").alias("a"), F.col("own").alias("x"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("y"))
    right = dealt.select("member", F.col("group").alias("b"), F.explode(F.sequence(F.lit(0), "own")).alias("x"), F.col("own").alias("y"))
    met = left.join(right, ["member", "x", "y"]).where((F.col("x") < F.col("y")) | (F.col("a") < F.col("b")))
    return met.select("member", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def with_sizes(pairs: DataFrame, memberships: DataFrame, name: str) -> DataFrame:
    """``pairs`` (a, b) with ``either``, the number of members that one or both of the groups have, but for those shared."""
    sizes = memberships.groupBy(F.col("group")[name].alias("a")).agg(F.count("*").alias("a_size"))
    return pairs.join(sizes, "a").join(sizes.toDF("b", "b_size"), "b").withColumn("either", F.col("a_size") + F.col("b_size"))


def channel_audience_overlap(comment_threads: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of channels with common comment authors, how many there are and their share of the joint audience."""
    top = F.col("snippet.topLevelComment.snippet")
    audience = comment_threads.select(
        C.strip_handle_prefix(top["authorDisplayName"]).alias("member"), F.struct(top["channelId"].alias("channel")).alias("group")
    )
    audience = audience.where("member is not null and group.channel is not null").distinct()
    shared = pairs_sharing_members(audience, block).groupBy(F.col("a.channel").alias("a"), F.col("b.channel").alias("b")).agg(F.count("*").alias("shared"))
    return with_sizes(shared, audience, "channel").select(
        F.col("a").alias("channel_a"),
        F.col("b").alias("channel_b"),
        F.col("shared").alias("shared_authors"),
        (F.col("shared") / (F.col("either") - F.col("shared"))).alias("overlap"),
    )


def region_chart_similarity(series: DataFrame) -> DataFrame:
    """Per pair of regions with common videos, how alike their charts are and which of them had the videos first.

    ``series`` is the snapshot series; the global chart is left out.  Videos
    that entered both charts on one run date count for neither region.
    """
    firsts = series.where("region_code != 'GL'").groupBy("video_id", "region_code").agg(F.min("run_date").alias("first"))
    charted = firsts.select(F.col("video_id").alias("member"), F.struct(F.col("region_code").alias("region"), "first").alias("group"))
    shared = pairs_sharing_members(charted).groupBy(F.col("a.region").alias("a"), F.col("b.region").alias("b")).agg(
        F.count("*").alias("shared"), F.count_if(F.col("a.first") < F.col("b.first")).alias("a_first"), F.count_if(F.col("b.first") < F.col("a.first")).alias("b_first")
    )
    return with_sizes(shared, charted, "region").select(
        F.col("a").alias("region_a"),
        F.col("b").alias("region_b"),
        F.col("shared").alias("shared_videos"),
        (F.col("shared") / (F.col("either") - F.col("shared"))).alias("similarity"),
        "a_first",
        "b_first",
    )
