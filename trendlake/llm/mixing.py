"""Mixes the sources of a corpus to target shares without sorting it.

Each source may give every document a whole number of times and a part of its
documents once more.  That part is the documents whose hash lies under a
threshold: word counts are summed by source and hash bucket, the bucket in
which the budget ends is found, and only that bucket is split again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import broadcast_if_small, checkpointed

WORD = r"[^\x20\x09-\x0D]+"
LEVELS, LEVEL_BITS = 4, 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source its size and target: a share by weight, at most ``most`` times its size, the excess reshared.

    Sources in code point order, null last, take ``weights`` in turn.  If
    sources fill up in the order of ``most * size / weight``, the level of the
    others is the largest of the levels found on the way.  The windows run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - filled) / open_weight)
    target = F.least(full, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mixed_to_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``docs`` (doc_id, source, text and others) with size, source_size, target and copies, which replace columns so named.

    ``size`` counts the words of the text, ``copies`` says how often the mix
    takes the document: at most ``most`` rounded up, and each source's copies
    come to its target but for about half a document.  The draw hashes doc_id
    and text, so reruns agree and equal rows share their fate.  Null texts
    have no words; null is a source of its own.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("text")), 64 - LEVELS * LEVEL_BITS)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("source", size.alias("size"), draw.alias("draw"), F.struct("*").alias("doc"))
    sizes = checkpointed(rows.select("source", "size", "draw"))
    targets = checkpointed(source_targets(sizes, weights, most))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # Of each source: the threshold's bits found so far, and the words still to take in the bucket they name.
    cuts = checkpointed(targets.select("source", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("cut")))
    for level in range(1, LEVELS + 1):
        rest = (LEVELS - level) * LEVEL_BITS
        boundary = sizes.alias("d").join(
            broadcast_if_small(cuts).alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.shiftright("draw", rest + LEVEL_BITS) == F.col("cut"))
        )
        buckets = boundary.groupBy("c.source", "whole", "budget", F.shiftright("draw", rest).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = F.min(F.when(F.col("upto") + 0.5 >= F.col("budget"), F.struct("bucket", "upto", "words")))
        found = buckets.withColumn("upto", upto).groupBy("source", "whole", "budget").agg(reached.alias("at"))
        left, bucket = F.col("budget") - (F.col("at.upto") - F.col("at.words")), F.col("at.bucket")
        if level == LEVELS:  # the boundary bucket now holds one draw: in or out, whichever is nearer
            bucket = bucket + F.when(F.col("at.words") < 2 * left, 1).otherwise(0)
        cuts = checkpointed(found.select("source", "whole", left.alias("budget"), bucket.alias("cut")))
    joined = targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")))
    plan = checkpointed(joined.select(F.col("t.source").alias("of"), "source_size", "target", "whole", "cut"))
    copies = F.col("whole") + (F.col("draw") < F.col("cut")).cast("long")
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies}
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name not in added]
    return rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of"))).select(*kept, *(x.alias(name) for name, x in added.items()))
