"""Keyed relational building blocks: best row per key, new-key filters, upserts.

Everything here is a plain DataFrame plan.  Joins are equi-joins on the key
columns, so Catalyst chooses the strategy (broadcast when a side is small
enough by statistics, sort-merge otherwise) and AQE splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Null keys form one group, as in ``GROUP BY``.  ``order`` should be total
    (end with every column) so the winner is the same under any partitioning.
    The ``row_number() == 1`` filter lets Catalyst insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one
    row per input partition before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group under ``order``, numbered from 1."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rows_with_new_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (a left anti join).

    Null keys never equal anything, so source rows with a null key always
    survive, and repeated source keys all survive.  Only the key columns of
    the target are read.
    """
    return source.join(target.select(*keys), list(keys), "left_anti")


def rows_not_stored(
    source: DataFrame, target: DataFrame, keys: Sequence[str], repeats_among: DataFrame | None = None
) -> DataFrame:
    """Source rows an append-only table does not hold yet, safe to append again and again.

    Rows with a complete key pass when the key is absent from the target.
    Rows with a null key part can never be found by key, so they pass unless
    an identical row is already stored (a multiset difference), which keeps a
    repeated or resumed load from adding them twice.  ``repeats_among`` narrows
    the stored rows searched for identical ones, such as to one run date.
    """
    complete = _all_not_null(keys)
    cols = source.columns
    stored = target if repeats_among is None else repeats_among
    keyed = rows_with_new_keys(source.where(complete), target, keys)
    unkeyed = source.where(~complete).select(*cols).exceptAll(stored.where(~complete).select(*cols))
    return keyed.select(*cols).unionByName(unkeyed)


def replace_matching(stored: DataFrame, batch: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """The batch, and the stored rows that share no key with it; a null equals a null.

    Applying one batch twice gives the same rows as applying it once.  Only
    the keys of the batch meet the stored rows, so Spark can broadcast them
    and leave the stored rows where they are.
    """
    taken = batch.select(*(k.alias(f"_key{i}") for i, k in enumerate(keys)))
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & key.eqNullSafe(F.col(f"_key{i}"))
    return stored.join(taken, same, "left_anti").unionByName(batch)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``target`` after merging ``source`` into it on ``keys``.

    A target row whose key matches a source row is replaced by that source
    row, every column included; source rows that match nothing are added;
    target rows that match nothing stay.  Null keys never match.  Each
    matched target row yields one copy of its source row, so the result has
    the row count a ``MERGE ... UPDATE SET * ... INSERT *`` would produce.
    Call :func:`require_unambiguous_matches` first when the source may hold
    one key twice.
    """
    keys = list(keys)
    cols = target.columns
    kept = target.join(source.select(*keys).where(_all_not_null(keys)).distinct(), keys, "left_anti")
    replaced = source.join(target.select(*keys), keys, "left")
    return kept.select(*cols).unionByName(replaced.select(*cols))


def require_unambiguous_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two source rows carry a key that is stored in the target.

    Such a merge has no defined result, so it is rejected rather than
    guessed.  Source keys that are repeated but new are fine: all rows go in.
    """
    keys = list(keys)
    repeated = (
        source.where(_all_not_null(keys)).groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    )
    clash = repeated.join(target.select(*keys), keys, "left_semi")
    if not clash.isEmpty():
        sample = [tuple(r) for r in clash.limit(3).collect()]
        raise ValueError(f"several source rows match one stored row on {keys}, e.g. {sample}")


def union_global_member(regions: DataFrame, code: str = "GL", name: str = "Global") -> DataFrame:
    """Add one sentinel region row to a region list; nothing is deduplicated."""
    spark = regions.sparkSession
    extra = spark.createDataFrame([(code, name)], "region_code string, region_name string")
    return regions.select("region_code", "region_name").unionByName(extra)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
