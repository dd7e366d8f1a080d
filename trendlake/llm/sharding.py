"""Puts linked documents on the same shard while every shard gets the same number of rows.

Balanced label propagation: documents start spread evenly; in each round they
wish to join the shard where most of their neighbours are.  Quotas admit as
many as leave in exchange plus what room is left, so sizes stay even while
links stop crossing shards.  Then every group of copies moves whole to the shard
that holds most of it or, where that is full, to one with room for all of it.
Documents without links and groups larger than a shard fill the places left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import broadcast_if_small, checkpointed

ROWS_PER_BIN = 50_000
#: How many shards a group tries for room before it is cut.
MOST_TRIES = 12


def numbered(rows: DataFrame, group: str, name: str, bins: int, size: Column | None = None) -> DataFrame:
    """Adds a gapless number from 0 within each ``group`` without bringing a group to one task.

    Rows are numbered within hash bins of their unique ``row``; each bin starts where the ones before it end.
    With ``size``, a row takes so many numbers and gets the first of them.
    """
    size = F.lit(1) if size is None else size
    rows = rows.withColumn("_bin", F.pmod(F.xxhash64("row"), F.lit(bins)))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_bin").agg(F.sum(size).alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.sum(size).over(Window.partitionBy(group, "_bin").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)) - size
    return rows.withColumn("_at", within).join(starts, [group, "_bin"]).withColumn(name, F.col("_start") + F.col("_at")).drop("_start", "_at", "_bin")


def draw(salt: int) -> Column:
    """A number from 0 to 1 that depends on the row and the salt alone."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col("row")), F.lit(1 << 20)) / F.lit(float(1 << 20))


def propagated(placed: DataFrame, links: DataFrame, room: int, salt: int) -> DataFrame:
    """One round: ``placed`` (row, shard) with rows moved towards those they share ``links`` (row, link) with, ``room`` places per shard."""
    votes = links.join(placed, "row").groupBy("link", "shard").agg(F.count("*").alias("n"))
    leading = votes.groupBy("link").agg(F.max(F.struct("n", F.xxhash64(F.lit(salt), F.col("link"), F.col("shard")).alias("tie"), "shard")).alias("most"))
    wish = links.join(leading, "link").groupBy("row").agg(F.max("most")["shard"].alias("wish"))
    wishing = checkpointed(placed.join(wish, "row"))
    moves = wishing.where("wish != shard").groupBy("shard", "wish").agg(F.count("*").alias("moving"))
    back = moves.select(F.col("shard").alias("wish"), F.col("wish").alias("shard"), F.col("moving").alias("returning"))
    free = placed.groupBy(F.col("shard").alias("wish")).agg(F.greatest(F.lit(room) - F.count("*"), F.lit(0)).alias("free"))
    share = F.col("moving") / F.sum("moving").over(Window.partitionBy("wish"))
    admitted = F.least(F.lit(1.0), (F.least("moving", F.coalesce("returning", F.lit(0))) + F.coalesce("free", F.lit(room)) * share) / F.col("moving"))
    quotas = checkpointed(moves.join(back, ["shard", "wish"], "left").join(free, "wish", "left").select("shard", "wish", admitted.alias("admitted")))
    moved = F.when(draw(salt) < F.col("admitted"), F.col("wish")).otherwise(F.col("shard"))
    return checkpointed(wishing.join(broadcast_if_small(quotas), ["shard", "wish"], "left").select("row", moved.alias("shard")))


def whole_groups(linked: DataFrame, places: list[int], bins: int, tries: int = MOST_TRIES) -> DataFrame:
    """The (link, shard) of each group in ``linked`` (row, link, shard) that fits whole into the ``places`` of a shard."""
    most = F.max(F.struct("n", "shard"))["shard"]
    groups = linked.groupBy("link", "shard").agg(F.count("*").alias("n")).groupBy(F.col("link").alias("row")).agg(most.alias("shard"), F.sum("n").alias("n"))
    free, homes = list(places), []
    for salt in range(tries):
        room = F.array(*(F.lit(n) for n in free))[F.col("shard")]
        tried = checkpointed(numbered(groups, "shard", "at", bins, F.col("n")).select("row", "n", "shard", (F.col("at") + F.col("n") <= room).alias("fits")))
        homes.append(tried.where("fits").select(F.col("row").alias("link"), "shard"))
        left = 0
        for shard, fits, n in tried.groupBy("shard", "fits").agg(F.sum("n")).collect():  # two rows per shard
            free[shard] -= n if fits else 0
            left += 0 if fits else n
        if not left:
            break
        roomy = F.array_max(F.array(*(F.when(F.col("n") <= n, F.struct(F.xxhash64(F.lit(salt), "row", F.lit(shard)).alias("tie"), F.lit(shard).alias("shard"))) for shard, n in enumerate(free))))
        groups = tried.where("not fits").select("row", "n", roomy["shard"].alias("shard")).where("shard is not null")
    out = homes[0]
    for more in homes[1:]:
        out = out.unionByName(more)
    return out


def balanced_shards(docs: DataFrame, link: Column, shards: int = 40, rounds: int = 4, also: tuple[Column, ...] = ()) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (gapless from 0 within its shard), which replace columns so named.

    Rows with equal ``link`` are neighbours and stay together; rows with an
    equal value in one of ``also`` are neighbours that come together where
    quotas allow.  Null links nothing.  Row counts of shards differ by one at
    most.  A group larger than a shard is cut, as it has to be, and draws
    nobody; repeated rows count as rows of their own.
    """
    keys = [F.when(value.isNotNull(), F.xxhash64(F.lit(number), value)) for number, value in enumerate((link, *also))]
    rows = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), F.array(*keys).alias("links"), F.struct("*").alias("doc")))
    total = rows.count()
    bins = max(1, -(-total // (shards * ROWS_PER_BIN)))
    room, extra = divmod(total, shards)
    places = [room + (shard < extra) for shard in range(shards)]
    every = rows.select("row", F.posexplode("links").alias("kind", "link")).where("link is not null")
    groups = every.groupBy("link").agg(F.count("*").alias("n")).where(F.col("n").between(2, max(places))).select("link")
    links = checkpointed(every.join(groups, "link").select("row", "kind", "link"))
    placed = checkpointed(links.select("row").distinct().withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")))
    for salt in range(rounds):
        placed = propagated(placed, links.select("row", "link"), room, salt)
    together = links.where("kind = 0").select("row", "link").join(placed, "row")
    settled = checkpointed(together.select("row", "link").join(whole_groups(together, places, bins), "link").select("row", "shard"))
    taken = {shard: n for shard, n in settled.groupBy("shard").count().collect()}  # one row per shard
    if also:  # rows without copies take what room is left where their neighbours are
        single = placed.join(links.where("kind = 0").select("row"), "row", "left_anti").withColumn("link", F.col("row"))
        homes = whole_groups(single, [n - taken.get(shard, 0) for shard, n in enumerate(places)], bins, tries=1)
        settled = checkpointed(settled.unionByName(homes.select(F.col("link").alias("row"), "shard")))
        taken = {shard: n for shard, n in settled.groupBy("shard").count().collect()}  # one row per shard
    ends = [0]
    for shard in range(shards):
        ends.append(ends[-1] + places[shard] - taken.get(shard, 0))
    others = numbered(rows.select("row").join(settled, "row", "left_anti").withColumn("all", F.lit(0)), "all", "at", bins * shards)
    filled = others.select("row", (F.size(F.filter(F.array(*(F.lit(x) for x in ends[1:])), lambda end: end <= F.col("at")))).cast("int").alias("shard"))
    placed = numbered(settled.unionByName(filled), "shard", "slot", bins)
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    return rows.join(placed, "row").select(*kept, "shard", "slot")
