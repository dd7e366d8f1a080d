"""Finds benchmark passages in documents, also where single words were replaced.

Seeds are hashes of six tokens picked by a fixed mask, so tokens at the mask's
gaps may differ.  Two masks suffice for any 13 tokens of which at most two are
replaced.  Items too short for a mask are hashed whole.  Seeds that a document
shares with a benchmark item line the two up; the overlap is then compared
token by token around the hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import broadcast_if_small, checkpointed, evaluated_once, stable_rows, without_rows

MASKS = ("1111011", "111010011")
OVERLAP, REPLACED = 13, 2
#: Items of fewer tokens say too little to be found inside a text; they match a text that says nothing else.
FEWEST_INSIDE = 4
#: Characters of all items up to which their tokens are sent to every executor.
BROADCAST_CHARACTERS = 16_000_000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words: each character is a token.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def tokens(text: str) -> Column:
    """Lower-case runs of letters and digits; single characters in scripts without spaces."""
    text = F.coalesce(F.col(text), F.lit(""))
    words = F.split(F.lower(text), BETWEEN_WORDS)
    characters = F.split(F.lower(text), rf"{BETWEEN_WORDS}|(?<={UNSPACED})|(?={UNSPACED})")
    return F.array_remove(F.when(text.rlike(UNSPACED), characters).otherwise(words), "")


def seeds(words: Column, short: list[int]) -> Column:
    """(seed, at) for each mask at each place of the tokens ``words``, and for runs of each length in ``short``."""
    none = F.array().cast("array<struct<seed:bigint,at:int>>")

    def picked(hashes: Column, mask: str) -> Column:
        chosen = [at for at, bit in enumerate(mask) if bit == "1"]
        seed = lambda i: F.struct(F.xxhash64(F.lit(mask), *(hashes[i + at] for at in chosen)).alias("seed"), i.alias("at"))
        room = F.size(hashes) - len(mask)
        fits = room == 0 if len(mask) < FEWEST_INSIDE else room >= 0
        return F.when(fits, F.transform(F.sequence(F.lit(0), room), seed)).otherwise(none)

    masks = [*MASKS, *("1" * length for length in short)]
    return evaluated_once(F.transform(words, lambda token: F.xxhash64(token)), lambda hashes: F.concat(*(picked(hashes, mask) for mask in masks)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc, text_hash, item_id, position, n_equal): where each benchmark item overlaps a document most.

    An overlap is 13 tokens of which at most two differ, or the whole of a
    shorter item word for word; ``position`` is the token of the text (from 0) at which
    the item would start, ``n_equal`` the item's tokens that agree there.
    Items of under four tokens count only where they are the whole text, and
    items without tokens never.  Null texts are empty.
    """
    texts = stable_rows(docs)
    items = benchmark.select("item_id", tokens("text").alias("item")).distinct().where("size(item) > 0")
    items = checkpointed(items.select(F.monotonically_increasing_id().alias("number"), "item_id", "item", F.size("item").alias("length")))
    shortest_mask = min(map(len, MASKS))
    short = sorted(row["length"] for row in items.where(F.col("length") < shortest_mask).select("length").distinct().collect())  # under seven rows
    own = seeds(F.col("item"), [])
    for length in short:  # a short item has one seed, that of all its tokens
        own = F.when(F.col("length") == length, seeds(F.col("item"), [length])).otherwise(own)
    wanted = checkpointed(items.select("number", "length", F.explode(own).alias("hit")).select("number", "length", "hit.*"))
    found = texts.select("doc", "text_hash", F.explode(seeds(tokens("text"), short)).alias("hit")).select("doc", "text_hash", F.col("hit.seed").alias("seed"), F.col("hit.at").alias("found_at"))
    lined_up = found.join(broadcast_if_small(wanted), "seed").select("doc", "text_hash", "number", "length", (F.col("found_at") - F.col("at")).alias("position"))
    # An item lined up at one place by many seeds is compared once.
    places = lined_up.distinct().groupBy("doc", "text_hash").agg(F.collect_list(F.struct("number", "length", "position")).alias("places"))
    beside = texts.join(places, ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"])

    def cut_out(words: Column) -> Column:
        start = lambda place: F.greatest(place["position"], F.lit(0))
        return F.transform(
            "places",
            lambda place: F.struct(
                place["number"].alias("number"),
                place["position"].alias("position"),
                F.slice(words, start(place) + 1, place["position"] + place["length"] - start(place)).alias("words"),
            ),
        )

    passages = beside.select("doc", "text_hash", F.explode(evaluated_once(tokens("text"), cut_out)).alias("place")).select("doc", "text_hash", "place.*")
    characters = items.agg(F.sum(F.length(F.array_join("item", " ")))).first()[0] or 0
    told = items.select("number", "item_id", "item")
    compared = passages.join(F.broadcast(told) if characters <= BROADCAST_CHARACTERS else told, "number")
    before = F.greatest(-F.col("position"), F.lit(0))  # the item's tokens that would stand before the text
    equal = F.transform("item", lambda token, i: ((i >= before) & F.get("words", i - before).eqNullSafe(token)).cast("int"))
    compared = compared.select("doc", "text_hash", "item_id", "position", equal.alias("equal"))
    enough = evaluated_once(F.col("equal"), lambda equal: F.exists(F.sequence(F.lit(1), F.greatest(F.size(equal) - OVERLAP + 1, F.lit(1))), lambda i: F.aggregate(F.slice(equal, i, OVERLAP), F.lit(0), lambda n, x: n + x) >= F.when(F.size(equal) < OVERLAP, F.size(equal)).otherwise(OVERLAP - REPLACED)))
    overlaps = compared.where(enough).select("doc", "text_hash", "item_id", "position", F.aggregate("equal", F.lit(0), lambda n, x: n + x).alias("n_equal"))
    most = F.max(F.struct("n_equal", -F.col("position"))).alias("most")
    return overlaps.groupBy("doc", "text_hash", "item_id").agg(most).select("doc", "text_hash", "item_id", (-F.col("most.col2")).alias("position"), "most.n_equal")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text overlaps a benchmark item."""
    return without_rows(docs, benchmark_overlaps(docs, benchmark))
