"""Joins documents whose five-word shingles overlap by 0.8 and more, and groups what the links connect.

Documents with equal shingle sets travel as one.  MinHash values gather the
others in buckets, where pairs are compared a few values at a time; a pair is
dropped as soon as, given the matches so far, its similarity hardly can reach
the threshold.  What is left connects families, and within a family every
pair is verified on the shingles themselves.  Links are counted, never written
out, so a group of near copies costs rows in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import mixed, span_hashes, word_units
from trendlake.llm.arrow_tasks import broadcast_if_small, checkpointed, in_whole_groups, row_key, stable_rows, text_blocks, without_rows

SHINGLE_WORDS = 5
HASHES, BAND = 128, 4
STEPS = (16, 32, 64, 128)
#: A pair is dropped when its posterior probability of reaching the threshold is below this.
TOLERANCE = 1e-6
BLOCK_ROWS = 1024
SETS = "doc long, text_hash long, node long, n long, signature binary, bands array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their row offsets; a shorter text is one shingle."""
    starts, ends, rows = word_units(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.diff(rows)
    n = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    first = np.arange(n.sum()) + np.repeat(rows[:-1] - (np.cumsum(n) - n), n)
    grams = span_hashes(words, first, np.minimum(first + SHINGLE_WORDS, rows[row + 1]))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of sets that are not empty, one row each."""
    salts = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    out = np.empty((HASHES, len(offsets) - 1), np.uint64)
    for i in range(HASHES):
        out[i] = np.minimum.reduceat((grams ^ salts[i]) * (salts[HASHES + i] | np.uint64(1)), offsets[:-1])
    return mixed(out.T)


def hashed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch):
            grams, at = shingle_sets(data, offsets)
            n = np.diff(at)
            full = np.flatnonzero(n)
            node, signature, bands = np.zeros(len(n), np.uint64), [None] * len(n), [None] * len(n)
            if len(full):
                node[full] = mixed(np.add.reduceat(mixed(grams ^ np.uint64(0xA5)), at[:-1][full]) + n[full].astype(np.uint64))
                minima = signatures(grams, np.append(at[:-1][full], at[-1]))
                powers = mixed(np.arange(HASHES, dtype=np.uint64)) | np.uint64(1)
                keys = mixed((minima * powers).reshape(len(full), -1, BAND).sum(axis=2, dtype=np.uint64)).view(np.int64)
                for i, row in enumerate(full):
                    signature[row], bands[row] = minima[i].astype(np.uint16).tobytes(), keys[i]
            size = part.stop - part.start
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").slice(part.start, size),
                    batch.column("text_hash").slice(part.start, size),
                    pa.array(node.view(np.int64), mask=n == 0),
                    pa.array(n),
                    pa.array(signature, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc", "text_hash", "node", "n", "signature", "bands"],
            )


def least_matches(threshold: float) -> list[int]:
    """For each step, the fewest equal MinHash values with which a pair stays, under a uniform prior."""
    out = []
    for n in STEPS:
        below, m = 0.0, -1
        while below < TOLERANCE:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def connected(n: int, linked) -> np.ndarray:
    """The first member of each one's group; ``linked(i, others)`` tells which of ``others`` link to ``i``."""
    first, left = np.arange(n), np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            found = linked(queue.pop(), left)
            first[left[found]] = root
            queue += left[found].tolist()
            left = left[~found]
    return first


def groups_of(table: pa.Table, key: str) -> Iterator[slice]:
    keys = table.column(key).to_numpy()
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
    for head, end in zip(heads, [*heads[1:], len(keys)], strict=True):
        if end - head > 1:
            yield slice(head, end)


def likely_links(table: pa.Table, least: list[int]) -> Iterator[pa.RecordBatch]:
    """(node, other) links that connect the members of each bucket whose MinHash values keep agreeing."""
    nodes = table.column("node").to_numpy()
    values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
    node, other = [], []
    for group in groups_of(table, "block"):
        own, names = values[group], nodes[group]

        def linked(i: int, others: np.ndarray, own: np.ndarray = own) -> np.ndarray:
            alive, matches, start = np.arange(len(others)), 0, 0
            for end, fewest in zip(STEPS, least, strict=True):
                matches = matches + (own[others[alive], start:end] == own[i, start:end]).sum(axis=1)
                stay = matches >= fewest
                alive, matches, start = alive[stay], matches[stay], end
            out = np.zeros(len(others), bool)
            out[alive] = True
            return out

        first = connected(len(own), linked)
        node.append(names)
        other.append(names[first])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(node)), pa.array(np.concatenate(other))], names=["node", "other"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share, over blocks of the shingles that two sets have."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]], float)
    grams, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(count > 1) - 1
    row, code = row[count[code] > 1], column[code[count[code] > 1]]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int((count > 1).sum()), 4096):
        here = (code >= start) & (code < start + 4096)
        block = np.zeros((len(sets), 4096), np.float32)
        block[row[here], code[here] - start] = 1
        out += block @ block.T
    return out


def verified_links(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Per member of each family: the documents it links to within the block, and one node it is connected with."""
    nodes, copies, side = (table.column(x).to_numpy() for x in ("node", "copies", "side"))
    shingles = table.column("shingles")
    out = []
    for group in groups_of(table, "block"):
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in shingles[group]]
        n = np.array([len(s) for s in sets])
        shared = common_shingles(sets)
        links = shared / (n[:, None] + n - shared) >= threshold
        np.fill_diagonal(links, False)
        if side[group][0] >= 0:  # pairs of one part are counted in the part's own block
            links &= side[group][:, None] != side[group]
        first = connected(len(n), lambda i, others, links=links: links[i, others])
        out.append((nodes[group], nodes[group][first], links @ copies[group]))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["node", "other", "links"])


def in_blocks(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Adds ``block``, shared by rows of a ``group`` that are to be compared, and ``side``.

    A group of up to BLOCK_ROWS is one block.  A larger one is split into
    parts; each part is a block, and so are each two, whose sides are the parts.
    """
    parts = F.ceil(size / F.lit(BLOCK_ROWS)).cast("long")
    split = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    split = split.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    split = split.withColumn("side", F.when(F.col("part") != F.col("with"), F.col("part")))
    return split.withColumn("block", F.xxhash64(group, F.least("part", "with"), F.greatest("part", "with"))).drop("parts", "part", "with")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other) but the roots: the smallest node each is connected with.

    Large and small stars in turn: nodes hook their neighbours to the smallest one they know, until nothing moves.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        sides = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))) if large else edges
        lowest = sides.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        hooked = sides.join(lowest, "node").where("root > node" if large else "true").select(F.col("root").alias("node"), F.col("low").alias("root"))
        hooked = hooked if large else hooked.unionByName(lowest.select("node", F.col("low").alias("root")))
        return hooked.where("node != root").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()

    edges = checkpointed(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).where("node != root").distinct())
    before = None
    while before != (now := state(edges)):
        before, edges = now, checkpointed(star(star(edges, True), False))
    return edges


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id, n_copies, n_links and class.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is ``threshold`` or more.  ``n_links`` counts a
    document's links, ``n_copies`` the documents with its very set, itself
    included; ``class_id`` is the smallest doc_id that links connect it with.
    ``class`` tells classes apart even where doc_ids repeat or are null.
    Texts under five words are one shingle.  Documents without words, null
    texts included, link to nothing.  Repeated rows are copies.
    """
    texts = stable_rows(docs)
    sets = checkpointed(texts.mapInArrow(hashed_sets, SETS))
    nodes = sets.where("node is not null").groupBy("node").agg(F.min(F.struct("doc", "text_hash", "signature", "bands")).alias("one"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes.select("node", "copies", "one.*"))

    # Buckets with the same members are compared once.
    bands = nodes.select("node", F.explode("bands").alias("band"))
    members = bands.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    buckets = members.groupBy("size", "members").agg(F.min("band").alias("band"))
    least = least_matches(threshold)
    candidates = in_blocks(bands.join(buckets, "band"), "band", F.col("size")).select("block", "node").join(nodes.select("node", "signature"), "node")
    families = components(in_whole_groups(candidates, "block", lambda table: likely_links(table, least), "node long, other long"))

    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    members = in_blocks(families.join(sizes, "root"), "root", F.col("size")).join(nodes.select("node", "copies", "doc", "text_hash"), "node")
    asked = members.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("block", F.coalesce("side", F.lit(-1)).alias("side"), "node", "copies")).alias("places"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch):
                grams, at = shingle_sets(data, offsets)
                places = batch.column("places").slice(part.start, part.stop - part.start)
                row = np.repeat(np.arange(len(at) - 1), places.value_lengths().to_numpy())
                columns = [places.flatten().field(x) for x in ("block", "side", "node", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([grams[at[i] : at[i + 1]].tobytes() for i in row], pa.binary())], names=["block", "side", "node", "copies", "shingles"])

    one_each = texts.join(asked, ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"])
    compared = one_each.mapInArrow(shingled, "block long, side long, node long, copies long, shingles binary")
    links = checkpointed(in_whole_groups(compared, "block", lambda table: verified_links(table, threshold), "node long, other long, links long"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "copies", "doc").join(counted, "node", "left").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("doc").alias("class_id"))
    classes = placed.join(smallest, "root").select("node", "root", "class_id", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    known = F.when(F.col("doc") != (1 << 63) - 1, F.col("doc"))
    return sets.select("doc", "text_hash", "node").join(classes, "node", "left").select(
        known.alias("doc_id"),
        "text_hash",
        F.coalesce("class_id", known).alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", F.xxhash64("doc", "text_hash")).alias("class"),
    )


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with a single row of each class: the one with the smallest doc_id, null last, then the smallest text hash.

    Rows that agree in both are repeats, of which one stays.
    """
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "text_hash")
    rows = checkpointed(near_duplicate_classes(docs, threshold).select("class", key.alias("key")))
    first = rows.groupBy("class").agg(F.min("key").alias("first"))
    others = rows.join(first, "class").where("key != first").select("key.*")
    repeated = checkpointed(rows.groupBy("key").count().where("count > 1").join(first, F.col("key") == F.col("first")).select("key.*"))
    out = without_rows(docs, others.unionByName(repeated))
    if repeated.isEmpty():
        return out
    keyed = docs.select(*row_key(), F.struct("*").alias("all")).join(broadcast_if_small(repeated), ["doc", "text_hash"], "left_semi")
    return out.unionByName(keyed.dropDuplicates(["doc", "text_hash"]).select("all.*"))
