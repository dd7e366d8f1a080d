"""Audits how far the sources of a corpus differ in what they write about.

Every two sources of a language are compared by their smoothed shares of each
frequent term.  Most terms are absent from most sources, so a pair's sum is
taken as if both lacked every term and then corrected: once for each count of
one source, and once for each two sources that share a term.  For the latter,
a term is a row of its sources' counts in source order.  The rows form a
frequent-pattern tree: terms whose counts begin alike share a path, and each
node is compared with its ancestors once for all the terms that pass it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import broadcast_if_small, checkpointed

SCALE = 1_000_000_000
# Terms are runs of ASCII letters and of all other characters beyond ASCII; A to Z are lower-cased.
TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))
HELD_TERMS = 300_000
COMPARED = 1_000_000  # nodes and ancestors at a time
COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of ``docs`` (lang, source, text), and for each source one row with the empty term."""

    def as_batch(counts: dict, docs: dict) -> pa.RecordBatch:
        rows = [(lang, source, term, n, docs[lang, source][term]) for (lang, source), terms in counts.items() for term, n in terms.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]], names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holding = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(x).to_pylist() for x in ("lang", "source", "text")), strict=True):
                terms = text.encode().translate(TERM_BYTES).split()
                counts[lang, source].update(terms)
                counts[lang, source][b""] += 0
                holding[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield as_batch(counts, holding)
                counts, holding = defaultdict(Counter), defaultdict(Counter)
        yield as_batch(counts, holding)

    named = (F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text"))
    return docs.select(*named).mapInArrow(run, COUNTS)


def share(count: str, words: str, terms: str) -> Column:
    """The smoothed share of a term in whole billionths, never 0; decimals hold products beyond a long."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10)) * cast({count} + 2 as decimal(20))) div cast({words} + 2 * {terms} as decimal(20))")


def distance(p: Column | np.ndarray, q: Column | np.ndarray) -> Column | np.ndarray:
    """What a term with shares ``p`` and ``q`` adds to the divergence, in whole billionths."""
    if isinstance(p, np.ndarray):
        return (p - q) * (p - q) // (p + q)
    return F.call_function("div", (p - q) * (p - q), p + q)


def shared_term_corrections(rows: DataFrame) -> DataFrame:
    """Per pair of groups (low, high) what the terms of both add to the sum of their separate corrections.

    ``rows`` has ``path``, an array of (group, p, absent) in group order, and
    ``terms``, how many terms have that path.  Sorted rows are the tree read
    depth first: a row starts new nodes where it leaves the row before.  A
    range of rows is a part of the tree, so tasks need not meet.
    """

    def corrections(path: pa.ListArray, terms: np.ndarray) -> Iterator[pa.RecordBatch]:
        start, length = path.offsets.to_numpy()[:-1], np.diff(path.offsets.to_numpy())
        group, p, absent = (path.values.field(x).to_numpy() for x in ("group", "p", "absent"))
        follows = np.arange(len(terms)) > 0
        for depth in range(length.max(initial=0)):
            deep = length > depth
            at = np.where(deep, start + depth, 0)
            follows[1:] &= deep[1:] & deep[:-1] & (group[at[1:]] == group[at[:-1]]) & (p[at[1:]] == p[at[:-1]])
            if not depth:
                continue
            new = np.flatnonzero(deep & ~follows)
            passing = np.add.reduceat(np.where(deep, terms, 0), new)
            node, above = at[new][:, None], start[new][:, None] + np.arange(depth)
            value = distance(p[node], p[above]) - distance(p[node], absent[above]) - distance(absent[node], p[above]) + distance(absent[node], absent[above])
            pairs, of = np.unique(group[above].astype(np.int64) << 32 | group[node], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, of.ravel(), (value * passing[:, None]).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(total)], names=["low", "high", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = max(1, np.diff(batch.column("path").offsets.to_numpy()).max(initial=0))
            step = max(1, COMPARED // int(longest))
            for row in range(0, batch.num_rows, step):
                part = batch.slice(row, step)
                yield from corrections(part.column("path"), part.column("terms").to_numpy())

    rows = checkpointed(rows)
    return rows.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(run, "low long, high long, value long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source of ``docs`` (lang, source, text) is from the others of its language, and by which terms.

    Returns lang, source, part, item, value, rank.  Rows of part ``pair`` rank
    all other sources of the language by their divergence; rows of part
    ``term`` rank the ``top`` terms that the source uses more than its whole
    language does.  Terms count if ``least_docs`` documents of the language
    hold them.  Null languages, sources and texts are empty; repeated rows are
    documents of their own; ties rank by item.  A source without a frequent
    term, or a language with none, still has its pairs.
    """
    of_term = Window.partitionBy("lang", "term")
    found = checkpointed(term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    held = found.where("term != ''").withColumns({"docs": F.sum("docs").over(of_term), "all_n": F.sum("n").over(of_term)})
    kept = checkpointed(held.where(F.col("docs") >= least_docs))

    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    terms = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("all_words"))
    sources = found.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    # One row per source of a language: the window numbers no more than those.
    groups = sources.withColumn("group", F.row_number().over(Window.orderBy("lang", "source")))
    groups = checkpointed(groups.withColumn("absent", F.when(F.col("terms") > 0, share("0", "words", "terms"))))

    items = kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumns({"p": share("n", "words", "terms"), "q": share("all_n", "all_words", "terms")})
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = items.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    more = more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    paths = items.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("group", "p", "absent"))).alias("path")).groupBy("path").agg(F.count("*").alias("terms"))
    other = groups.select("lang", F.col("group").alias("other"), F.col("absent").alias("other_absent"))
    lacking = distance(F.col("absent"), F.col("other_absent"))
    neither = groups.join(other, "lang").where("group < other").select(F.col("group").alias("low"), F.col("other").alias("high"), F.coalesce(F.col("terms") * lacking, F.lit(0)).alias("value"))
    alone = items.groupBy("lang", "group", "p", "absent").agg(F.count("*").alias("n")).join(broadcast_if_small(checkpointed(other)), "lang").where("group != other")
    alone = alone.select(F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), (F.col("n") * (distance(F.col("p"), F.col("other_absent")) - lacking)).alias("value"))
    sums = neither.unionByName(alone).unionByName(shared_term_corrections(paths)).groupBy("low", "high").agg(F.sum("value").alias("value"))

    both = sums.select("value", F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")), F.struct(F.col("high").alias("a"), F.col("low").alias("b")))).alias("pair"))
    names, others = groups.select("lang", "source", F.col("group").alias("a")), groups.select(F.col("source").alias("item"), F.col("group").alias("b"))
    pairs = both.select("pair.*", "value").join(broadcast_if_small(checkpointed(names)), "a").join(broadcast_if_small(checkpointed(others)), "b")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(more)
