"""Scores texts with bit predictors over byte contexts, mixed in the logistic domain.

A text is a series of binary decisions: a prefix code fitted to the corpus
spells each byte.  For every decision, each context (the last two, four or
six bytes) looks up how often either bit followed it in the training texts.
The predictions are combined by weights gated by whether the longest context
is known.  Every text starts from the same weights and learns its own: after
each stretch, of a few bytes at first, they move against the errors that the
mix made in it.  The score is the log10 probability of the whole text and its
end.

Every context keeps counts of its own, so the model grows with the corpus.
Two-byte contexts fit a table of 2^24 cells whatever the corpus.  The longer
ones are dealt over hash bins, as many as the training texts ask for; blocks
of text send the distinct byte strings they hold there and get the odds back.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.anchors import span_hashes, word_units
from trendlake.llm.arrow_tasks import checkpointed, checkpointed_alone, in_whole_groups, text_blocks

#: Bytes in the longest context.  A gram is a byte and those before it, the nearest in the highest place.
GAP = 6
#: How far to shift a gram for its context of two, four and six bytes.
CONTEXTS = (40, 24, 8)
PIECES = 16
PRIOR = 0.3
#: Log odds are kept in tenths; the lowest value stands for a context never seen.
NEW = -128
#: Weights of the contexts at the start of a text: where the longest one is new, and where it is known.
WEIGHTS = np.array([[0.39, 0.6, 0.0], [0.2, 0.59, 0.42]], np.float32)
#: How far the errors of a stretch move the weights.
LEARNING = 0.1
#: Weights hold for this many bytes at first, later for this share of the text so far, up to a limit.
STRETCH, STRETCH_SHARE, LONGEST_STRETCH = 8, 8, 2048
#: Texts whose weights are learned side by side.
SIDE_BY_SIDE = 512
#: Bins of word counts: this many at least, and one for so many bytes of text.
LEAST_BINS, BIN_BYTES = 32, 64 << 20
#: Training bytes for each bin of contexts, bytes of text that look their contexts up together, and grams counted at once.
CONTEXT_BIN_BYTES, LOOKED_UP_BYTES, COUNTED_GRAMS = 16 << 20, 6 << 20, 1 << 18
#: How hard to compress what blocks and bins send each other; level 1 takes a tenth more disk.
LEVEL = 3
END = 0


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A Huffman code for bytes: start and length of each byte's code, and per code bit its tree node (from 0) and value."""
    heap = [(int(n) + 1, symbol, None) for symbol, n in enumerate(counts)]
    heapq.heapify(heap)
    for node in range(256, 511):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, (low[0] + high[0], node, (low, high)))
    paths: dict[int, list[tuple[int, int]]] = {}
    todo = [(heap[0], [])]
    while todo:
        (_, name, branches), path = todo.pop()
        if branches is None:
            paths[name] = path
        else:
            todo += [(branch, [*path, (name, bit)]) for bit, branch in enumerate(branches)]
    lengths = np.array([len(paths[s]) for s in range(256)])
    steps = np.array([step for s in range(256) for step in paths[s]], np.uint32)
    return np.cumsum(lengths) - lengths, lengths, (steps[:, 0] - 256).astype(np.uint8), steps[:, 1].astype(np.uint8)


def lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def grams_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The gram of every byte of the texts and of the end of each."""
    size = np.diff(offsets) + 1 + GAP  # before each text zeros, after it its end
    at = np.cumsum(size) - size
    padded = np.zeros(size.sum() + 1, np.uint8)  # one more in front, so that eight bytes end at every place
    inside = np.ones(len(padded) - 1, bool)
    inside[(at[:, None] + np.arange(GAP)).ravel()] = False
    texts = inside.copy()
    texts[at + size - 1] = False
    padded[1:][texts] = lower(data)
    eight = np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=(1,))[inside[GAP:]]
    own = eight >> np.uint64(56)
    eight &= np.uint64(0x00FFFFFFFFFFFF00)
    eight |= own
    return eight


def spelled(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its ``count``."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def tenths(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log odds of a set bit after so many clear and set ones."""
    odds = np.clip(np.rint(10 * np.log((ones + PRIOR) / (zeros + PRIOR))), -127, 127)
    return np.where(zeros + ones > 0, odds, NEW).astype(np.int8)


def pair_counts(rows: DataFrame) -> np.ndarray:
    """How often each byte followed each two bytes in the training texts, 65,536 by 256."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 24, np.int32)
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                grams = grams_of(data, offsets)
                np.add.at(seen, (grams >> np.uint64(40) << np.uint64(8) | grams & np.uint64(255)).astype(np.int64), np.int32(1))
        packed = [zlib.compress(piece.tobytes(), 1) for piece in seen.reshape(PIECES, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int64()), pa.array(packed, pa.binary())], names=["piece", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts"), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int32).astype(np.int64)
        packed = [zlib.compress(n.tobytes(), 1) for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(packed, pa.binary())], names=["piece", "counts"])

    counted = rows.where("not held_out").select("text").mapInArrow(count, "piece long, counts binary")
    out = np.zeros((PIECES, (1 << 24) // PIECES), np.int64)
    for piece, counts in counted.repartition("piece").mapInArrow(total, "piece long, counts binary").collect():  # a table of fixed size
        out[piece] = np.frombuffer(zlib.decompress(counts), np.int64)
    return out.reshape(1 << 16, 256)


def pair_odds(counts: np.ndarray, code: tuple[np.ndarray, ...]) -> np.ndarray:
    """For every two bytes and tree node the log odds of a set bit."""
    _, lengths, nodes, bits = code
    below = np.zeros((2, 256, 256))  # by bit: the bytes on that side of each node
    below[bits, np.repeat(np.arange(256), lengths), nodes] = 1
    return np.concatenate([tenths(part @ below[0], part @ below[1]) for part in np.split(counts.astype(np.float64), PIECES)])


def gram_odds(grams: np.ndarray, counts: np.ndarray, code: tuple[np.ndarray, ...]) -> np.ndarray:
    """Log odds of a set bit at each code bit of each gram's byte, after its four and its six bytes.

    ``grams`` are distinct and sorted, with all that share four bytes.
    """
    starts, lengths, nodes, bits = code
    heads = np.flatnonzero(np.append(True, grams[1:] >> np.uint64(24) != grams[:-1] >> np.uint64(24)))
    cuts = np.unique(heads[np.searchsorted(heads, np.arange(0, len(grams), COUNTED_GRAMS), "right") - 1])
    out = []
    for a, b in zip(cuts, np.append(cuts[1:], len(grams)), strict=True):
        byte = (grams[a:b] & np.uint64(255)).astype(np.int64)
        step, n = spelled(starts[byte], lengths[byte]), np.repeat(counts[a:b], lengths[byte])
        odds = []
        for shift in CONTEXTS[1:]:
            context = grams[a:b] >> np.uint64(shift)
            context = np.cumsum(np.append(False, context[1:] != context[:-1]))
            _, cell = np.unique(np.repeat(context, lengths[byte]) * 256 + nodes[step], return_inverse=True)
            ones = np.bincount(cell, weights=n * bits[step])
            odds.append(tenths(np.bincount(cell, weights=n) - ones, ones)[cell])
        out.append(odds)
    return np.concatenate(out, axis=1)


def binned(grams: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct grams by bin, and where each bin begins and ends in it; four equal bytes share a bin."""
    name = ((grams >> np.uint64(24)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(bins)
    order = np.argsort(name.astype(np.uint16) if bins <= 1 << 16 else name, kind="stable")  # small numbers sort faster
    return order, np.searchsorted(name[order], np.arange(bins + 1).astype(np.uint64))


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, first the first byte of each, then the second and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return pa.Codec("zstd", compression_level=LEVEL).compress(planes, asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).ravel()


def text_scores(data: np.ndarray, offsets: np.ndarray, code: tuple[np.ndarray, ...], odds_of) -> np.ndarray:
    """log10 probability of each text.

    ``odds_of`` takes distinct sorted grams and returns, by context, the log
    odds at each code bit of their bytes, and where those of each gram begin.
    """
    place, distinct = pd.factorize(grams_of(data, offsets))
    order = np.argsort(distinct)
    odds, begin = odds_of(distinct[order])
    steps = code[1][(distinct & np.uint64(255)).astype(np.int64)]  # by gram how many code bits there are, and above nine bits where they begin
    steps[order] |= begin << 9
    cells = signed_odds(odds, begin, distinct[order], code)
    size = np.diff(offsets) + 1
    first = offsets[:-1] + np.arange(len(size))
    by_size = np.argsort(-size, kind="stable")
    spent = np.empty(len(size))
    for some in np.split(by_size, range(SIDE_BY_SIDE, len(size), SIDE_BY_SIDE)):
        spent[some] = learned_costs(first[some], size[some], place, steps, cells)
    return -spent / np.log(10)


def signed_odds(odds: list[np.ndarray], begin: np.ndarray, grams: np.ndarray, code: tuple[np.ndarray, ...]) -> np.ndarray:
    """Per code bit four small numbers in one: the log odds of its true value by context, and whether the longest is known."""
    byte = (grams[np.argsort(begin)] & np.uint64(255)).astype(np.int64)  # code bits lie by bin
    sign = (code[3].astype(np.int8) * 2 - 1)[spelled(code[0][byte], code[1][byte])]
    cells = (odds[-1] != NEW).astype(np.uint32)
    for x in odds:
        cells <<= 8
        cells |= (x * sign * (x != NEW)).view(np.uint8)
    return cells


def learned_costs(first: np.ndarray, size: np.ndarray, place: np.ndarray, steps: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Minus the log probability of each text, given longest first, under weights learned along it.

    The weights of a stretch depend on the bytes before it alone, so the
    probabilities of all texts still add up to one.
    """
    weights = np.repeat(WEIGHTS.T[:, :, None] / 10, len(size), axis=2)  # by context, whether the longest is known, and text
    slopes = np.ones_like(weights)  # squared errors so far: weights that have moved much move less
    spent = np.zeros(len(size))
    start = 0
    while start < size[0]:
        end = start + min(max(STRETCH, start // STRETCH_SHARE), LONGEST_STRETCH)
        n = int(np.searchsorted(-size, -start))  # texts that reach this far
        here = np.minimum(size[:n], end) - start
        step = steps[place[spelled(first[:n] + start, here)]]
        count = step & 511
        ends = np.cumsum(count)
        bits = np.diff(ends[np.cumsum(here) - 1], prepend=0)
        edges = np.cumsum(bits) - bits
        found = cells[np.arange(ends[-1]) + np.repeat((step >> 9) - (ends - count), count)]
        known = (found >> 24).astype(np.float32)
        odds = [(found >> shift).astype(np.int8).astype(np.float32) for shift in (16, 8, 0)]
        surprise = np.zeros(len(known), np.float32)
        for x, (new, old) in zip(odds, weights[:, :, :n], strict=True):
            surprise -= x * (np.repeat(new, bits) + known * np.repeat(old - new, bits))
        surprise = np.exp(np.clip(surprise, -12, 12, out=surprise))
        whole = surprise + 1
        spent[:n] += np.add.reduceat(np.log(whole), edges)
        error = surprise / whole
        of_known = error * known
        for x, weight, slope in zip(odds, weights[:, :, :n], slopes[:, :, :n], strict=True):
            old = np.add.reduceat(x * of_known, edges)
            moved = np.stack([np.add.reduceat(x * error, edges) - old, old]) / 10
            slope += moved * moved
            weight += LEARNING / 10 * moved / np.sqrt(slope)
        start = end
    return spent


def context_scores(rows: DataFrame) -> DataFrame:
    """Each row's doc_id, row, held_out, n_tokens and score."""
    counts = pair_counts(rows)
    by_byte = counts.sum(axis=0)
    code = prefix_code(by_byte)
    bins = max(LEAST_BINS, int(by_byte.sum()) // CONTEXT_BIN_BYTES)
    pairs = rows.sparkSession.sparkContext.broadcast(pair_odds(counts, code))

    def block_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_blocks(batch, most=LOOKED_UP_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(part.start, part.stop - part.start))
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["data"])

    def texts_of(data: bytes) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        batch = pa.ipc.open_stream(data).read_next_batch()
        ((_, text, offsets),) = text_blocks(batch, most=1 << 62)
        return batch, text, offsets

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, stored in zip(batch.column("block").to_pylist(), batch.column("data"), strict=True):
                texts, data, offsets = texts_of(stored.as_py())
                held_out = np.repeat(texts.column("held_out").to_numpy(zero_copy_only=False), np.diff(offsets) + 1)
                every = grams_of(data, offsets) << np.uint64(1) | held_out
                every.sort()
                grams = every >> np.uint64(1)
                head = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                grams, times = grams[head], np.add.reduceat(~every & np.uint64(1), head).astype(np.int32)
                order, edges = binned(grams, bins)
                out = [(name, block, int(b - a), packed(grams[order[a:b]]), packed(times[order[a:b]])) for name, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names=["bin", "block", "n", "grams", "times"])

    def answer(table: pa.Table) -> Iterator[pa.RecordBatch]:
        every = table.column("bin").to_numpy()
        for name in np.unique(every):
            own = table.filter(pa.array(every == name))
            n = own.column("n").to_pylist()
            grams, times = (np.concatenate([unpacked(x.as_py(), size, kind) for x, size in zip(own.column(c), n, strict=True)]) for c, kind in (("grams", np.uint64), ("times", np.int32)))
            distinct, at = np.unique(grams, return_inverse=True)
            odds = gram_odds(distinct, np.bincount(at, weights=times), code)
            count = code[1][(distinct & np.uint64(255)).astype(np.int64)]
            first, end = np.cumsum(count) - count, 0
            for block, size in zip(own.column("block").to_pylist(), n, strict=True):
                asked = at[end : end + size]
                end += size
                found = odds[:, spelled(first[asked], count[asked])]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([int(name)]), pa.array([found.shape[1]]), pa.array([packed(found.T.copy())], pa.binary())], names=["block", "bin", "n", "data"])

    def score(table: pa.Table) -> Iterator[pa.RecordBatch]:
        every = table.column("block").to_numpy()
        for block in np.unique(every):
            stored, *answers = table.filter(pa.array(every == block)).sort_by("bin").to_pylist()
            texts, data, offsets = texts_of(stored["data"])

            def odds_of(grams: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
                order, _ = binned(grams, bins)
                byte = (grams[order] & np.uint64(255)).astype(np.int64)
                count = code[1][byte]
                first = np.empty(len(grams), np.int64)
                first[order] = np.cumsum(count) - count
                short = pairs.value[np.repeat((grams[order] >> np.uint64(40)).astype(np.int64), count), code[2][spelled(code[0][byte], count)]]
                longer = np.concatenate([unpacked(x["data"], x["n"], np.int16) for x in answers]).view(np.int8).reshape(-1, 2)
                return [short, longer[:, 0], longer[:, 1]], first

            words = np.diff(word_units(data, offsets)[2])
            columns = [*texts.select(["doc_id", "row", "held_out"]).columns, pa.array(words + 1), pa.array(text_scores(data, offsets, code, odds_of))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "held_out", "n_tokens", "score"])

    blocks = checkpointed(rows.mapInArrow(block_up, "data binary").select(F.monotonically_increasing_id().alias("block"), "data"))
    asked = blocks.mapInArrow(ask, "bin long, block long, n long, grams binary, times binary")
    answers = in_whole_groups(asked, "bin", answer, "block long, bin long, n long, data binary")
    met = answers.unionByName(blocks.selectExpr("block", "-1L bin", "0L n", "data"))
    return in_whole_groups(met, "block", score, "doc_id long, row long, held_out boolean, n_tokens long, score double")


def word_scores(rows: DataFrame) -> DataFrame:
    """Per row key: copies, n_known and log_sum over its words; totals of training words stand at a null key.

    Each text's distinct words travel packed, by hash bin, to where their training counts are summed.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bins = max(LEAST_BINS, size // BIN_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held_out = batch.column("row").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
            for part, data, offsets in text_blocks(batch, most=8 << 20):
                starts, ends, at = word_units(data, offsets)
                words = span_hashes(lower(data), starts, ends)
                row = np.repeat(np.arange(len(at) - 1), np.diff(at))
                order = np.lexsort((words, row, words % np.uint64(bins)))
                words, row = words[order], row[order]
                new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))) if len(words) else order
                times = np.diff(np.append(new, len(words))).astype(np.int32)
                words, row = words[new], row[new]
                edges = np.searchsorted(words % np.uint64(bins), np.arange(bins + 1).astype(np.uint64))
                out = []
                for name, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    if b > a:
                        head = np.flatnonzero(np.append(True, row[a + 1 : b] != row[a : b - 1]))
                        texts = part.start + row[a:b][head]
                        code, distinct = pd.factorize(words[a:b])  # most words are in many texts
                        use = np.stack([code, times[a:b]]).astype(np.int32).ravel()
                        out.append((name, distinct.tobytes(), packed(use), keys[texts].tobytes(), held_out[texts].tobytes(), np.diff(np.append(head, b - a)).astype(np.int32).tobytes()))
                kinds = [pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names=["bin", "words", "use", "keys", "held_out", "n"])

    def score(table: pa.Table) -> Iterator[pa.RecordBatch]:
        every = table.column("bin").to_numpy()
        for name in np.unique(every):
            own = table.filter(pa.array(every == name))
            words, keys, held_out, n = (np.frombuffer(b"".join(own.column(c).to_pylist()), kind) for c, kind in (("words", np.uint64), ("keys", np.int64), ("held_out", bool), ("n", np.int32)))
            distinct, at = np.unique(words, return_inverse=True)
            code, times, first = [], [], 0
            for block in own.select(["words", "use", "n"]).to_pylist():
                use = unpacked(block["use"], 2 * int(np.frombuffer(block["n"], np.int32).sum()), np.int32).reshape(2, -1)
                code.append(at[first + use[0]])
                times.append(use[1])
                first += len(block["words"]) // 8
            code, times = np.concatenate(code), np.concatenate(times)
            counts = np.bincount(code, weights=times * ~np.repeat(held_out, n), minlength=len(distinct))
            head = np.cumsum(n) - n
            known = np.add.reduceat(times * (counts[code] > 0), head)
            logs = np.add.reduceat(times * np.log10(counts[code] + 0.5), head)
            columns = [pa.array(np.append(keys, 0), mask=np.append(np.zeros(len(keys), bool), True)), pa.array(np.append(known, (counts > 0).sum())), pa.array(np.append(logs, counts.sum()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_known", "log_sum"])

    dealt = rows.select("row", "held_out", "text").mapInArrow(pack, "bin long, words binary, use binary, keys binary, held_out binary, n binary")
    scored = in_whole_groups(dealt, "bin", score, "row long, n_known long, log_sum double")
    return checkpointed_alone(scored.groupBy("row").agg(F.sum("n_known").alias("n_known"), F.sum("log_sum").alias("log_sum")))


def language_scores(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Every fifth document by hash of its id is held out; the others train.
    Texts count in lower case (A-Z), null as empty.  ``base_score`` is the
    log10 probability of the words and the end under smoothed training
    frequencies, ``score`` that of the text under the mixed contexts.  A null
    doc_id trains; repeated rows get equal scores.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), held_out.alias("held_out"), text.alias("text"))

    scores = context_scores(rows.withColumn("doc_id", F.col("doc_id").cast("long")))
    words = word_scores(rows)
    distinct, total = words.where("row is null").select("n_known", "log_sum").first() or (0, 0)
    copies = rows.select("row").groupBy("row").count().where("count > 1").withColumnRenamed("row", "of")
    texts = rows.where("not held_out").count()
    total, distinct = int(total) + texts, distinct + (texts > 0)
    known = words.join(F.broadcast(copies) if copies.limit(100_001).count() <= 100_000 else copies, words["row"] == copies["of"], "left")
    once = F.coalesce(F.col("count"), F.lit(1))
    known = known.where("row is not null").select("row", (F.col("n_known") / once).cast("long").alias("n_known"), (F.col("log_sum") / once).alias("log_sum"))
    base = F.coalesce("log_sum", F.lit(0.0)) + F.lit(float(np.log10(texts + 0.5))) - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (distinct + 1))))
    n_known = F.coalesce("n_known", F.lit(0)) + F.lit(int(texts > 0))
    return scores.join(known, "row", "left").select("doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
