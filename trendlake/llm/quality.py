"""Keeps documents whose characters and common words are distributed as their language's are.

Two histograms describe a text: its characters by class, and its words by the
commonest words of its language.  References are the same histograms summed
over all documents of that language.  A document is rejected if either
Jensen-Shannon divergence passes its limit; short texts get an allowance for
the noise of small counts, and very short or repetitive ones fail beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrow_tasks import checkpointed, evaluated_once

#: The commonest words of each language that has a reference.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on as with by be this are at from or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
#: Character classes; what none of them matches is the last class, mostly lower-case letters.
CHARACTER_CLASSES = (r"[\s]+", r"\p{Lu}+", r"\p{N}+", r"[.,;:!?'\"()-]+", r"[^\s\p{L}\p{M}\p{N}.,;:!?'\"()-]+")
SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Divergence limits in bits, and what a text of n words may add to them as noise: the second figure by n.
CHARACTER_LIMIT = (0.04, 1.5)
WORD_LIMIT = (0.045, 4.0)


def without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def with_words(docs: DataFrame) -> DataFrame:
    """The document as one struct, its whole text (null: empty) and its words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("doc"), F.col("lang").alias("lang"), text.alias("text")).withColumn("words", F.array_remove(F.split("text", SEPARATORS), ""))


def histograms() -> dict[str, Column]:
    """Counts per character class, and per common word of the language with all other words last."""
    length = F.char_length("text")
    classes = [length - without(F.col("text"), pattern) for pattern in CHARACTER_CLASSES]
    common = F.create_map(*(x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words.split())))))[F.col("lang")]
    every = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
    found = evaluated_once(F.filter("words", lambda word: word.isin(every)), lambda hits: F.transform(common, lambda word: F.size(F.filter(hits, lambda hit: hit == word))))
    return {"classes": F.array(*classes, length - sum(classes, F.lit(0))), "common": F.concat(found, F.array(F.size("words")))}


def shares(counts: Column, rest_is_total: bool) -> Column:
    """``counts`` as shares of their sum, or of their last entry, which then becomes what the others leave."""
    total = F.greatest(F.element_at(counts, -1) if rest_is_total else F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(1))
    if rest_is_total:
        named = F.slice(counts, 1, F.size(counts) - 1)
        counts = F.concat(named, F.array(total - F.aggregate(named, F.lit(0).cast("long"), lambda a, b: a + b)))
    return F.transform(counts, lambda n: n / total)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence in bits."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0) / 2

    return F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda total, x: total + x)


def language_references(docs: DataFrame) -> DataFrame:
    """Per language with a word list, the two histograms summed over all its documents, as shares."""
    counts = with_words(docs.where(F.col("lang").isin(*COMMON_WORDS)).select("lang", "text")).select("lang", *(x.alias(name) for name, x in histograms().items()))
    sizes = {"classes": len(CHARACTER_CLASSES) + 1, "common": 21}
    sums = [F.array(*(F.sum(F.col(name)[i].cast("long")) for i in range(n))).alias(name) for name, n in sizes.items()]
    summed = counts.groupBy("lang").agg(*sums)
    return summed.select("lang", shares(F.col("classes"), False).alias("usual_classes"), shares(F.col("common"), True).alias("usual_common"))


def repeated_words() -> Column:
    """Words in three-word windows that the text has twice or more: equal windows meet by sorting their hashes."""

    def windows(words: Column) -> Column:
        gram = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("gram"), i.alias("at"))
        return F.array_sort(F.transform(F.sequence(F.lit(0), F.size(words) - 3), gram))

    def covered(grams: Column) -> Column:
        twice = F.filter(grams, lambda x, i: x["gram"].eqNullSafe(F.get(grams, i - 1)["gram"]) | x["gram"].eqNullSafe(F.get(grams, i + 1)["gram"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    return F.when(F.size("words") < 4, 0).otherwise(evaluated_once(evaluated_once(F.col("words"), windows), covered))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang and others) with counts and verdicts, which replace columns so named.

    Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word, equal
    to an earlier line), n_repeat_words, base_failed (under 50 words, or over
    half of them in repeated windows), character_divergence and
    word_divergence in bits, and kept.  Null texts are empty and fail.  A
    language without a word list, null included, has no reference: its
    documents are kept unless base_failed.
    """
    references = F.broadcast(checkpointed(language_references(docs)))  # at most a row per word list
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = with_words(docs)
    counts = {
        "n_words": F.size("words").cast("long"),
        "word_chars": without(F.col("text"), SEPARATORS).cast("long"),
        "n_symbols": (F.char_length("text") - without(F.col("text"), SYMBOLS)).cast("long"),
        "n_dup_lines": evaluated_once(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": repeated_words().cast("long"),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = rows.select("doc", "lang", *(x.alias(name) for name, x in (counts | histograms()).items())).withColumn("base_failed", failed)
    judged = counted.join(references, "lang", "left").withColumns(
        {
            "character_divergence": divergence(shares(F.col("classes"), False), F.col("usual_classes")),
            "word_divergence": divergence(shares(F.col("common"), True), F.col("usual_common")),
        }
    )
    limits = {"character_divergence": CHARACTER_LIMIT, "word_divergence": WORD_LIMIT}
    within = [F.col(name) <= most + noise / F.greatest("n_words", F.lit(1)) for name, (most, noise) in limits.items()]
    added = [*counts, "base_failed", "character_divergence", "word_divergence"]
    kept = (~F.col("base_failed") & F.coalesce(within[0] & within[1], F.lit(True))).alias("kept")
    return judged.select(*(F.col("doc")[name].alias(name) for name in docs.columns if name not in (*added, "kept")), *added, kept)
