"""The corpus operators over a folder of tables, each returning one digest row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.byte_pairs import decoded, token_ids
from trendlake.llm.context_mixing import language_scores
from trendlake.llm.decontamination import benchmark_overlaps
from trendlake.llm.fill_in_middle import fill_in_middle, restored
from trendlake.llm.mixing import mixed_to_targets
from trendlake.llm.near_duplicates import near_duplicate_classes
from trendlake.llm.quality import quality_verdicts
from trendlake.llm.sharding import balanced_shards
from trendlake.llm.source_divergence import source_divergence
from trendlake.llm.substring_dedup import without_repeated_passages
from trendlake.llm.suffix_dedup import without_repeated_strings


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in 50-word passages of earlier documents, and a digest of the others."""
    out = without_repeated_passages(table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 400-byte strings that occur elsewhere, and a digest of the others."""
    out = without_repeated_strings(table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def balanced_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 40 shards of equal row counts, copies of a text together where a shard can hold them.

    Longer texts that open alike, as revisions of one text do, are drawn to the same shard.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.lit("rows").alias("law"),
        F.when(F.length(text) > 200, F.xxhash64(F.substring(text, 1, 200))).alias("opening"),
    )
    out = balanced_shards(docs, F.struct("text_hash", "size", "text_crc32"), shards=40, also=(F.col("opening"),))
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weights 5, 2, 1 takes of each document."""
    mixed = mixed_to_targets(table(spark, tables_dir, "documents").select("doc_id", "source", "text"), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts behind its quality verdict, and whether it is kept."""
    out = quality_verdicts(table(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*counts, "character_divergence", "word_divergence")


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its class of near duplicates and how many documents it links to."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_copies", "n_links")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with each item they hold."""
    found = benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), "item_id", "position", "n_equal")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log10 probability under word frequencies and under mixed byte contexts."""
    return language_scores(table(spark, tables_dir, "documents"))


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how far every other source of its language is from it, and the terms that set it apart."""
    return source_divergence(table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where it was cut for fill-in-the-middle training, with digests of the output and of the text read back from it."""
    out = fill_in_middle(table(spark, tables_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def byte_pair_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, how many tokens it has, with digests of their ids and of the text decoded from them.

    ``vocabulary`` is a byte-level BPE file, by default the one of 50,000 merges in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = decoded(token_ids(table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
