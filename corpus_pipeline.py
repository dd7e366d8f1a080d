"""Turns raw documents into training shards: each stage works on what the one before kept.

``run(spark, tables_dir)`` applies the stages to the documents table and
returns the sharded corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.decontamination import without_benchmark
from trendlake.llm.mixing import mixed_to_targets
from trendlake.llm.near_duplicates import one_of_each_class
from trendlake.llm.quality import quality_verdicts
from trendlake.llm.sharding import balanced_shards
from trendlake.session import shared_root


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules; null and empty texts fail, repeated rows share their fate."""
    return quality_verdicts(docs.select("text", "lang", F.struct("*").alias("row"))).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the smallest doc_id, null last, of every group of near duplicates, and one of repeated rows."""
    return one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark; null and empty texts hold none."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until every source has its target share of words; null is a source, a null text has no words."""
    mixed = mixed_to_targets(docs.select("doc_id", "source", "text", F.struct("*").alias("row"))).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds a shard and a slot in it to every document, in place of columns so named; copies of a text, null ones too, share a shard."""
    return balanced_shards(docs, F.xxhash64("text"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents after all stages; each stage's rows are stored in the shared folder and read by the next."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
