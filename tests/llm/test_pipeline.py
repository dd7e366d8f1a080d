"""The stages one after another on the small documents table, and each of them on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ODD_COLUMNS = ["size", "n_words", "_copy", "doc", "row", "kept", "copies", "text_hash", "class"]


def test_each_stage_keeps_the_document_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before, out = docs.count(), corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert 0 < out.count() <= 3 * before
    assert out.select("shard").distinct().count() == 40


@pytest.fixture(scope="module")
def odd_documents(spark, data_root):
    """Documents with repeated rows, null ids and texts, and columns named as the operators name their own."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    some = docs.where("doc_id < 20")
    odd = docs.unionByName(some).unionByName(some).unionByName(some.withColumn("doc_id", F.lit(None).cast("long")))
    for name in ("text", "lang", "source"):
        odd = odd.unionByName(docs.where("doc_id between 20 and 24").withColumn(name, F.lit(None).cast("string")))
    return odd.select("*", *(F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(name) for name in ODD_COLUMNS)).cache()


@pytest.mark.parametrize("number", range(5))
def test_stages_leave_rows_unchanged(spark, data_root, odd_documents, number):
    _, stage = corpus_pipeline.STAGES[number]
    out = stage(spark, odd_documents, f"{data_root}/sf0.001").select(*odd_documents.columns)
    assert out.count() > 50 and out.distinct().exceptAll(odd_documents.distinct()).count() == 0
    nothing = stage(spark, odd_documents.limit(0), f"{data_root}/sf0.001")
    assert nothing.count() == 0 and nothing.columns[: len(out.columns)] == out.columns


def test_one_row_of_each_repeated_text_stays(spark, data_root, odd_documents):
    _, stage = corpus_pipeline.STAGES[1]
    with_words = odd_documents.where("text rlike '[^\\\\s]'")
    out = stage(spark, with_words, f"{data_root}/sf0.001")
    assert out.select("text").distinct().count() == out.count()
    smallest = with_words.groupBy("text").agg(F.min("doc_id").alias("least"))
    assert out.join(smallest, "text").where("not doc_id <=> least").count() == 0
