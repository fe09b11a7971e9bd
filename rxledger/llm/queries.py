"""The corpus operators applied to whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm.archives import archive_round_trip
from rxledger.llm.bpe import encode_and_decode
from rxledger.llm.contamination import benchmark_leaks
from rxledger.llm.curriculum import curriculum
from rxledger.llm.near_duplicates import near_duplicates
from rxledger.llm.outliers import judge_documents
from rxledger.llm.passage_quality import quality_scores
from rxledger.llm.repeated_passages import remove_repeated_passages
from rxledger.llm.text import held_out
from rxledger.llm.token_counts import token_counts
from rxledger.llm.toxicity import toxicity_scores
from rxledger.plans.inputs import table
from rxledger.sources.folders import fresh_dir


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stays."""
    return near_duplicates(table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as found in web archives written from the whole table.

    The table holds no capture times, so each page counts as captured page_id
    seconds after the epoch.
    """
    pages = table(spark, base_dir, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    index = archive_round_trip(pages, fresh_dir(spark, "archives"))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "key_range", "place"
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of 50,257 tokens."""
    return token_counts(table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded with the word-based vocabulary of 49,408 tokens."""
    return encode_and_decode(table(spark, base_dir, "documents"))


def quality_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether its source's robust spread holds it."""
    return judge_documents(table(spark, base_dir, "documents"))


def passage_free_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 20-word passages that also occur earlier in the corpus."""
    return remove_repeated_passages(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels outside the held-out fifth."""
    docs = table(spark, base_dir, "documents")
    scored = toxicity_scores(docs, table(spark, base_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fifth."""
    docs = table(spark, base_dir, "documents")
    scored = quality_scores(docs, table(spark, base_dir, "labels"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_passages", "top_passage",
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark items that it repeats."""
    return benchmark_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its place in a training mix of as many words as the corpus holds.

    Sources in alphabetical order weigh 5, 2 and 1 in turn: the first fade from
    6 to 4, the second grow from 1 to 3 and the third stay.
    """
    docs = table(spark, base_dir, "documents")
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3
    line = lambda first, last: F.array(*[
        F.struct(F.lit(at).alias("at"), F.lit(weight).alias("weight")) for at, weight in ((0.0, first), (1.0, last))])
    schedules = docs.select("source").distinct().select(
        "source", F.when(turn == 0, line(6.0, 4.0)).when(turn == 1, line(1.0, 3.0)).otherwise(line(1.0, 1.0)).alias("schedule"))
    return curriculum(docs, schedules).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position", "takes")
