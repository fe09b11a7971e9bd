"""Turns a raw corpus into token ids for language-model training.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``;
``folder`` holds the tables beside the documents. ``run`` applies all of them
to the documents of a folder and writes every stage's result to the shared
folder, so that a lost executor never repeats an earlier stage. Rows without
doc_id can't be told apart, so no stage removes them. Further columns of the
documents pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.bpe import encode_and_decode
from rxledger.llm.contamination import benchmark_leaks
from rxledger.llm.disclosure import find_disclosures, sanitised
from rxledger.llm.near_duplicates import near_duplicates
from rxledger.llm.outliers import judge_documents
from rxledger.llm.tables import stored
from rxledger.plans.inputs import table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the documents whose doc_id is in ``rejected``."""
    ids = stored(rejected.select(F.col("doc_id").alias("rejected_id")), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def keep_sound(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that break the base rules or lie far outside their source's statistics."""
    return _without(docs, judge_documents(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the ``benchmark`` table."""
    return _without(docs, benchmark_leaks(docs, table(spark, base_dir, "benchmark")).where("contaminated"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in every text; n_chars follows."""
    found = find_disclosures(docs.withColumnRenamed("spans", "own_spans") if "spans" in docs.columns else docs)
    # The length is taken from the new text in a step of its own.
    found = found.withColumn("text", sanitised(F.col("text"), F.col("spans")))
    changed = {}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
    return found.select(*[
        changed.get(name, F.col("own_spans" if name == "spans" else name)).alias(name) for name in docs.columns
    ])


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text that is left, with digests of the ids and of the decoded text."""
    return encode_and_decode(docs, also=("ids",))


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
