"""Labelled documents for fitting classifiers, all of them or a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import held_out

MAX_TEXT_BYTES = 1 << 16
# Places in the filter of labelled ids: so many per id, and 128 MB of bits at most.
PLACES_PER_ID = 16
MOST_PLACES = 1 << 30


def _known(labels: DataFrame, label: str) -> DataFrame:
    """The labels outside the held-out fifth: label_id and label."""
    return labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("label_id"), F.col(label).cast("int").alias("label")
    ).distinct()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("lang", F.lit("")).alias("lang"))


def _with_any_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose doc_id is not among ``ids`` (label_id).

    Every id sets one bit of a filter that all tasks get, so no text moves for it.
    """
    places = min(max(ids.count() * PLACES_PER_ID, 1), MOST_PLACES)
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(places))
    bits = ids.groupBy(F.bitmap_bucket_number(place("label_id")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("label_id"))).alias("_bits"))
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bits), F.bitmap_bucket_number(place("doc_id")) == F.col("_bucket")).where(
        F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits")


def labelled_parts(docs: DataFrame, labels: DataFrame, label: str, most_texts: int, most_bytes: int) -> DataFrame:
    """Every document with a text and a ``label``: part, doc_id, text, lang and label. Held-out documents never enter.

    The ids deal the documents into parts of about ``most_texts`` texts and ``most_bytes``
    at most. A part is one partition, and one shuffle both deals the texts and finds their labels.
    """
    known = _known(labels, label)
    texts = _with_any_id(_texts(docs.where(F.col("text").isNotNull())), known)
    size = texts.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(-(-size.texts // most_texts), -(-size.bytes // most_bytes), 1)
    return texts.repartition(parts, "doc_id").join(
        known.repartition(parts, "label_id"), F.col("doc_id") == F.col("label_id")
    ).select(F.spark_partition_id().alias("part"), "doc_id", "text", "lang", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of each class of ``label``: doc_id, text, lang and label.

    Held-out documents never enter. The ids with the smallest hashes are taken,
    so the same tables give the same sample. Only texts of up to 64 KB are
    used, whole; rows without a label or text are left out.
    """
    known = _known(labels, label)
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("label_id"), "label_id").limit(per_class)
        for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = _texts(docs.where(F.octet_length("text") <= MAX_TEXT_BYTES))
    return texts.join(ids, F.col("doc_id") == F.col("label_id")).drop("label_id")


def class_odds(labels: DataFrame, label: str) -> float:
    """How many documents of class 1 there are for each of class 0, held-out ones left out."""
    counts = dict(labels.where(~held_out(F.col("doc_id"))).groupBy(label).count().collect())
    return (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
