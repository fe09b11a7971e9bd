"""Held-out accuracy of the text classifiers on documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from rxledger.llm import toxicity
from rxledger.llm.labels import _with_any_id, labelled_parts, labelled_sample
from rxledger.llm.passage_quality import quality_scores
from rxledger.llm.text import held_out
from rxledger.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def corpus(spark):
    make = random.Random(9)
    word = lambda: "".join(make.choice("abcdefghij") for _ in range(make.randint(2, 7)))
    docs, labels = [(-1, None, None), (-2, "", "en")], []
    for i in range(700):
        toxic, quality = int(i % 4 == 0), int(i % 3 > 0)
        words = [word() for _ in range(make.randint(30, 200))]
        if toxic:  # an invented insult with changing endings
            for _ in range(3):
                words[make.randrange(len(words))] = "zumpo" + word()
        if not quality:
            at = make.randrange(len(words))
            words[at : at + 20] = [w.upper() + "!!" for w in words[at : at + 20]]
        docs.append((i, " ".join(words), "en"))
        labels.append((i, quality, toxic))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("label, score", [("toxic", toxicity_scores), ("quality", quality_scores)])
def test_held_out_accuracy(corpus, label, score):
    docs, labels = corpus
    scored = score(docs, labels)
    assert scored.where("score between 0 and 1").count() == docs.count()
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert sum((row.score >= 0.5) == (row[label] == 1) for row in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize("score", [toxicity_scores, quality_scores])
def test_without_labels_every_score_is_next_to_zero(corpus, score):
    docs, labels = corpus
    assert score(docs, labels.limit(0)).where("score < 1e-12").count() == docs.count()


def test_sample_ignores_columns_of_other_meaning(corpus):
    docs, labels = corpus
    clashing = docs.withColumn("label", F.lit("x")).withColumn("label_id", F.lit("y"))
    found, expected = (labelled_sample(rows, labels, "toxic", 50) for rows in (clashing, docs))
    assert found.columns == ["doc_id", "text", "lang", "label"]
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 100


def test_toxicity_is_learned_from_all_parts_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_TEXTS", 80)
    make = random.Random(4)
    known = ["".join(make.choice("abcdefghij") for _ in range(60)) for _ in range(50)]
    docs, labels = [], []
    for i in range(300):  # only texts of more than 64 KB hold the invented insult
        toxic = int(i % 6 == 0)
        words = [make.choice(known) for _ in range(1200 if toxic else 60)]
        if toxic:
            words[make.randrange(len(words))] = "zumpo"
        docs.append((i, " ".join(words), "en"))
        labels.append((i, toxic))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    scored = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    right = scored.where((F.col("score") >= 0.5) == (F.col("doc_id") % 6 == 0)).count()
    assert right >= 285


def test_only_labelled_texts_are_dealt(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.concat(F.lit("text "), "id").alias("text"))
    labels = docs.where("doc_id % 10 = 3").select("doc_id", (F.col("doc_id") % 20 == 3).cast("int").alias("toxic"))
    known = labels.where(~held_out(F.col("doc_id")))
    dealt = labelled_parts(docs, labels, "toxic", 50, 1 << 20).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.doc_id, row.text, row.label) for row in dealt) == sorted(
        (row.doc_id, f"text {row.doc_id}", row.toxic) for row in known.collect())
    assert len({row.part for row in dealt}) >= 6 and all(row.part == row.task for row in dealt)
    # Few of the other 3,600 texts take part in the shuffle.
    assert _with_any_id(docs, known.withColumnRenamed("doc_id", "label_id")).count() < known.count() + 400
