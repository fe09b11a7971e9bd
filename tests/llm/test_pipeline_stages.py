"""Every stage of the corpus pipeline on documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected_id string"


@pytest.fixture(scope="module")
def texts():
    make = random.Random(12)
    word = lambda: "".join(make.choice("abcdefghij") for _ in range(make.randint(2, 8)))
    return [" ".join(word() for _ in range(60)) for _ in range(40)]


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "clash") for i, text in enumerate(texts)], SCHEMA)


def ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_quality_rules(spark, texts):
    docs = documents(spark, [*texts, "too short", None, "again and again " * 30])
    kept = stages.keep_sound(spark, docs, "")
    assert ids(kept) == list(range(40)) and kept.columns == docs.columns


def test_near_duplicates(spark, texts):
    docs = documents(spark, [*texts, texts[3], texts[5] + " end", None])
    kept = stages.drop_near_duplicates(spark, docs, "")
    assert ids(kept) == [*range(40), 42] and kept.columns == docs.columns


def test_benchmark_leaks(spark, texts, scratch):
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [*texts, f"{texts[8]} {texts[7]} {texts[9]}"])
    kept = stages.drop_benchmark_leaks(spark, docs, scratch)
    assert ids(kept) == [i for i in range(40) if i != 7] and kept.columns == docs.columns


def test_personal_data(spark, texts):
    docs = documents(spark, [*texts, f"{texts[0]} a.b@c.example"])
    found = {row.doc_id: row for row in stages.remove_personal_data(spark, docs, "").collect()}
    assert found[40].text.endswith(" [email]") and found[40].n_chars == len(found[40].text)
    # Text 0 stands beside the address, so its words of three letters or more give it away if fewer than four texts hold them.
    holders = lambda word: sum(word in text.split() for text in [*texts, texts[0]])
    telling = {word for word in texts[0].split() if len(word) > 2 and holders(word) < 4}
    expected = [" ".join("[word]" if word in telling else word for word in text.split()) for text in texts]
    assert expected[1:] != texts[1:]
    assert [found[i].text for i in range(40)] == expected and found[1].rejected_id == "clash"


def test_token_ids(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    found = stages.encode_tokens(spark, documents(spark, [*texts[:5], None]), "").collect()
    assert {row.doc_id: row.ids for row in found} == {
        i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate([*texts[:5], None])}
