"""Corpus operators against plain Python versions on small rows made up for the tests."""

import hashlib
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxledger.llm import archives, bpe, contamination, outliers, token_counts
from rxledger.llm.near_duplicates import near_duplicates
from rxledger.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, component string"
WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and null, empty, blank, short and long texts."""
    make = random.Random(4)
    word = lambda: "".join(make.choice("abcdeé") for _ in range(make.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n\t ", "one", "Two words", "two WORDS", "a b c d e", "lone\x1fchar\x85 end"]
    for _ in range(40):
        words = [word() for _ in range(make.randint(20, 120))]
        texts.append(" ".join(words))
        words[make.randrange(len(words))] = "changed"
        texts.append("\n".join(words))
    texts += [texts[9], texts[9], passage + " " + texts[10], texts[11] + "  " + passage, "x" * 5000, "la " * 3000]
    make.shuffle(texts)
    return [(i, text, "clash", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, parent = {}, {}
    for i, text, *_ in rows:
        words = [w.translate(lower) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    expected = {(i, len(sets[i]), root(i), root(i) == i) for i in sets}
    assert {tuple(row) for row in near_duplicates(docs).collect()} == expected


def test_near_duplicates_without_ids_or_rows(spark):
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(odd).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_repeated_passages(docs, rows):
    seen, expected = set(), set()
    for i, text, *_ in rows:
        words, covered = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected.add((i, len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert {tuple(row) for row in remove_repeated_passages(docs, with_text=True).collect()} == expected
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_text_statistics(docs, rows):
    found = {row.doc_id: row for row in outliers.judge_documents(
        docs.withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("s"))).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words, covered, lines = WORD.findall(text or ""), set(), {}
        for k in range(len(words) - 7):
            lines.setdefault(tuple(words[k : k + 8]), []).append(k)
        for places in lines.values():
            if len(places) > 1:
                covered.update(p + j for p in places for j in range(8))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_outliers_are_rejected_and_ordinary_texts_stay(spark):
    make = random.Random(8)
    text = lambda mark: " ".join("".join(make.choice("abcdefgh") for _ in range(make.randint(2, 9))) + mark for _ in range(60))
    rows = [(i, text("###" if i % 50 == 0 else ""), "en", "web") for i in range(600)]
    judged = outliers.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {row.doc_id for row in judged.where("not kept").collect()} == {i for i, *_ in rows if i % 50 == 0}


def test_tokens_match_the_library(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    encoded = {row.doc_id: row for row in bpe.encode_and_decode(docs, also=("ids", "decoded")).collect()}
    counted = {row.doc_id: row for row in token_counts.token_counts(docs).collect()}
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text, *_ in rows:
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert encoded[i].ids == ids and encoded[i].n_tokens == len(ids)
        assert encoded[i].decoded == words.decode(ids, skip_special_tokens=False)
        assert encoded[i].ids_sha256 == sha(" ".join(map(str, ids)))
        size = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (counted[i].n_tokens, counted[i].over_limit) == (size, size > 512)
        assert counted[i].n_bytes == len((text or "").encode())


def test_ids_decode_to_text(spark):
    docs = spark.createDataFrame([(1, "Plain words, <|endoftext|> 漢 " + "x" * 900), (2, "")], "doc_id long, text string")
    encoded = bpe.encode_and_decode(docs, also=("ids", "decoded"))
    expected = dict(encoded.select("doc_id", "decoded").collect())
    assert dict(bpe.decode(encoded).collect()) == expected and expected[1].startswith("plain</w> words</w>")


def test_encoder_on_random_characters():
    from tokenizers import Tokenizer

    with open(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    library, encoder, make = Tokenizer.from_str(vocabulary), bpe.WordEncoder(vocabulary), random.Random(1)
    characters = [*"abcXYZ'sdt.,! \n\t09éßΣςİ\x1c\x85\xa0́漢가🙂<|>", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(make.choice(characters) for _ in range(make.randint(0, 40)))
        assert encoder.encode(text)[1] == " ".join(map(str, library.encode(text, add_special_tokens=False).ids))


def test_encoder_forgets_only_words_that_stay_away(monkeypatch):
    found = []
    monkeypatch.setattr(bpe, "CACHED_WORDS", 10)
    known = bpe.Remembered(lambda key: found.append(key) or key.encode())
    for i in range(200):
        assert known["often"] == b"often" and known[f"once{i}"] == f"once{i}".encode()
        assert len(known) + len(known.older) <= 20
    assert found.count("often") == 1 and len(found) == 201


def test_loser_tree_merges_runs():
    make = random.Random(2)
    for _ in range(200):
        runs = [sorted((make.randint(0, 9), "", make.randint(0, 99)) for _ in range(make.randint(0, 6)))
                for _ in range(make.randint(0, 9))]
        assert list(archives.merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize("sent_digests", [0, 10])
def test_archives_round_trip(spark, scratch, monkeypatch, sent_digests):
    monkeypatch.setattr(archives, "BROADCAST_DIGESTS", sent_digests)
    long = "<p>é</p>\r\n\r\nWARC/1.0\r\n" * 10
    html = [None, "", "short", "short", long, long, long + "x", "y" * 99, "y" * 99]
    rows = [(i, None if i == 3 else f"http://b.example/{i % 2}", text, i) for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").withColumn(
        "captured_at", F.timestamp_seconds("page_id"))
    archives.write_archives(pages, f"{scratch}/warc", records=2)
    index = archives.capture_history(archives.read_runs(spark, f"{scratch}/warc"), range_entries=3)
    found = index.orderBy("key_range", "place").collect()
    keys = [(row.url_key, row.captured_at, row.page_id) for row in found]
    assert keys == sorted(keys) and len({row.key_range for row in found}) > 1
    for row in found:
        payload = (html[row.page_id] or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", 4) if row.page_id == 5 else ("response", None))


def test_captures_of_one_url_fill_several_ranges(spark):
    make = random.Random(3)
    entry = lambda at, page: ("a)/", f"{at:04d}", page, "http://a", 0, "", "response", None, "x", 0, 0)
    runs = [(f"run{k}", sorted((entry(make.randint(0, 3), make.choice([None, 1, 2, page])) for page in range(k * 9)),
                               key=archives._order)) for k in range(12)]
    schema = archives._ENTRY.replace(" string", ": string").replace(" long", ": long")
    index = archives.capture_history(
        spark.createDataFrame(runs, f"run string, entries array<struct<{schema}>>"), range_entries=100)
    found = index.orderBy("key_range", "place").collect()
    expected = sorted((entry for _, entries in runs for entry in entries), key=archives._order)
    assert [tuple(row)[2:] for row in found] == expected
    assert len({row.key_range for row in found}) > 2
    assert len({(row.key_range, row.place) for row in found}) == len(expected)


def test_archives_hold_utc_times(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example", "x", -1), (2, "http://a.example", "y", 1_700_000_000)],
                                  "page_id long, url string, html string, at long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        archives.write_archives(pages.withColumn("captured_at", F.timestamp_seconds("at")), f"{scratch}/warc")
        found = archives.capture_history(archives.read_runs(spark, f"{scratch}/warc")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {row.page_id: row.captured_at for row in found} == {1: "1969-12-31T23:59:59Z", 2: "2023-11-14T22:13:20Z"}


def test_wand_finds_all_above_the_threshold():
    make = random.Random(2)
    words = ["w" + chr(97 + i) for i in range(26)]
    index = contamination.ItemIndex(
        [(i, " ".join(make.choice(words) for _ in range(make.randint(2, 40)))) for i in range(120)])
    for _ in range(200):
        query = make.sample(range(len(index.terms)), make.randint(1, 60))
        scores = {}
        for term in query:
            for unit, share in zip(*index.postings[term][:2]):
                scores[unit] = scores.get(unit, 0) + share
        for threshold in (0.05, 0.2, 0.5):
            expected = sorted(unit for unit, score in scores.items() if score >= threshold - 1e-9)
            assert [unit for unit, _ in index.search(query, threshold)] == expected


def test_benchmark_leaks(spark):
    make = random.Random(6)
    text = lambda n: " ".join("".join(make.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    items = [(i, f"{text(make.randint(5, 90))}? {text(3)}.") for i in range(30)] + [(99, None), (None, "x y"), (98, "")]
    rows = [(i, f"{text(200)} {items[i][1].upper()} {text(50)}") for i in range(30)]
    rows += [(100 + i, text(300)) for i in range(30)] + [(200, None), (201, ""), (202, items[0][1].split("?")[0])]
    found = contamination.benchmark_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"))
    assert {row.doc_id: row["items"] for row in found.collect()} == {i: [i] if i < 30 else [] for i, _ in rows}


def test_a_changed_word_in_a_short_answer_hides_no_leak(spark):
    question = "which of these rivers that cross the northern plain reaches the sea furthest to the east"
    rows = [(1, f"{question}? The Green Elbe."), (2, f"{question}? The grey Elbe."), (3, f"{question} or west, and why")]
    benchmark = spark.createDataFrame([(7, f"{question}? The green Elbe.")], "item_id long, text string")
    found = contamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {row.doc_id: row["items"] for row in found.collect()} == {1: [7], 2: [7], 3: []}


def test_benchmark_leaks_do_not_depend_on_index_parts(spark, monkeypatch):
    make = random.Random(8)
    text = lambda n: " ".join("".join(make.choice("abcd") for _ in range(3)) for _ in range(n))
    items = [(i, f"{text(make.randint(5, 60))}? {text(4)}.") for i in range(40)]
    rows = [(i, f"{text(80)} {items[i][1]} {items[(i * 7) % 40][1]} {text(20)}") for i in range(40)]
    rows += rows[:5] + [(None, rows[3][1]), (None, rows[4][1]), (None, None), (50, text(90)), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + items[:3], "item_id long, text string")
    whole = contamination.benchmark_leaks(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "INDEX_ITEMS", 15)
    parts = contamination.benchmark_leaks(docs, benchmark).collect()
    assert len(whole) == len(rows) and sum(row.contaminated for row in whole) == 47
    assert sorted(map(str, parts)) == sorted(map(str, whole))


def test_repeated_passages_in_changing_row_order(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(150)]
    rows = [(i + 1000 * copy, value) for i, value in enumerate(texts) for copy in range(2)]

    def shuffled(frames):  # another order each time the rows are read
        yield pd.concat(frames).sample(frac=1, random_state=int.from_bytes(os.urandom(4)))

    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInPandas(
        shuffled, "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "60")
    try:
        found = remove_repeated_passages(docs).collect()
    finally:
        spark.conf.set(size, before)
    assert {row.doc_id: row.n_removed for row in found} == {i: 25 * (i >= 1000) for i, _ in rows}
