"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from rxledger.llm import spelling

SCHEMA = "word string, n long, block string, removed string, root string"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def plain_variants(rows):
    counts = Counter()
    for word, n, *_ in rows:
        if word and len(word) >= 5:
            counts[word] += n
    counts = {word: n for word, n in counts.items() if n >= 3}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return found


@pytest.fixture(scope="module")
def rows():
    make = random.Random(8)
    found = [(None, 9), ("", 9), ("tiny", 9), ("x" * 3000, 7), ("x" * 3001, 3), ("\U0001f600abcd", 5), ("abcd\U0001f601", 4), ("abcde", 20)]
    for letters, size in (("ab", 200), ("aeißoué÷", 400)):
        for _ in range(size):
            word = "".join(make.choice(letters) for _ in range(make.randint(4, 8)))
            found += [(word, make.randint(1, 4) ** 3)] * make.randint(1, 2)
    return [(*row, "clash", None, "clash") for row in found]


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 7])
def test_against_all_pairs(spark, rows, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    words = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(row) for row in spelling.spelling_variants(words).collect()]
    expected = plain_variants(rows)
    assert len(found) == len(expected) and set(found) == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
