"""Source mixing against a plain sharing of words. All documents are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from rxledger.llm.curriculum import curriculum, training_order

SCHEMA = "doc_id long, text string, source string, position string, target string"
SCHEDULES = {
    "a": [(0.0, 6.0), (1.0, 4.0)], "b": [(0.0, 0.0), (0.5, 2.0), (1.0, 6.0)], "tiny": [(0.0, 40.0), (1.0, 40.0)],
    "silent": [(0.0, 1.0), (1.0, 1.0)], None: [(0.0, 1.0), (0.25, 3.0), (0.25, 0.0), (1.0, 0.0)],
}


@pytest.fixture(scope="module")
def rows():
    make = random.Random(5)
    found = [(i, "w " * make.randrange(60), make.choice(["a", "a", "a", "b", None, "unknown"]), "clash", None) for i in range(400)]
    found += [(400, "long " * 9000, "b", None, None), (401, "a\x85b c\x1f\n\td", "tiny", None, None), (402, None, "silent", None, None)]
    return found + [(7, "again and again", "a", None, None)] * 3 + [(None, "no id", "a", None, None)] * 2


def area(points, until=1.0):
    total = 0.0
    for (a, v), (b, w) in zip(points, points[1:]):
        end = min(b, until)
        if end > a:
            total += (end - a) * (v + v + (w - v) * (end - a) / (b - a)) / 2
    return total


def mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    schedules = spark.createDataFrame(list(SCHEDULES.items()), "source string, schedule array<struct<at:double,weight:double>>")
    return curriculum(docs, schedules)


def test_targets_takes_and_order(spark, rows):
    placed = mix(spark, rows).collect()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    targets = {source: 0.0 for source in sizes}
    left, free = sum(sizes.values()), {source for source in sizes if source in SCHEDULES}
    while free:
        level = left / sum(area(SCHEDULES[source]) for source in free)
        full = {source for source in free if level * area(SCHEDULES[source]) > 3 * sizes[source]}
        for source in full or free:
            targets[source] = 3.0 * sizes[source] if full else level * area(SCHEDULES[source])
        left -= sum(3 * sizes[source] for source in full)
        free = free - full if full else set()

    assert len(placed) == len(rows)
    taken = defaultdict(int)
    for row in placed:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert row.taken == sum(take.words for take in row.takes) <= 3 * row.size
        taken[row.source] += row.taken
    assert taken == {source: round(target) for source, target in targets.items()}

    first = [row.position for row in placed]
    known = [position for position in first if position is not None]
    assert known == sorted(known) and first[len(known):] == [None] * (len(first) - len(known))
    # Whatever is taken before a time is what the schedule demands by then.
    takes = sorted((take.position, row.source or "", take.words) for row in placed for take in row.takes)
    due = defaultdict(int)
    for position, source, words in takes:
        points = SCHEDULES[source or None]
        assert targets[source or None] * area(points, position) / area(points) == pytest.approx(due[source], abs=1e-3 * targets[source or None])
        due[source] += words


def test_reruns_and_training_order(spark, rows):
    placed = mix(spark, rows)
    again = mix(spark, rows[::-1])
    assert placed.collect() == again.collect()
    order = training_order(placed).collect()
    assert sum(row.words for row in order) == sum(row.taken for row in placed.collect())
    assert [row.position for row in order] == sorted(row.position for row in order)


def test_no_words_and_no_rows(spark):
    assert mix(spark, []).count() == 0
    assert [(row.target, row.taken, row.position) for row in mix(spark, [(1, None, "a", None, None)]).collect()] == [(0.0, 0, None)]
