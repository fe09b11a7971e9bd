"""Conversation repairs against a plain table of best edits. All turns are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rxledger.llm.conversation_repair import conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, span string"
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """The expected result for one conversation's (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {0: (0, "", [])}

    def insert(best):
        for _ in range(4):
            for state, (cost, audit, out) in list(best.items()):
                for role, name in NAMES.items():
                    after = AFTER.get((state, role))
                    new = (cost + 5, audit + "I", out + [f"{name}:"])
                    if after is not None and (after not in best or new < best[after]):
                        best[after] = new
        return best

    insert(best)
    for (_, role, text), fault in zip(turns, faults):
        found = {}
        for state, (cost, audit, out) in best.items():
            options = [(cost + 2, audit + "D", out, state)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if (state, role[:1]) in AFTER:
                    options.append((cost + extra, audit + "K", out + [f"{role}:{text}"], AFTER[state, role[:1]]))
                for new, name in NAMES.items():
                    if (state, new) in AFTER:
                        options.append((cost + extra + 1, audit + "R", out + [f"{name}:{text}"], AFTER[state, new]))
            for *value, after in options:
                if after not in found or tuple(value) < found[after]:
                    found[after] = tuple(value)
        best = insert(found)
    cost, audit, out = min(best[state] for state in (0, 3) if state in best)
    numbers = {turn for turn, *_ in turns if turn is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), out


@pytest.fixture(scope="module")
def conversations():
    make = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. \t", "é ends\x85", "Long. " * 3000]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]

    def turns(n):
        found, turn = [], 0
        for k in range(n):
            turn += make.choice([0, 1, 1, 1, 2])
            role = make.choice(roles) if make.random() < 0.3 else roles[k % 2]
            text = make.choice(texts) if make.random() < 0.5 else f"Said {make.randrange(n)}."
            found.append((None if make.random() < 0.05 else turn, role, text))
        return found

    # The last one is cut into several spans.
    return {i: turns(n) for i, n in enumerate([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8] * 12 + [2600])} | {None: turns(4)}


def test_repairs_and_repaired_turns(spark, conversations):
    rows = [(key, *turn, "clash") for key, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = {key: plain_repair(found) for key, found in conversations.items()}
    found = {row[0]: tuple(row[1:]) for row in conversation_repairs(turns).collect()}
    assert found == {key: result for key, (result, _) in expected.items()}
    repaired = repaired_turns(turns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("turns"))
    found = {row[0]: [turn["line"] for turn in row[1]] for row in repaired.collect()}
    assert found == {key: out for key, (_, out) in expected.items() if out}


def test_no_turns(spark):
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
