"""Training documents that hold benchmark items, found by BM25 retrieval.

The benchmark is the indexed collection, and every passage of every training
document is a query against it. Terms are pairs of neighbouring words, so
common words alone match nothing. Block-max WAND retrieves all items whose
score reaches a share of the score that an item's own text would get; an item
then counts as leaked if the document repeats both its question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text

PASSAGE_WORDS = 64
UNIT_WORDS = 32
SCORE_SHARE = 0.5
OVERLAP = 0.75
ANSWER_PAIRS = 8
K1, B = 1.2, 0.75
POSTING_BLOCK = 32
INDEX_ITEMS = 100_000
INDEX_BYTES = 100_000_000
FILTER_BITS = 22

_BREAKS = text.separators("letters")
_BREAKS[48:58] = False  # digits are part of words
_CODES = text.byte_codes(fold_case=True)
_LAST_SENTENCE = re.compile(r"[.?!\n]\s*(?=[^.?!\n]*\w[^.?!\n]*[.?!\s]*$)")


def word_hashes(value: str) -> np.ndarray:
    """The hash of every word of one text."""
    data = np.frombuffer(value.encode(), np.uint8)
    return text.hash_words(data, np.array([0, len(data)]), _BREAKS, _CODES)[0]


def word_pairs(value: str) -> np.ndarray:
    """The hash of every two neighbouring words; of a single word itself."""
    words = word_hashes(value)
    return text.hash_runs(words, 2) if len(words) > 1 else text.hash_runs(words, 1)


def question_and_answer(value: str) -> tuple[np.ndarray, np.ndarray]:
    """Word pairs of an item's question and of its answer, the text's last sentence.

    An answer has at least eight pairs, the last of the question if need be, so
    that one changed word leaves three quarters of them.
    """
    pairs = word_pairs(value)
    cut = None
    for cut in _LAST_SENTENCE.finditer(value):
        pass
    answer = min(max(len(word_hashes(value[cut.end() :])), ANSWER_PAIRS) if cut else 0, len(pairs))
    return pairs[: len(pairs) - answer], pairs[len(pairs) - answer :]


def item_units(pairs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The terms of every 32 words of an item, and how often each occurs."""
    last = max(0, len(pairs) - UNIT_WORDS)
    return [np.unique(pairs[begin : begin + UNIT_WORDS], return_counts=True)
            for begin in [*range(0, last, UNIT_WORDS), last]]


class TermUse(NamedTuple):
    """How a whole benchmark uses terms: the number of units that hold each, of all units, and their mean length."""

    holders: dict[int, int]
    units: int
    mean: float


class ItemIndex:
    """Inverted index of benchmark items with BM25 weights and their block maxima.

    Longer items are indexed in units of 32 words, so each unit lies whole in
    one of the overlapping passages of 64 words. Weights are divided by the
    score of the unit's own text, so one threshold fits all. An index of a part
    of the benchmark takes the term statistics of the whole as ``use``.
    """

    def __init__(self, items: list[tuple[int, str]], use: TermUse | None = None):
        self.items = [(item, *question_and_answer(value)) for item, value in items]
        units = []
        for number, (_, question, answer) in enumerate(self.items):
            units += [(number, *unit) for unit in item_units(np.concatenate([question, answer]))]
        self.unit_items = [unit[0] for unit in units]
        found: dict[int, list[tuple[int, int]]] = {}
        for unit, (_, terms, counts) in enumerate(units):
            for term, count in zip(terms.tolist(), counts.tolist()):
                found.setdefault(term, []).append((unit, count))
        length = [int(counts.sum()) for _, _, counts in units]
        if use is None:
            use = TermUse({term: len(held) for term, held in found.items()}, len(units), sum(length) / max(1, len(units)))
        own = [0.0] * len(units)
        weights = {}
        for term, postings in found.items():
            rarity = np.log(1 + (use.units - use.holders[term] + 0.5) / (use.holders[term] + 0.5))
            weights[term] = [
                rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * length[unit] / use.mean)) for unit, count in postings
            ]
            for (unit, _), weight in zip(postings, weights[term]):
                own[unit] += weight
        self.terms = np.array(sorted(found), np.uint64)
        self.postings = []
        for term in self.terms.tolist():
            places = [unit for unit, _ in found[term]]
            shares = [weight / own[unit] for unit, weight in zip(places, weights[term])]
            tops = [max(shares[k : k + POSTING_BLOCK]) for k in range(0, len(shares), POSTING_BLOCK)]
            self.postings.append((places, shares, tops))
        self.most = np.array([max(tops) for _, _, tops in self.postings])
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.terms >> np.uint64(64 - FILTER_BITS)] = True

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are terms of the index, and the terms' numbers."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        terms = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        good = self.terms[terms] == hashes[at] if len(self.terms) else np.zeros(0, bool)
        return at[good], terms[good]

    def search(self, terms: list[int], threshold: float = SCORE_SHARE) -> list[tuple[int, float]]:
        """All units that score at least ``threshold`` for the query, by block-max WAND.

        Cursors stand in order of their next unit. Adding list maxima gives the
        pivot, the first unit that can reach the threshold; if the maxima of the
        blocks there cannot, whole blocks are passed over.
        """
        cursors = [[self.postings[t][0][0], 0, self.postings[t], float(self.most[t])] for t in terms]
        found = []
        while cursors:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += cursor[3]
                if bound >= threshold - 1e-9:
                    pivot = place
                    break
            if pivot is None:
                break
            unit = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == unit:
                pivot += 1
            bound, after = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.unit_items)
            for cursor in cursors[: pivot + 1]:
                places, _, tops = cursor[2]
                block = bisect_left(places, unit, cursor[1]) // POSTING_BLOCK
                if block < len(tops):
                    bound += tops[block]
                    end = (block + 1) * POSTING_BLOCK
                    after = min(after, places[end] if end < len(places) else after)
            if bound < threshold - 1e-9:
                target = max(after, unit + 1)
            else:
                score = 0.0
                for cursor in cursors[: pivot + 1]:
                    places, shares, _ = cursor[2]
                    at = bisect_left(places, unit, cursor[1])
                    if at < len(places) and places[at] == unit:
                        score += shares[at]
                if score >= threshold - 1e-9:
                    found.append((unit, score))
                target = unit + 1
            for cursor in cursors[: pivot + 1]:
                cursor[1] = bisect_left(cursor[2][0], target, cursor[1])
                cursor[0] = cursor[2][0][cursor[1]] if cursor[1] < len(cursor[2][0]) else -1
            cursors = [cursor for cursor in cursors if cursor[0] >= 0]
        return found

    def leaks(self, places: np.ndarray, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that a document repeats, with the share of their word pairs that it holds.

        ``places`` and ``terms`` are the document's pairs that the index knows.
        """
        half = PASSAGE_WORDS // 2
        halves = places // half
        first, begins = np.unique(halves, return_index=True)
        bounds = np.add.reduceat(self.most[terms], begins)
        joined = bounds + np.where(np.append(np.diff(first), 0) == 1, np.append(bounds[1:], 0), 0)
        candidates = {}
        for k in np.flatnonzero(joined >= SCORE_SHARE - 1e-9):
            inside = terms[(places >= first[k] * half) & (places < (first[k] + 2) * half)]
            for unit, _ in self.search(np.unique(inside).tolist()):
                candidates.setdefault(self.unit_items[unit], set()).add(int(first[k]) * half)
        result = []
        for number, starts in candidates.items():
            item, question, answer = self.items[number]
            reach = len(question) + len(answer) + PASSAGE_WORDS
            for start in sorted(starts):
                near = self.terms[terms[(places >= start - reach) & (places < start + PASSAGE_WORDS + reach)]]
                shares = [np.isin(part, near).mean() if len(part) else 1.0 for part in (question, answer)]
                if min(shares) >= OVERLAP:
                    result.append((item, float(np.isin(np.concatenate([question, answer]), near).mean())))
                    break
        return sorted(result)


def _term_use(items: DataFrame) -> DataFrame:
    """Per term of the items: the units that hold it, the parts of the benchmark
    with such units, and its share in the number of all units and their length."""

    def terms(batches):
        for batch in batches:
            for part, value in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist()):
                for unit, counts in item_units(np.concatenate(question_and_answer(value))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unit), part, np.int64)), pa.array(unit.view(np.int64)),
                         pa.array(counts.astype(np.int64)), pa.array((np.arange(len(unit)) == 0).astype(np.int64))],
                        names=["part", "term", "times", "units"])

    return items.select("part", "text").mapInArrow(terms, "part long, term long, times long, units long").groupBy("term").agg(
        F.count(F.lit(1)).alias("holders"), F.collect_set("part").alias("parts"),
        F.sum("times").alias("times"), F.sum("units").alias("units"))


def _find(docs: DataFrame, index: ItemIndex, keep_text: bool) -> DataFrame:
    """``docs`` with the leaks of one index added to their ``items`` and ``overlap``."""
    index = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches):
        index_ = index.value
        for batch in batches:
            for first, last, data, offsets in text.blocks(batch.column("text")):
                words, firsts = text.hash_words(data, offsets, _BREAKS, _CODES)
                places, terms = index_.lookup(text.hash_runs(words, 2))
                alone = firsts[:-1][np.diff(firsts) == 1]
                if len(alone):  # a text of one word has no pair
                    at, single = index_.lookup(text.hash_runs(words[alone], 1))
                    places, terms = np.append(places, alone[at]), np.append(terms, single)
                    order = np.argsort(places, kind="stable")
                    places, terms = places[order], terms[order]
                rows = np.searchsorted(firsts, places, "right") - 1
                whole = (places + 1 < firsts[rows + 1]) | (np.diff(firsts)[rows] == 1)
                places, terms, rows = places[whole], terms[whole], rows[whole]
                found = [[] for _ in range(last - first)]
                if len(rows):
                    edges = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
                    enough = np.add.reduceat(index_.most[terms], edges[:-1]) >= SCORE_SHARE - 1e-9
                    for k in np.flatnonzero(enough):
                        part = slice(edges[k], edges[k + 1])
                        row = rows[edges[k]]
                        found[row] = index_.leaks(places[part] - firsts[row], terms[part])
                known = zip(batch.column("items").slice(first, last - first).to_pylist(),
                            batch.column("overlap").slice(first, last - first).to_pylist())
                items, overlap = [], []
                for row, (before, most) in zip(found, known):
                    items.append(sorted({*before, *(item for item, _ in row)}))
                    overlap.append(max([most, *(share for _, share in row)]))
                columns = [batch.column(name).slice(first, last - first) for name in kept]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(items, pa.list_(pa.int64())), pa.array(overlap, pa.float64())],
                    names=[*kept, "items", "overlap"])

    kept = ["doc_id", "text"] if keep_text else ["doc_id"]
    types = "doc_id long, text string" if keep_text else "doc_id long"
    return docs.mapInArrow(search, f"{types}, items array<long>, overlap double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items (item_id, text) every training document repeats.

    Returns doc_id, contaminated, items (ids in order) and overlap (the largest
    share of an item's word pairs found, 0 without a leak), one row per row of
    ``docs``. An item's last sentence is its answer, all before it the question;
    at least three quarters of the word pairs of each must occur near the
    retrieved passage. Case and punctuation don't matter. Items without text or
    id match nothing, repeated items count once, and null or empty documents
    hold none. A large benchmark is indexed in parts of about 100,000 items or
    100 MB, with the term statistics of all items, and every document passes
    through one index after the other; the result doesn't depend on the parts.
    """
    known = benchmark.where(F.col("item_id").isNotNull() & F.col("text").rlike("[\\p{L}\\p{N}]")).select(
        F.col("item_id").cast("long"), "text").distinct()
    count, size = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-count // INDEX_ITEMS), -(-size // INDEX_BYTES))
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    use = _term_use(known).persist()
    units, times = use.agg(F.coalesce(F.sum("units"), F.lit(0)), F.coalesce(F.sum("times"), F.lit(0))).first()
    found = text.id_and_text(docs).select(
        "doc_id", "text", F.array().cast("array<long>").alias("items"), F.lit(0.0).alias("overlap"))
    for part in range(parts):
        terms = use.where(F.array_contains("parts", F.lit(part).cast("long"))).select("term", "holders").toPandas()
        holders = dict(zip(terms["term"].to_numpy(np.int64).view(np.uint64).tolist(), terms["holders"].tolist()))
        items = known.where(F.col("part") == part).select("item_id", "text").collect()
        index = ItemIndex(sorted(map(tuple, items)), TermUse(holders, units, times / max(1, units)))
        found = _find(found, index, keep_text=part < parts - 1)
    use.unpersist()
    return found.select("doc_id", (F.size("items") > 0).alias("contaminated"), "items", "overlap")
