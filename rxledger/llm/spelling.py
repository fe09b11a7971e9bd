"""Groups words that differ by one letter and leads each to its most common spelling.

Two words one edit apart have nearly the same letter counts: their squared
distance is at most two. Words are dealt into blocks by length and by how many
letters of a few classes they hold, such that two words one edit apart always
share the block of what they have in common. Within a block a matrix product
gives all squared distances at once, and only pairs within the bound are
compared letter by letter. Large blocks are cut and compared piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.tables import stored
from rxledger.llm.text import mix

MIN_LETTERS = 5
MIN_COUNT = 3
BLOCK_WORDS = 2048
LETTERS = 32  # counted apart; further letters share counts, which only lets more pairs through
CLASSES = 8
PAIRS_AT_ONCE = 1 << 17

_WEIGHTS = mix(np.arange(1, CLASSES + 1, dtype=np.uint64))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word begins."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(sizes)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word under its own letter classes, and under those left when one letter goes.

    ``removed`` is the class of the letter that went, or -1 for the word as it is.
    """
    for batch in batches:
        codes, starts = _letters(batch.column("word"))
        row = np.repeat(np.arange(len(batch)), np.diff(starts))
        counts = np.bincount(row * CLASSES + codes % LETTERS % CLASSES, minlength=len(batch) * CLASSES).reshape(-1, CLASSES)
        whole = (counts.astype(np.uint64) * _WEIGHTS).sum(1, dtype=np.uint64)
        for removed in range(-1, CLASSES):
            at = np.flatnonzero(counts[:, removed]) if removed >= 0 else np.arange(len(batch))
            block = whole[at] - _WEIGHTS[removed] if removed >= 0 else whole
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(block.view(np.int64)), "removed": pa.array(np.full(len(at), removed, np.int32)),
                "word": batch.column("word").take(pa.array(at)), "n": batch.column("n").take(pa.array(at)),
            })


def _one_edit(codes, starts, long, other, same_length) -> np.ndarray:
    """The class of the letter that ``long`` has in place of, or beyond, the other word's; -1 if more differs."""
    result = np.full(len(long), -1)
    sizes = np.diff(starts)
    for at in range(0, len(long), PAIRS_AT_ONCE):
        a, b = long[at : at + PAIRS_AT_ONCE], other[at : at + PAIRS_AT_ONCE]
        size = int(sizes[b[0]])
        place = np.arange(size)
        theirs = codes[starts[b][:, None] + place]
        equal = codes[starts[a][:, None] + place] == theirs
        ahead = np.logical_and.accumulate(equal, axis=1).sum(1)
        if same_length:
            good = equal.sum(1) == size - 1
        else:
            behind = codes[starts[a][:, None] + 1 + place] == theirs
            good = ahead + np.logical_and.accumulate(behind[:, ::-1], axis=1).sum(1) >= size
        letter = codes[np.minimum(starts[a] + ahead, len(codes) - 1)]
        result[at : at + PAIRS_AT_ONCE] = np.where(good, letter % LETTERS % CLASSES, -1)
    return result


def _near_pairs(codes: np.ndarray, starts: np.ndarray, removed: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Pairs of a block's rows that are one edit apart, each in the one block where it counts."""
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(row * LETTERS + codes % LETTERS, minlength=len(sizes) * LETTERS)
    counts = counts.reshape(-1, LETTERS).astype(np.float32)
    norms = (counts * counts).sum(1, keepdims=True)
    ones = np.ones_like(norms)
    long, short = np.flatnonzero(removed >= 0), np.flatnonzero(removed < 0)
    right = np.hstack([-2 * counts, ones, norms]).T
    left = np.hstack([counts, norms, ones])[long]
    found = []
    for others, same_length in ((long, True), (short, False)):
        a, b = np.nonzero(left @ right[:, others] <= 2)
        a, b = long[a], others[b]
        fits = sizes[a] == sizes[b] + (not same_length)
        if same_length:
            fits &= a < b
        if piece.min() != piece.max():
            fits &= piece[a] != piece[b]  # the words of one piece meet in a task of their own
        a, b = a[fits], b[fits]
        if len(a):
            counted = _one_edit(codes, starts, a, b, same_length) == removed[a]
            found.append(np.stack([a[counted], b[counted]]))
    return np.hstack(found) if found else np.zeros((2, 0), np.int64)


_NEAR = "word string, n_near long, near_n long, near string"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by block: how many near words each has there, and the most common of them."""

    def settled(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        words = rows.column("word").combine_chunks()
        codes, starts = _letters(words)
        removed, piece, n = (rows.column(name).to_numpy() for name in ("removed", "piece", "n"))
        found = [np.zeros((2, 0), np.int64)]
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first > 1 and removed[first:last].max() >= 0:
                block = codes[starts[first] : starts[last]]
                found.append(first + _near_pairs(
                    block, starts[first : last + 1] - starts[first], removed[first:last], piece[first:last]))
        pairs = np.hstack(found)
        word, near = np.hstack([pairs, pairs[::-1]])
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort((rank[near], -n[near], word))
        word, near = word[order], near[order]
        head = np.flatnonzero(np.diff(word, prepend=-1))
        return pa.RecordBatch.from_pydict({
            "word": words.take(pa.array(word[head])), "n_near": pa.array(np.diff(np.append(head, len(word)))),
            "near_n": pa.array(n[near[head]]), "near": words.take(pa.array(near[head])),
        })

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = np.stack([rows.column(name).to_numpy() for name in ("block", "first", "second")])
        edges = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1])
        if len(edges) > 1:
            yield settled(rows.slice(0, edges[-1]), edges)
        held = rows.slice(edges[-1])  # its block may go on in the next batch
    if held is not None and len(held):
        yield settled(held, np.array([0, len(held)]))


def _near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number and the most common one (ties: the first in code-point order)."""
    rows = words.mapInArrow(_blocks, "block long, removed int, word string, n long")
    large = rows.groupBy(F.col("block").alias("large")).count().where(F.col("count") > BLOCK_WORDS).select(
        "large", F.ceil(F.col("count") / BLOCK_WORDS).alias("pieces"))
    # A large block is cut into pieces, and every two pieces, and each with itself, are one task's work.
    rows = rows.join(large, F.col("block") == F.col("large"), "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("word"), "pieces")).select(
        "block", "removed", "word", "n", "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other"))
    key = ["block", "first", "second"]
    rows = rows.select(
        "block", F.least("piece", "other").alias("first"), F.greatest("piece", "other").alias("second"), "removed", "word", "n", "piece")
    near = rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_neighbours, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms`` (word, root) ends up when forms are followed to the last.

    Every round doubles the steps taken. A form is at least twice as common as
    its word, so there are few rounds.
    """
    while True:
        ahead = forms.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = stored(forms.join(ahead, F.col("root") == F.col("at"), "left"), "spelling-roots")
        forms = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return forms


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every common word of ``words`` (word, n) with the more common spelling it may be a variant of.

    Counts of equal words add up. Words of at least ``min_letters`` code points
    and ``min_count`` occurrences take part. Two are near if they differ by
    exactly one inserted, deleted or replaced code point. A word's form is its
    most common near word (ties: the first in code-point order) if that is at
    least twice as common, and its root is the word that following forms ends
    at, itself without a form. Returns word, form, root, n, n_near (near words)
    and form_n. Null and empty words are ignored, as are other columns; an
    empty table gives no rows.
    """
    words = stored(
        words.select("word", "n").where(F.length("word") >= max(min_letters, 1)).groupBy("word")
        .agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= min_count), "common-words")
    near = _near_words(words).select(F.col("word").alias("near_word"), "n_near", "best")
    common = -F.col("best.order") >= 2 * F.col("n")
    found = stored(
        words.join(near, F.col("word") == F.col("near_word"), "left").select(
            "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.order")).alias("form_n")),
        "near-words")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    roots = roots.withColumnRenamed("word", "variant")
    return found.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
