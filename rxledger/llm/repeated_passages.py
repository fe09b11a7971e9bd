"""Removal of passages that a corpus holds more than once.

A count-min sketch comes first. Every window of 20 words has an anchor, its
run of ten words with the smallest hash; equal windows have equal anchors at
different places. Each partition counts its anchors in a sketch, the merged
sketch overestimates how often a window occurs, and only windows estimated to
be repeated are then grouped exactly. A window that does repeat is never
missed, whatever the sketch's size; a small sketch only lets more windows
through to the exact step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm import text

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
SKETCH_ROWS = 2
MAX_SKETCH_BITS = 30  # cells per sketch row, as a power of two: at most 128 MB of broadcast bits each
BLOCK_CELLS = 1 << 16
FLUSH_CELLS = 4_000_000

_BREAKS = text.separators()
_CODES = text.byte_codes(fold_case=False)


def _window_starts(firsts: np.ndarray, count: int) -> np.ndarray:
    """True for each place among ``count`` where a whole window of one text begins."""
    ends = np.repeat(firsts[1:], np.diff(firsts))[:count]
    return np.arange(count) + WINDOW_WORDS <= ends


def _window_anchors(words: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ten words, and of every window's anchor (0 outside texts)."""
    runs = text.hash_runs(words, ANCHOR_WORDS)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    least, width = runs, 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        least = np.minimum(least[: len(runs) - span + 1], least[span - width :][: len(runs) - span + 1])
    return runs, np.where(inside, least, np.uint64(0))


def _chosen(runs: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The runs that are the anchor of a window, each place once."""
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    padded = np.concatenate([np.zeros(span - 1, np.uint64), anchors, np.zeros(span - 1, np.uint64)])
    most = padded[: len(runs)].copy()
    for k in range(1, span):
        np.maximum(most, padded[k : k + len(runs)], out=most)
    return runs[(runs == most) & (most > 0)]


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return text.mix(hashes + np.uint64(row + 1)) >> np.uint64(64 - bits)


def _sketch(docs: DataFrame, bits: int) -> list[np.ndarray]:
    """Per sketch row, a bit for every cell whose count over all partitions is two or more."""

    def flush(row: int, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells = np.sort(np.concatenate(found))
        cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]  # counts stop at two
        edges = np.flatnonzero(np.diff(cells // BLOCK_CELLS)) + 1
        parts = np.split(cells, edges)
        yield pa.RecordBatch.from_pydict({
            "row": pa.array([row] * len(parts), pa.int32()),
            "block": pa.array([int(part[0]) // BLOCK_CELLS for part in parts], pa.int32()),
            "cells": pa.array([(part % BLOCK_CELLS).astype(np.uint16).tobytes() for part in parts], pa.binary()),
        })

    def count(batches):
        found, size = [[] for _ in range(SKETCH_ROWS)], 0
        for batch in batches:
            for _, _, data, offsets in text.blocks(batch.column("text")):
                words, firsts = text.hash_words(data, offsets, _BREAKS, _CODES)
                if len(words) < WINDOW_WORDS:
                    continue
                runs, anchors = _window_anchors(words, _window_starts(firsts, len(words) - WINDOW_WORDS + 1))
                chosen = _chosen(runs, anchors)
                for row in range(SKETCH_ROWS):
                    found[row].append(_cells(chosen, row, bits))
                size += len(chosen)
            if size >= FLUSH_CELLS:
                for row in range(SKETCH_ROWS):
                    yield from flush(row, found[row])
                found, size = [[] for _ in range(SKETCH_ROWS)], 0
        if size:
            for row in range(SKETCH_ROWS):
                yield from flush(row, found[row])

    def merge(batches):
        key, counts = None, None

        def result():
            if key is not None and (counts > 1).any():
                bits = np.packbits(counts > 1, bitorder="little").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([key[0]], pa.int32()), "block": pa.array([key[1]], pa.int32()),
                    "cells": pa.array([bits], pa.binary()),
                })

        for batch in batches:
            for row, block, cells in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (row, block) != key:
                    yield from result()
                    key, counts = (row, block), np.zeros(BLOCK_CELLS, np.int64)
                counts += np.bincount(np.frombuffer(cells, np.uint16), minlength=BLOCK_CELLS)
        yield from result()

    schema = "row int, block int, cells binary"
    merged = (
        docs.select("text").mapInArrow(count, schema)
        .repartition("row", "block").sortWithinPartitions("row", "block").mapInArrow(merge, schema)
    )
    sketch = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(SKETCH_ROWS)]
    for row, block, cells in merged.toLocalIterator():
        begin = block * BLOCK_CELLS // 8
        sketch[row][begin : begin + BLOCK_CELLS // 8] = np.frombuffer(cells, np.uint8)
    return sketch


def _repeated(hashes: np.ndarray, sketch: list[np.ndarray], bits: int) -> np.ndarray:
    """True for hashes that every sketch row counts twice or more."""
    result = np.ones(len(hashes), bool)
    for row, cells in enumerate(sketch):
        at = _cells(hashes, row, bits)
        result &= (cells[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return result


def _later_windows(docs: DataFrame, bits: int) -> DataFrame:
    """Windows whose words also start earlier, grouped exactly by a 128-bit hash.

    A row (doc_id, at, n) stands for ``n`` windows that start one after the other from ``at``.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(docs, bits))

    def candidates(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found = []
            for first, last, data, offsets in text.blocks(batch.column("text")):
                words, firsts = text.hash_words(data, offsets, _BREAKS, _CODES)
                if len(words) < WINDOW_WORDS:
                    continue
                inside = _window_starts(firsts, len(words) - WINDOW_WORDS + 1)
                _, anchors = _window_anchors(words, inside)
                at = np.flatnonzero(inside)
                at = at[_repeated(anchors[at], sketch.value, bits)]
                row = np.searchsorted(firsts, at, "right") - 1
                found.append((
                    text.hash_runs(words, WINDOW_WORDS, 1)[at], text.hash_runs(words, WINDOW_WORDS, 2)[at],
                    ids[first + row], at - firsts[row],
                ))
            if not found:
                continue
            a, b, doc, at = map(np.concatenate, zip(*found))
            order = np.lexsort((at, doc, b, a))
            a, b, doc, at = a[order], b[order], doc[order], at[order]
            # What starts earlier within the batch is settled here, so a very common
            # passage sends one row per batch to its group.
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            head = np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
            late = (doc != doc[head]) | (at != at[head])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc[~late], pa.int64()), "at": pa.array(at[~late], pa.int32()),
                "n": pa.nulls(len(late) - late.sum(), pa.int32()),
                "hash_a": pa.array(a[~late].view(np.int64), pa.int64()),
                "hash_b": pa.array(b[~late].view(np.int64), pa.int64()),
            })
            order = np.lexsort((at[late], doc[late]))
            doc, at = doc[late][order], at[late][order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
            rows = np.flatnonzero(new)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc[rows], pa.int64()), "at": pa.array(at[rows], pa.int32()),
                "n": pa.array(np.diff(np.append(rows, len(doc))), pa.int32()),
                "hash_a": pa.array(doc[rows], pa.int64()), "hash_b": pa.array(at[rows], pa.int64()),
            })

    # What is settled within a batch depends on its rows, so they come in an order that a repeated task keeps.
    found = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        candidates, "doc_id long, at int, n int, hash_a long, hash_b long")
    # Settled windows pass through the same shuffle under keys of their own place, so they meet no group.
    settled = F.col("n").isNotNull()
    order = Window.partitionBy("hash_a", "hash_b", settled).orderBy("doc_id", "at")
    return found.withColumn("place", F.rank().over(order)).where(settled | (F.col("place") > 1)).select(
        "doc_id", "at", F.coalesce("n", F.lit(1)).alias("n"))


def remove_repeated_passages(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every word that lies in a 20-word window whose words also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    document; windows are judged on the input. Returns doc_id, n_words,
    n_removed and kept_sha256 (of the kept words joined by one space, in
    UTF-8), and with ``with_text`` that text as kept_text. Words are compared
    unchanged. Null and empty texts have no words, texts of fewer than 20 words
    stay whole. Rows without doc_id stay whole and remove nothing; rows that
    repeat a doc_id count as the same document.
    """
    docs = text.id_and_text(docs)
    known = docs.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_SKETCH_BITS, max(20, (size // 9).bit_length()))
    removed = _later_windows(known, bits).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("at", "n")).alias("windows"))

    def keep(batches):
        for batch in batches:
            rows = []
            for value, windows in zip(batch.column("text"), batch.column("windows")):
                words = value.as_buffer().to_pybytes().split() if len(value.as_buffer()) else []
                covered = 0
                kept = words
                if windows.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at, n = (windows.values.field(name).to_numpy() for name in ("at", "n"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + WINDOW_WORDS, -1)
                    stay = np.cumsum(change)[:-1] == 0
                    kept = [word for word, good in zip(words, stay.tolist()) if good]
                    covered = len(words) - len(kept)
                rows.append((len(words), covered, b" ".join(kept)))
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([row[0] for row in rows], pa.int64()),
                "n_removed": pa.array([row[1] for row in rows], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(row[2]).hexdigest() for row in rows], pa.string()),
            }
            if with_text:
                columns["kept_text"] = pa.array([row[2].decode() for row in rows], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    joined = docs.join(removed, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "windows")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return joined.mapInArrow(keep, schema + (", kept_text string" if with_text else ""))
