"""Words and their hashes for Arrow batches of texts, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, unless a caller names other separators. All
functions work on UTF-8 bytes, so no text is decoded in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = "[\\x20\\x09-\\x0D]+"
BLOCK_BYTES = 2 << 20
# Unicode white space, as tokenizer patterns understand it; a part of a character class.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null and blank texts."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAK)
    return F.array_remove(parts, "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read, a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def separators(keep: str | None = None) -> np.ndarray:
    """Table of the 256 byte values, true for those between words.

    By default white space separates. With ``keep="letters"`` everything but
    ASCII letters and the bytes of non-ASCII characters does.
    """
    table = np.zeros(256, bool)
    if keep == "letters":
        table[:128] = True
        table[65:91] = table[97:123] = False
    else:
        table[[32, 9, 10, 11, 12, 13]] = True
    return table


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte value; A-Z share those of a-z when folding."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of whole texts of about ``max_bytes``.

    Yields first row, row after the last, the bytes and each text's offsets in
    them. A longer text makes a block of its own.
    """
    column = column.cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each text's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word."""
    starts, ends, firsts = word_spans(data, offsets, breaks)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    powers = np.full(len(data), _FACTOR, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    terms = codes[data]
    terms *= powers
    terms[breaks[data]] = 0
    sums = np.add.reduceat(terms, starts)
    shifts = np.full(len(data), _INVERSE, np.uint64)
    shifts[0] = 1
    np.multiply.accumulate(shifts, out=shifts)
    return mix(sums * shifts[starts] + (ends - starts).astype(np.uint64)), firsts


def hash_runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every run of ``length`` consecutive word hashes, by its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor = mix(np.array([seed * 2 + 1], np.uint64) * _FACTOR)[0] | np.uint64(1)
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= factor
        total += hashes[k : k + count]
    return mix(total)
