"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Words are merged in a contiguous array of adjacent ranks: part boundaries and
the rank of every neighbouring pair lie side by side, the smallest rank is
found by a scan, its boundary is deleted, and the two ranks beside it are
looked up anew. For short words this beats any heap or linked list.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm import text

CACHED_WORDS = 100_000
LONG_WORD = 400

_NO_PAIR = 1 << 62
_SHIFT = 20
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
# Python's str.split() breaks at these four control characters, Unicode white space does not hold them.
_NOT_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")
_CHUNK = re.compile(f"[^{text.WHITE_SPACE}]+")


def merge_ranks(parts: list[int], pairs: dict[int, int]) -> list[int]:
    """Merge token ids by rank until no neighbouring pair has one.

    ``pairs`` maps two ids packed in one integer to the rank and merged id,
    packed likewise.
    """
    rank = pairs.get
    ranks = [rank(a << _SHIFT | b, _NO_PAIR) for a, b in zip(parts, parts[1:])]
    while ranks:
        best = min(ranks)
        if best == _NO_PAIR:
            break
        at = ranks.index(best)
        parts[at] = best & ((1 << _SHIFT) - 1)
        del parts[at + 1], ranks[at]
        if at:
            ranks[at - 1] = rank(parts[at - 1] << _SHIFT | parts[at], _NO_PAIR)
        if at < len(ranks):
            ranks[at] = rank(parts[at] << _SHIFT | parts[at + 1], _NO_PAIR)
    return parts


class Remembered(dict):
    """Results of ``find`` for the keys asked for lately.

    After ``CACHED_WORDS`` new keys the older half of the memory goes, so a key
    stays as long as it comes up now and then. Long keys are not kept.
    """

    def __init__(self, find):
        self.find, self.older = find, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordEncoder:
    """Encodes whole texts to token ids.

    Splitting into words and normalising follow the vocabulary file. The ids of
    recent runs of non-space characters, and of the words in them, are
    remembered as packed 32-bit integers.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        model = json.loads(vocabulary)["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.names = {i: token for token, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.pairs = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.pairs[self.ids[left] << _SHIFT | self.ids[right]] = rank << _SHIFT | self.ids[left + right]
        special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.numbers = {i: str(i) for i in self.names}
        self.pieces, self.chunks = Remembered(self._piece), Remembered(self._chunk)

    def _piece(self, piece: str) -> bytes:
        if len(piece) > LONG_WORD:  # a scan per merge would grow with the square of the length
            return array("i", [token.id for token in self.library.model.tokenize(piece)]).tobytes()
        symbols = [*piece[:-1], piece[-1] + self.suffix]
        return array("i", merge_ranks([self.ids[s] for s in symbols], self.pairs)).tobytes()

    def _ids(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isprintable():
            pieces = _PLAIN_PIECES.findall(chunk.lower())
        else:
            chunk = self.library.normalizer.normalize_str(chunk)
            pieces = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(chunk)]
        return b"".join([self.pieces[piece] for piece in pieces])

    def _chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self.special_pattern.split(chunk) if self.special_pattern and "<" in chunk else [chunk]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif part:
                ids.append(self._ids(part))
        return b"".join(ids)

    def encode(self, value: str) -> tuple[array, str]:
        """Token ids of a whole text, and the same joined by spaces."""
        if any(c in value for c in _NOT_SPACES):
            chunks = _CHUNK.findall(value)
        else:
            chunks = value.split()
        known = self.chunks
        ids = array("i", b"".join([known[chunk] for chunk in chunks]))
        return ids, " ".join([self.numbers[i] for i in ids])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: their tokens joined by spaces."""
        return " ".join([self.names[i] for i in ids])


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, so its memory serves all its tasks."""
    return WordEncoder(vocabulary)


def _shared_vocabulary(docs: DataFrame, vocabulary_file: str | None):
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Turn the column ``ids`` back into text: doc_id and decoded, null where ids is null."""
    vocabulary = _shared_vocabulary(encoded, vocabulary_file)

    def texts(batches):
        words = encoder(vocabulary.value)
        for batch in batches:
            found = [None if ids is None else words.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "decoded": pa.array(found, pa.string())})

    return encoded.select(encoded["doc_id"].cast("long").alias("doc_id"), "ids").mapInArrow(
        texts, "doc_id long, decoded string")


def encode_and_decode(docs: DataFrame, vocabulary_file: str | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text to token ids and decode them again.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 (lower-case hex of
    the decimal ids joined by one space, and of the decoded text). ``also`` may
    name "ids" and "decoded" to get these themselves. Null and empty texts have no
    tokens. Special tokens inside a text count as such. ``vocabulary_file``
    defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR; only
    the caller's process reads it.
    """
    vocabulary = _shared_vocabulary(docs, vocabulary_file)

    def encode(batches):
        words = encoder(vocabulary.value)
        for batch in batches:
            for first, last, *_ in text.blocks(batch.column("text")):
                rows, digests, decoded = [], [], []
                for value in batch.column("text").slice(first, last - first).to_pylist():
                    ids, numbers = words.encode(value)
                    value = words.decode(ids)
                    rows.append(ids)
                    digests.append([hashlib.sha256(x.encode()).hexdigest() for x in (numbers, value)])
                    decoded.append(value if "decoded" in also else None)
                ends = np.cumsum([0, *map(len, rows)])
                columns = {
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n_tokens": pa.array(np.diff(ends), pa.int64()),
                    "ids_sha256": pa.array([x[0] for x in digests], pa.string()),
                    "decoded_sha256": pa.array([x[1] for x in digests], pa.string()),
                }
                if "ids" in also:
                    ids = np.frombuffer(b"".join(rows), np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                if "decoded" in also:
                    columns["decoded"] = pa.array(decoded, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    kinds = {"ids": ", ids array<int>", "decoded": ", decoded string"}
    schema += "".join(kind for name, kind in kinds.items() if name in also)
    return text.id_and_text(docs).mapInArrow(encode, schema)
