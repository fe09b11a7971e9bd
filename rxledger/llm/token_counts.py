"""Token counts of whole texts, without returning the tokens.

Texts are cut where no token can span the cut: between a character and the
white space after it. The library encodes the distinct pieces in batches of
about equal bytes, and only lengths leave the function.
"""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text

BATCH_BYTES = 1 << 18
CACHED_PIECES = 1_000_000

_PIECE = re.compile(f"[{text.WHITE_SPACE}]*[^{text.WHITE_SPACE}]+|[{text.WHITE_SPACE}]+")


class PieceLengths(dict):
    """Token counts of text pieces, encoded by the library in byte-balanced batches."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()

    def learn(self, pieces: set[str]) -> None:
        """Count the tokens of all ``pieces``."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece) + 16
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.library.encode_batch_fast(batch, add_special_tokens=False)
        self.update(zip(batch, map(len, encoded)))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        cut = [_PIECE.findall(value) for value in texts]
        new = set()
        for pieces in cut:
            new.update(pieces)
        self.learn(new.difference(self))
        return [sum(map(self.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=1)
def piece_lengths(vocabulary: str) -> PieceLengths:
    """One table per worker process, so its memory serves all its tasks."""
    return PieceLengths(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str | None = None, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). Null and empty texts have none. Special tokens inside a
    text count as such; none are added. ``vocabulary_file`` defaults to
    byte_bpe_50k.json in the folder named by TOKENIZER_DIR; only the caller's
    process reads it. Its splitting rule must never join a character with white
    space that follows it, as holds for byte-level vocabularies.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        lengths = piece_lengths(vocabulary.value)
        for batch in batches:
            for first, last, _, offsets in text.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(offsets[1:] - offsets[:-1], pa.int64()),
                        pa.array(
                            lengths.count(batch.column("text").slice(first, last - first).to_pylist()), pa.int64()
                        ),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    counted = text.id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
