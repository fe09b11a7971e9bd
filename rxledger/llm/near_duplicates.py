"""Near-duplicate documents by min-max hashing of word shingles.

A document's set holds its distinct runs of five words, ASCII letters
lower-cased; a shorter text is one run. Each random permutation of the runs
gives two signature values, its minimum and its maximum, so a signature needs
half the hash evaluations of plain MinHash and estimates similarity without
bias and with lower variance. Bands of two permutations (four values) bring
likely pairs together, and full sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text
from rxledger.llm.tables import components, stored

SHINGLE_WORDS = 5
BANDS = 32
BLOCK_MEMBERS = 1024

_BREAKS = text.separators()
_CODES = text.byte_codes(fold_case=True)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for first, last, data, offsets in text.blocks(column):
        words, starts = text.hash_words(data, offsets, _BREAKS, _CODES)
        runs = text.hash_runs(words, SHINGLE_WORDS)
        for row in range(last - first):
            begin, end = starts[row], starts[row + 1]
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(runs[begin : end - SHINGLE_WORDS + 1])
            elif end > begin:
                yield text.hash_runs(words[begin:end], int(end - begin), seed=int(end - begin))
            else:
                yield np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band from the minima and maxima of two permutations."""
    seeds = text.mix(np.arange(1, 4 * bands + 1, dtype=np.uint64))
    factors, shifts = seeds[: 2 * bands] | np.uint64(1), seeds[2 * bands :]
    low = np.full(2 * bands, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(2 * bands, np.uint64)
    for begin in range(0, len(shingles), 2048):
        part = shingles[None, begin : begin + 2048] * factors[:, None]
        part ^= shifts[:, None]
        np.minimum(low, part.min(axis=1), out=low)
        np.maximum(high, part.max(axis=1), out=high)
    keys = text.mix(low[:bands] + np.arange(bands, dtype=np.uint64))
    for values in (high[:bands], low[bands:], high[bands:]):
        keys = text.mix(keys ^ values)
    return keys


def signatures(docs: DataFrame, bands: int = BANDS) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of the set, and its band keys."""

    def sign(batches):
        for batch in batches:
            rows = {"n_shingles": [], "digest_a": [], "digest_b": [], "bands": []}
            for shingles in shingle_sets(batch.column("text")):
                rows["n_shingles"].append(len(shingles))
                rows["digest_a"].append(int(text.mix(shingles).sum().view(np.int64)))
                rows["digest_b"].append(int(text.mix(~shingles).sum().view(np.int64)))
                rows["bands"].append(band_keys(shingles, bands).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(rows[k], pa.int64()) for k in ("n_shingles", "digest_a", "digest_b")),
                    pa.array(rows["bands"], pa.list_(pa.int64())),
                ],
                names=["doc_id", *rows],
            )

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"
    return text.id_and_text(docs).mapInArrow(sign, schema)


def _full_sets(docs: DataFrame) -> DataFrame:
    """Per document: class_id (its doc_id) and the whole shingle set."""

    def sets(batches):
        for batch in batches:
            ids, start, rows = batch.column("doc_id"), 0, []
            for shingles in shingle_sets(batch.column("text")):
                rows.append(shingles.view(np.int64))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(start, 500), pa.array(rows, pa.list_(pa.int64()))], names=["class_id", "shingles"]
                    )
                    start, rows = start + 500, []
            yield pa.RecordBatch.from_arrays(
                [ids.slice(start), pa.array(rows, pa.list_(pa.int64()))], names=["class_id", "shingles"]
            )

    return docs.mapInArrow(sets, "class_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    joined = (
        pairs.join(sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(F.least(F.size("left"), F.size("right")) * 100 >= F.greatest(F.size("left"), F.size("right")) * percent)
    )
    shared = joined.select("a", "b", F.size(F.array_intersect("left", "right")).alias("n"),
                           (F.size("left") + F.size("right")).alias("total"))
    return shared.where((100 + percent) * F.col("n") >= percent * F.col("total")).select("a", "b")


def _across_components(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one bucket and different components whose sets may be similar enough.

    ``placed`` has band, class_id, component and bands. A bucket is dealt into
    blocks of about a thousand members, and a task compares two blocks in
    memory, so no pairs are emitted but those found. Two classes are compared in the
    first band that they share only. Sets travel as 32-bit hashes; what passes
    is confirmed on the full ones.
    """
    sizes = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"),
    ).where("low < high").select("band", "blocks")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    narrow = sets.select("class_id", F.transform("shingles", lambda h: F.hash(h)).alias("shingles"))
    members = placed.join(sizes, "band").withColumn("own", own).select("*", other.alias("other")).select(
        "band", "class_id", "component", "bands", "own",
        F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
    ).join(narrow, "class_id")

    def compare(key, table):
        x, y = key[1].as_py(), key[2].as_py()
        ids, groups, own = (table.column(name).to_numpy() for name in ("class_id", "component", "own"))
        shingles = [np.sort(value.values.to_numpy()) for value in table.column("shingles")]
        counts = np.array(list(map(len, shingles)))
        bands = np.array(table.column("bands").to_pylist())
        band = int(np.flatnonzero(bands[0] == key[0].as_py())[0])
        found = []
        for i in range(len(ids)):
            rest = groups[i + 1 :] != groups[i]
            rest &= np.minimum(counts[i + 1 :], counts[i]) * 100 >= np.maximum(counts[i + 1 :], counts[i]) * percent
            if x != y:
                rest &= own[i + 1 :] != own[i]
            near = np.flatnonzero(rest) + i + 1
            near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
            if not len(near):
                continue
            values = np.concatenate([shingles[k] for k in near])
            at = np.minimum(np.searchsorted(shingles[i], values), counts[i] - 1)
            edges = np.concatenate([[0], np.cumsum(counts[near])[:-1]])
            shared = np.add.reduceat((shingles[i][at] == values).astype(np.int64), edges)
            for k in near[(100 + percent) * shared >= percent * (counts[i] + counts[near])]:
                found.append((min(ids[i], ids[k]), max(ids[i], ids[k])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return members.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75, bands: int = BANDS) -> DataFrame:
    """Group documents linked by ``100 * shared shingles >= percent * union``.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (true for that
    document). Documents without words are linked with nothing. A row without
    doc_id is linked with nothing either: component_id is null and kept true.
    Repeated rows get equal results. Other columns are ignored.

    Documents with equal sets form one class, and only classes are compared.
    Within a bucket of classes that share a band, every member is first
    compared with the smallest one, so a large group of copies costs one
    comparison per member. Members of one bucket that are then still in
    different components are compared with each other in blocks, so no link is
    lost. With 32 bands, two documents at exactly 0.75 share no band about once
    in 200,000 pairs.
    """
    signed = stored(signatures(docs, bands), "signatures")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*digest)
        .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class_id")),
        "classes",
    )
    keyed = classes.select("class_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("class_id").alias("pivot"), F.max("class_id").alias("high"))
    members = stored(keyed.join(shared.where("pivot < high").select("band", "pivot"), "band"), "buckets")
    wanted = members.select(F.col("class_id").alias("doc_id")).distinct()
    sets = stored(_full_sets(text.id_and_text(docs).join(wanted, "doc_id")).dropDuplicates(["class_id"]), "shingles")

    pairs = members.where("pivot < class_id").select(F.col("pivot").alias("a"), F.col("class_id").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")
    placed = _located(members.select("band", "class_id"), components(links)).join(
        classes.select("class_id", "bands"), "class_id"
    )
    more = stored(_across_components(placed, sets, percent).distinct(), "pairs")
    links = links.unionByName(stored(_confirmed(more, sets, percent), "links"))
    located = _located(classes.select(*digest, "class_id"), components(links)).withColumnRenamed(
        "component", "component_id"
    )
    return signed.join(located.drop("class_id"), digest, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _located(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each class's component, itself if it has no links."""
    return classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        *classes.columns, F.coalesce("component", "class_id").alias("component")
    )
