"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's vector is the sum of the hashed embeddings of the word and of its
first letters, so inflected forms of one stem share most of it. Filters of
widths one to three slide over the whole text, each keeps its strongest
response, and a logistic layer turns the responses into a probability.

The labelled documents are dealt into parts of bounded size. In every round
each part trains the shared network on its own documents, and the changes of
all parts are averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text
from rxledger.llm.labels import labelled_parts
from rxledger.llm.tables import stored

BUCKET_BITS = 15
VECTOR = 16
FILTERS = 6
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5)
ROUNDS = 6
LEAST_STEPS = 400
BATCH = 32
# A part holds about so many texts and bytes of text at most; its words take some 50 MB.
PART_TEXTS = 5000
PART_BYTES = 24_000_000
STEPS = [round(0.05 * k, 2) for k in range(1, 20)]
# Buckets in fewer labelled texts keep a zero vector, so the network can't learn texts by their rare words.
LEAST_TEXTS = 6
PAD = WIDTHS[-1] - 1

_BREAKS = text.separators("letters")
_CODES = text.byte_codes(fold_case=True)


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one for the word, one per prefix), padded after each text.

    Row 0 stands for padding. Also returns each text's first place.
    """
    starts, ends, firsts = text.word_spans(data, offsets, _BREAKS)
    words, _ = text.hash_words(data, offsets, _BREAKS, _CODES)
    hashes = [words]
    for length in PREFIXES:
        total = np.full(len(starts), length, np.uint64)
        for k in range(length):
            at = np.minimum(starts + k, len(data) - 1)
            total = np.where(starts + k < ends, text.mix(total ^ _CODES[data[at]]), total) if len(data) else total
        hashes.append(total)
    counts = np.diff(firsts)
    places = np.arange(len(starts)) + np.repeat(np.arange(len(counts)) * PAD, counts)
    rows = np.zeros((len(starts) + PAD * len(counts), len(hashes)), np.int32)
    for column, values in enumerate(hashes):
        rows[places, column] = (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) | 1
    return rows, firsts[:-1] + np.arange(len(counts)) * PAD


class TextFilters:
    """The network: embeddings, filters by width and place, and the logistic layer."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, VECTOR)).astype(np.float32)
        self.vectors[0] = 0
        self.filters = {w: random.normal(0, 0.4, (w, VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.shift = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32) * np.tile([1, -1], len(WIDTHS) * FILTERS // 2)
        self.bias = 0.0
        self.learned = np.arange(1 << BUCKET_BITS) > 0
        # Adagrad's sums of squared gradients.
        self.seen = {"vectors": np.full(1 << BUCKET_BITS, 1e-3, np.float32), "shift": 1e-3, "weights": 1e-3, "bias": 1e-3}
        self.seen["shift"], self.seen["weights"] = np.full_like(self.shift, 1e-3), np.full_like(self.weights, 1e-3)
        self.seen |= {w: np.full_like(self.filters[w], 1e-3) for w in WIDTHS}

    def start(self, found: np.ndarray, sizes: np.ndarray) -> None:
        """Set each vector's first value to how surely its bucket favours a class: the
        log odds of its texts in standard errors, four of which count as certain.

        ``found`` has the number of texts per class and bucket, ``sizes`` per class."""
        clean, toxic = (found + 0.5) / (sizes[:, None] + 1)
        error = np.sqrt((1 / (found + 0.5)).sum(axis=0))
        self.vectors[:, 0] = np.clip(np.log(toxic / clean) / error / 4, -1, 1)
        self.learned &= found.sum(axis=0) >= LEAST_TEXTS
        self.vectors[~self.learned] = 0

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 0, rate: float = 0.05) -> None:
        """One round of Adagrad on the logistic loss, over few texts more often. ``texts`` are padded rows of ``word_buckets``."""
        random = np.random.default_rng(seed)
        for _ in range(max(1, LEAST_STEPS * BATCH // len(texts) // ROUNDS)):
            order = random.permutation(len(texts))
            for begin in range(0, len(order), BATCH):
                chosen = order[begin : begin + BATCH]
                rows = np.concatenate([texts[i] for i in chosen] + [np.zeros_like(texts[0][:PAD])])
                sizes = np.array([len(texts[i]) for i in chosen])
                self._step(rows, np.concatenate([[0], np.cumsum(sizes)[:-1]]), labels[chosen], self.seen, rate)

    def state(self) -> np.ndarray:
        """All that training changes, in one row: what belongs to the buckets comes first."""
        parts = [self.vectors, self.seen["vectors"], *self.filters.values(), *[self.seen[w] for w in WIDTHS]]
        parts += [self.shift, self.seen["shift"], self.weights, self.seen["weights"], self.bias, self.seen["bias"]]
        return np.concatenate([np.ravel(part) for part in parts]).astype(np.float32)

    def set_state(self, state: np.ndarray) -> None:
        """The reverse of ``state``."""
        def take(like) -> np.ndarray:
            nonlocal state
            part, state = state[: np.size(like)], state[np.size(like) :]
            return part.reshape(np.shape(like)).copy()

        self.vectors, self.seen["vectors"] = take(self.vectors), take(self.seen["vectors"])
        self.filters = {w: take(self.filters[w]) for w in WIDTHS}
        self.seen |= {w: take(self.seen[w]) for w in WIDTHS}
        for name in ("shift", "weights", "bias"):
            setattr(self, name, take(getattr(self, name)))
            self.seen[name] = take(self.seen[name])

    def _step(self, rows, begins, labels, seen, rate) -> None:
        vectors = self.vectors[rows].sum(axis=1)
        count = len(rows) - PAD
        texts = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, count)))
        pooled, places = [], []
        for w in WIDTHS:
            response = sum(vectors[j : count + j] @ self.filters[w][j] for j in range(w))
            response[rows[:count, 0] == 0] = 0
            most = np.maximum.reduceat(response, begins, axis=0)
            at = np.where(response == most[texts], np.arange(count)[:, None], count)
            pooled.append(most)
            places.append(np.minimum.reduceat(at, begins, axis=0))
        pooled = np.concatenate(pooled, axis=1) + self.shift
        active = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30))) - labels
        error = (error / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights * (pooled > 0)

        def move(name: str, gradient) -> None:
            seen[name] = seen[name] + gradient * gradient
            setattr(self, name, getattr(self, name) - rate * gradient / np.sqrt(seen[name]))

        touched, changes = [], []
        for k, w in enumerate(WIDTHS):
            part, at = back[:, k * FILTERS : (k + 1) * FILTERS], places[k]
            gradient = np.zeros_like(self.filters[w])
            for j in range(w):
                near = vectors[at + j]
                gradient[j] = np.einsum("tfv,tf->vf", near, part)
                change = part[:, :, None] * self.filters[w][j].T[None]
                for column in range(rows.shape[1]):
                    touched.append(rows[at + j, column].ravel())
                    changes.append(change.reshape(-1, VECTOR))
            seen[w] += gradient * gradient
            self.filters[w] = self.filters[w] - rate * gradient / np.sqrt(seen[w])
        ids, where = np.unique(np.concatenate(touched), return_inverse=True)
        total = np.zeros((len(ids), VECTOR), np.float32)
        np.add.at(total, where, np.concatenate(changes))
        total[~self.learned[ids]] = 0
        seen["vectors"][ids] += (total * total).mean(axis=1)
        self.vectors[ids] -= rate * total / np.sqrt(seen["vectors"][ids])[:, None]
        move("shift", back.sum(axis=0))
        move("weights", active.T @ error)
        move("bias", error.sum())

    def tables(self) -> np.ndarray:
        """Every embedding row's response to every filter place, side by side."""
        return np.concatenate([self.vectors @ self.filters[w][j] for w in WIDTHS for j in range(w)], axis=1)

    def scores(self, tables: np.ndarray, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every text."""
        responses = tables[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            responses += tables[rows[:, column]]
        pooled, column = [], 0
        for w in WIDTHS:
            total = np.zeros((len(rows), FILTERS), np.float32)
            for j in range(w):
                total[: len(rows) - j] += responses[j:, column : column + FILTERS]
                column += FILTERS
            total[rows[:, 0] == 0] = 0
            pooled.append(np.maximum.reduceat(total, begins, axis=0))
        active = np.maximum(np.concatenate(pooled, axis=1) + self.shift, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30)))


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one part after the other; those of a part follow each other."""
    held = []
    for batch in batches:
        parts = batch.column("part").to_numpy()
        begins = np.flatnonzero(np.diff(parts, prepend=-1))
        for begin, end in zip(begins, np.append(begins[1:], len(parts))):
            if held and held[0].column("part")[0].as_py() != parts[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _train(network: TextFilters, examples: DataFrame) -> None:
    """Fit ``network`` to all ``examples`` (part, place, label, rows), every part on its own in each round.

    ``examples`` are read anew in each round, and a part's rows stand in one file, so only the changes are shuffled.
    """
    context = examples.sparkSession.sparkContext
    buckets = examples.select("label", F.explode(F.array_distinct("rows")).alias("bucket")).groupBy("bucket").agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).toPandas().to_numpy()
    found = np.zeros((2, 1 << BUCKET_BITS))
    found[:, buckets[:, 0]] = buckets[:, 1:].T
    sizes = dict(examples.groupBy("label").count().collect())
    network.start(found, np.array([sizes.get(0, 0), sizes.get(1, 0)]))

    for number in range(ROUNDS):
        shared = context.broadcast(network)

        def changes(batches):
            total = 0
            for part in _whole_parts(batches):
                own = copy.deepcopy(shared.value)
                part = part.sort_by([("place", "ascending"), ("label", "ascending")])
                before = own.state()
                own.fit([np.asarray(row.values).reshape(-1, 1 + len(PREFIXES)) for row in part.column("rows")],
                        part.column("label").to_numpy(), number)
                change = own.state() - before
                touched = change[own.vectors.size :][: 1 << BUCKET_BITS] != 0
                total = total + np.concatenate([change, touched, [1]]).astype(np.float32)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["change"])

        # A few sums reach the driver, however many parts there are.
        total = examples.mapInArrow(changes, "change binary").rdd.map(
            lambda row: np.frombuffer(row.change, np.float32)).treeReduce(np.add)
        change, touched, parts = np.split(total, [-1 - (1 << BUCKET_BITS), -1])
        # A bucket's change is averaged over the parts that have it.
        touched = np.maximum(touched, 1)
        shares = np.full(len(change), parts[0])
        shares[: network.vectors.size] = np.repeat(touched, VECTOR)
        shares[network.vectors.size :][: len(touched)] = touched
        network.set_state(network.state() + change / shares)
        shared.unpersist()


def language_thresholds(scored: DataFrame) -> dict[str, float]:
    """Per language, the score that separates the classes with the fewest errors, each class weighing the same.

    ``scored`` has lang, label and score. Languages with fewer than ten documents of a class share 0.5.
    """
    reached = F.array(*[F.count_if(F.col("score") >= step) for step in STEPS])
    classes = {(row.lang, row.label): row for row in scored.groupBy("lang", "label").agg(
        F.count("*").alias("size"), reached.alias("reached")).collect()}
    result = {}
    for language in {language for language, _ in classes}:
        clean, toxic = classes.get((language, 0)), classes.get((language, 1))
        if not clean or not toxic or min(clean.size, toxic.size) < 10:
            continue
        errors = 1 - np.array(toxic.reached) / toxic.size + np.array(clean.reached) / clean.size
        best = np.flatnonzero(np.isclose(errors, min(errors)))
        result[language] = STEPS[best[len(best) // 2]]
    return result


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity.

    ``labels`` (doc_id, toxic) marks some documents. The network learns from
    all of them outside the held-out fifth; one in five of these only calibrates
    the thresholds. Returns doc_id, score (0 to 1,
    higher is likelier toxic) and flagged: whether the score reaches its
    language's threshold. The score sees only the text. Null and empty texts
    get the score of a text without words. Without any labels of both classes
    every score is next to 0.
    """

    names = ["part", "place", "lang", "label"]

    def encode(batches):
        for batch in batches:
            for first, last, data, offsets in text.blocks(batch.column("text")):
                rows, begins = word_buckets(data, offsets)
                sizes = np.append(begins, len(rows)).astype(np.int32) * rows.shape[1]
                kept = [batch.column(name).slice(first, last - first) for name in names]
                rows = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(rows.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*kept, rows], names=[*names, "rows"])

    known = labelled_parts(docs, labels, "toxic", PART_TEXTS, PART_BYTES).select(
        "part", F.xxhash64("doc_id", "text").alias("place"), "lang", "label", "text")
    known = stored(
        known.mapInArrow(encode, "part int, place long, lang string, label int, rows array<int>"), "labelled-words")
    calibrates = F.pmod("place", F.lit(5)) == 0
    classes = known.where(~calibrates).select("label").distinct().count()
    network, thresholds = TextFilters(), {}
    if classes == 2:
        _train(network, known.where(~calibrates).select("part", "place", "label", "rows"))
    else:
        network.weights[:] = 0
        network.bias = -np.inf
    model = docs.sparkSession.sparkContext.broadcast((network, network.tables()))

    def calibrate(batches):
        network, tables = model.value
        for batch in batches:
            rows = [np.asarray(row.values).reshape(-1, 1 + len(PREFIXES)) for row in batch.column("rows")]
            scores = [float(network.scores(tables, row, np.array([0]))[0]) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("label"), pa.array(scores, pa.float64())], names=["lang", "label", "score"])

    if classes == 2:
        thresholds = language_thresholds(known.where(calibrates).select("lang", "label", "rows").mapInArrow(
            calibrate, "lang string, label int, score double"))

    def score(batches):
        network, tables = model.value
        for batch in batches:
            for first, last, data, offsets in text.blocks(batch.column("text"), 1 << 19):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), batch.column("lang").slice(first, last - first),
                     pa.array(network.scores(tables, *word_buckets(data, offsets)).astype(np.float64))],
                    names=["doc_id", "lang", "score"],
                )

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    scored = whole.mapInArrow(score, "doc_id long, lang string, score double")
    threshold = F.lit(0.5)
    for language, value in thresholds.items():
        threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).alias("flagged"))
