"""Document quality from attention-based multiple-instance learning.

Only whole documents are labelled, but a document is good or bad by some of
its passages. Every passage of 64 words is described by its characters and
words and encoded by a hidden layer; a gated attention layer, learned from the
document labels, weighs the passages; and the weighted mean of the encodings
gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import text
from rxledger.llm.labels import class_odds, labelled_sample

PASSAGE_WORDS = 64
HIDDEN = 16
GATES = 8
STEPS = 200
SAMPLE_PER_CLASS = 2500
# Character groups whose shares describe a passage; letters and other characters make up the rest.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", ";:", "!?", "'\"`", "()[]{}", "#*$%&", "|", "<>",
          "-_/\\", "@+=~^")
FEATURES = len(GROUPS) + 6

_BREAKS = text.separators()
_CODES = text.byte_codes(fold_case=True)
_GROUP_OF = np.zeros(256, np.int64)
for _number, _group in enumerate(GROUPS):
    _GROUP_OF[np.frombuffer(_group.encode(), np.uint8)] = _number + 1
_GROUP_OF[128:] = len(GROUPS) + 1


def describe_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature row per passage of every text, and each text's number of passages.

    A text without words is one passage of zeros.
    """
    starts, ends, firsts = text.word_spans(data, offsets, _BREAKS)
    words, _ = text.hash_words(data, offsets, _BREAKS, _CODES)
    counts = np.diff(firsts)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    base = np.concatenate([[0], np.cumsum(passages)])
    total = int(base[-1])
    features = np.zeros((total, FEATURES), np.float32)
    if not len(words):
        return features, passages
    owner = np.repeat(np.arange(len(counts)), counts)
    passage = base[owner] + (np.arange(len(words)) - firsts[owner]) // PASSAGE_WORDS
    size = np.maximum(1, np.bincount(passage, minlength=total))
    groups = len(GROUPS) + 2
    # Characters before a word belong to its passage, so line breaks and spaces count too.
    spans = np.diff(np.concatenate([[0], ends]))
    where = np.repeat(passage, spans)
    shares = np.bincount(where * groups + _GROUP_OF[data[: ends[-1]]], minlength=total * groups).reshape(total, groups)
    features[:, : groups - 1] = np.sqrt(shares[:, 1:] / np.maximum(1, shares.sum(axis=1, keepdims=True)))
    marked = np.unique((passage.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    features[:, groups - 1] = np.bincount((marked >> np.uint64(40)).astype(np.int64), minlength=total) / size
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
    features[:, groups] = np.bincount(passage[same], minlength=total) / size
    features[:, groups + 1] = np.bincount(passage, ends - starts, minlength=total) / size / 10
    features[:, groups + 2] = np.log1p(size) / 5
    features[:, groups + 3] = 1
    return features, passages


class PassageAttention:
    """Encoder, gated attention and logistic layer, trained by Adam on whole documents."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
        self.weights = {
            "encode": draw(FEATURES, HIDDEN), "attend": draw(HIDDEN, GATES), "gate": draw(HIDDEN, GATES),
            "mix": np.zeros(GATES), "score": draw(HIDDEN), "bias": np.zeros(1),
        }

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' values; ``attention`` sums to one over each document's passages."""
        w = self.weights
        begins = np.cumsum(counts) - counts
        hidden = np.tanh(features @ w["encode"])
        content, gate = np.tanh(hidden @ w["attend"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        logits = (content * gate) @ w["mix"]
        power = np.exp(logits - np.repeat(np.maximum.reduceat(logits, begins), counts))
        attention = power / np.repeat(np.add.reduceat(power, begins), counts)
        pooled = np.add.reduceat(hidden * attention[:, None], begins)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["bias"], -30, 30)))
        return {"hidden": hidden, "content": content, "gate": gate, "attention": attention, "pooled": pooled,
                "score": score}

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> None:
        """Full passes over the sample."""
        w = self.weights
        first = {name: np.zeros_like(value) for name, value in w.items()}
        second = {name: np.zeros_like(value) for name, value in w.items()}
        begins = np.cumsum(counts) - counts
        for step in range(1, steps + 1):
            at = self.forward(features, counts)
            error = (at["score"] - labels) / len(labels)
            to_pooled = np.repeat(error[:, None] * w["score"], counts, axis=0)
            pull = (to_pooled * at["hidden"]).sum(axis=1)
            mean = np.repeat(np.add.reduceat(pull * at["attention"], begins), counts)
            to_logit = at["attention"] * (pull - mean)
            to_product = to_logit[:, None] * w["mix"]
            to_content = to_product * at["gate"] * (1 - at["content"] ** 2)
            to_gate = to_product * at["content"] * at["gate"] * (1 - at["gate"])
            to_hidden = to_pooled * at["attention"][:, None] + to_content @ w["attend"].T + to_gate @ w["gate"].T
            gradients = {
                "encode": features.T @ (to_hidden * (1 - at["hidden"] ** 2)) + 1e-5 * w["encode"],
                "attend": at["hidden"].T @ to_content, "gate": at["hidden"].T @ to_gate,
                "mix": (at["content"] * at["gate"]).T @ to_logit,
                "score": at["pooled"].T @ error + 1e-5 * w["score"], "bias": np.array([error.sum()]),
            }
            for name, gradient in gradients.items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient**2
                scale = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                w[name] = w[name] - 0.03 * first[name] / (1 - 0.9**step) / scale


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text for quality.

    ``labels`` (doc_id, quality) marks some documents. The network is fitted on
    up to ``per_class`` documents of each class outside the held-out fifth.
    Returns doc_id, score (0 to 1, higher is likelier good), n_passages and
    top_passage, the number from 0 of the passage with the most attention. The
    score sees only the text. Null, empty and blank texts are one empty passage.
    Without labels of both classes every score is next to 0.
    """

    def encode(batches):
        for batch in batches:
            for first, last, data, offsets in text.blocks(batch.column("text")):
                features, counts = describe_passages(data, offsets)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * FEATURES
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features.ravel(), pa.float32()))],
                    names=["label", "features"],
                )

    sample = labelled_sample(docs, labels, "quality", per_class)
    sample = sample.select("label", "text").mapInArrow(encode, "label int, features array<float>").toArrow()
    truth = sample.column("label").to_numpy()
    network = PassageAttention()
    if len(np.unique(truth)) == 2:
        rows = [value.values.to_numpy().reshape(-1, FEATURES) for value in sample.column("features")]
        network.fit(np.concatenate(rows), np.array(list(map(len, rows))), truth)
        network.weights["bias"] += np.log(class_odds(labels, "quality") * (truth == 0).sum() / (truth == 1).sum())
    else:
        network.weights["score"][:] = 0
        network.weights["bias"][:] = -np.inf
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            for first, last, data, offsets in text.blocks(batch.column("text")):
                features, counts = describe_passages(data, offsets)
                at = model.value.forward(features, counts)
                begins = np.cumsum(counts) - counts
                most = np.repeat(np.maximum.reduceat(at["attention"], begins), counts)
                places = np.where(at["attention"] == most, np.arange(len(features)), len(features))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(at["score"], pa.float64()),
                     pa.array(counts, pa.int32()), pa.array(np.minimum.reduceat(places, begins) - begins, pa.int32())],
                    names=["doc_id", "score", "n_passages", "top_passage"],
                )

    return text.id_and_text(docs).mapInArrow(score, "doc_id long, score double, n_passages int, top_passage int")
