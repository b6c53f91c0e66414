"""Quality of whole texts, learned from labels of texts by attention over their passages.

A label says that a text is good or bad, not which part of it.  So a text is a bag of passages.  Each
passage is described by its characters, words and repetitions and encoded by a learned layer.  A gated
attention (a tanh and a sigmoid layer, multiplied) weighs the passages, and the weighted mean of their
encodings gives the text's score.  All layers are learned together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import find_words, mix, text_slices

#: Words of a passage.
PASSAGE = 64
_BYTES, _WORDS = 128, 128
FEATURES = _BYTES + _WORDS + 3


def _shares(passage: np.ndarray, kind: np.ndarray, passages: int, kinds: int) -> np.ndarray:
    """The square root of each kind's share of a passage; smaller in short passages, where it says less."""
    counts = np.bincount(passage * kinds + kind, minlength=passages * kinds).reshape(passages, kinds)
    return np.sqrt(counts / (counts.sum(1, keepdims=True) + 10))


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and where each text's begin; a text without words is one of zeros."""
    words = find_words(texts, lower=False)
    count = np.diff(words.first)
    passages = np.maximum(-(-count // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(len(words.start)) - words.first[:-1][words.text_index]
    passage = first[:-1][words.text_index] + place // PASSAGE
    sizes = words.end - words.start
    inside = np.repeat(words.start - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    signs = _shares(np.repeat(passage, sizes), np.minimum(words.data[inside], _BYTES - 1), first[-1], _BYTES)
    names = _shares(passage, (mix(words.hashes) % np.uint64(_WORDS)).astype(np.int64), first[-1], _WORDS)
    own = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    length = np.bincount(passage, sizes, first[-1]) / own

    def repeated(hashes: np.ndarray) -> np.ndarray:
        """The share of a passage's words that its text has had before."""
        in_text = mix(hashes + words.text_index.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        new = np.zeros(len(hashes), bool)
        new[np.unique(in_text, return_index=True)[1]] = True
        return np.bincount(passage, ~new, first[-1]) / own

    pairs = words.hashes * np.uint64(3) + np.append(words.hashes[1:], np.uint64(0))[: len(words.hashes)]
    features = np.column_stack([signs, names, np.log1p(length), repeated(words.hashes), repeated(pairs)])
    return features.astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """mean and scale of the features; weights of the encoding, the two attention layers and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def _run(self, given: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        encoded = np.tanh(given @ w["encode"] + w["encode0"])
        opinion, gate = np.tanh(encoded @ w["opinion"]), _sigmoid(encoded @ w["gate"])
        notice = (opinion * gate) @ w["notice"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        notice = np.exp(notice - np.maximum.reduceat(notice, first[:-1])[bag])
        attention = notice / np.add.reduceat(notice, first[:-1])[bag]
        text = np.add.reduceat(attention[:, None] * encoded, first[:-1])
        return {"encoded": encoded, "opinion": opinion, "gate": gate, "bag": bag,
                "attention": attention, "text": text, "score": _sigmoid(text @ w["score"] + w["score0"])}

    def score(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score and each passage's attention."""
        found = self._run(self.scaled(features), first)
        return found["score"], found["attention"]

    def gradients(self, given: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss by each weight, for features that are already scaled."""
        w, r = self.weights, self._run(given, first)
        off = (r["score"] - labels) / len(labels)
        d_text = off[:, None] * w["score"]
        by_passage = d_text[r["bag"]]
        gain = (by_passage * r["encoded"]).sum(1)
        d_notice = r["attention"] * (gain - np.add.reduceat(r["attention"] * gain, first[:-1])[r["bag"]])
        d_opinion = d_notice[:, None] * w["notice"] * r["gate"] * (1 - r["opinion"] ** 2)
        d_gate = d_notice[:, None] * w["notice"] * r["opinion"] * r["gate"] * (1 - r["gate"])
        d_encoded = by_passage * r["attention"][:, None] + d_opinion @ w["opinion"].T + d_gate @ w["gate"].T
        d_inner = d_encoded * (1 - r["encoded"] ** 2)
        return {"encode": given.T @ d_inner, "encode0": d_inner.sum(0), "opinion": r["encoded"].T @ d_opinion,
                "gate": r["encoded"].T @ d_gate, "notice": d_notice @ (r["opinion"] * r["gate"]),
                "score": off @ r["text"], "score0": off.sum(keepdims=True)}


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, width: int = 24, attention: int = 12,
        rounds: int = 300, decay: float = 1e-3, seed: int = 3) -> QualityModel:
    """Fit on bags of passages and their labels, 0 or 1, by Adam over all of them each round."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    weights = {"encode": normal(FEATURES, width), "encode0": np.zeros(width, np.float32), "opinion": normal(width, attention),
               "gate": normal(width, attention), "notice": normal(attention), "score": normal(width), "score0": np.zeros(1, np.float32)}
    if not len(labels):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), {k: w * 0 for k, w in weights.items()})
    # a feature that the sample hardly has says little in other texts too
    features = features.astype(np.float32)
    model = QualityModel(features.mean(0), features.std(0) + 0.02, weights)
    given, labels = model.scaled(features), labels.astype(np.float32)
    steps = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for t in range(1, rounds + 1):
        for name, gradient in model.gradients(given, first, labels).items():
            mean, square = steps[name]
            gradient = gradient + (decay * weights[name] if not name.endswith("0") else 0)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights[name] -= 0.01 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return model


def _describe(passages_per_text: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                features, first = describe_passages(texts)
                kept = [features[np.unique(np.linspace(a, b - 1, passages_per_text).astype(int))].tobytes()
                        for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(kept, pa.binary())],
                                                 ["doc_id", "label", "passages"])
    return run


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000, passages_per_text: int = 40) -> QualityModel:
    """Fit on about ``texts_per_label`` texts of each quality in ``labels`` (doc_id, quality).

    They are picked by a hash of doc_id.  Of a longer text, that many passages, evenly spread, are learned
    from.  Rows whose quality isn't 0 or 1 are left out; without any others every text scores 0.5.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).distinct()
    counts = labels.groupBy("label").count().collect()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    part = F.element_at(F.create_map(*[F.lit(x) for r in counts or [{"label": 0, "count": 1}]
                                       for x in (r["label"], texts_per_label / r["count"])]), F.col("label"))
    # the limit is never reached; it proves that the picked rows are few enough to be sent to every task
    picked = F.broadcast(labels.where(chance < part).limit(4 * texts_per_label))
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(picked, "doc_id")
    rows = sorted(sample.select("doc_id", "label", "text").mapInArrow(
        _describe(passages_per_text), "doc_id long, label int, passages binary").collect())
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    features = np.concatenate([np.zeros((0, FEATURES), np.float32), *bags])
    return fit(features, np.cumsum([0, *map(len, bags)]), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better), n_passages, and first_word of the passage that weighs most.

    Only the text is looked at.  A null or empty text is one empty passage and is scored like any other;
    repeated rows score alike, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                features, first = describe_passages(texts)
                scores, attention = model.score(features, first)
                lead = [int(attention[a:b].argmax()) * PASSAGE for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(scores.astype(float)), pa.array(np.diff(first)), pa.array(lead, pa.int64())],
                    ["doc_id", "score", "n_passages", "first_word"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, n_passages long, first_word long")
