"""Language identification by a linear-chain conditional random field over words.

A text may switch languages, so every word gets a label of its own.  A word speaks for a language
through its affixes and letter n-grams (up to four bytes, with marks at its beginning and end) and
through a lexicon of frequent words; learned transitions make neighbours agree.  Forward-backward
gives each word's probabilities, and a text's language is the one with the largest share of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, find_words, mix, text_slices

BUCKETS = 1 << 16
#: Words of a text that are handled as one step of the chain's longer steps.
SEGMENT = 64
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _features(words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of some words in a row, and where each word's begin."""
    sizes = words.end[where] - words.start[where] + 2
    at = np.cumsum(sizes) - sizes
    marked = np.full(sizes.sum() + 3, 1, np.uint64)
    inner = np.ones(len(marked), bool)
    inner[at] = inner[at + sizes - 1] = inner[-3:] = False
    source = np.repeat(words.start[where] - (np.cumsum(sizes - 2) - (sizes - 2)), sizes - 2) + np.arange((sizes - 2).sum())
    marked[inner] = words.data[source].astype(np.uint64) + np.uint64(2)
    left = np.repeat(sizes, sizes) - (np.arange(sizes.sum()) - np.repeat(at, sizes))
    n = len(left)
    found, gram = [], marked[:n]
    for k in 2, 3, 4:
        gram = gram * np.uint64(259) + marked[k - 1 : n + k - 1]
        found.append(np.where(left >= k, mix(gram) % np.uint64(BUCKETS - 1) + np.uint64(1), 0))
    return np.stack(found, 1).astype(np.int64).ravel(), at * 3


def marginals(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's label probabilities, by forward-backward over each text.

    ``evidence`` (words x labels) and ``transitions`` are log potentials; text i has the words
    first[i] to first[i + 1].  Texts are cut into segments.  A segment's matrix carries messages
    across it, so all segments of all texts take their steps together and the result is exact.
    """
    labels = evidence.shape[1]
    if not len(evidence):
        return evidence
    count = np.diff(first)
    segments = -(-count // SEGMENT)
    text = np.repeat(np.arange(len(count)), segments)
    number = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
    begin = first[text] + number * SEGMENT
    size = np.minimum(first[text + 1] - begin, SEGMENT)
    place = begin[:, None] + np.arange(SEGMENT)
    inside = np.arange(SEGMENT) < size[:, None]
    potential = np.exp(evidence - evidence.max(1, keepdims=True))[np.minimum(place, len(evidence) - 1)]
    step = np.exp(transitions - transitions.max())
    across = np.tile(np.eye(labels), (len(text), 1, 1))
    for t in range(SEGMENT):
        on = inside[:, t]
        if not on.any():
            break
        moved = (across[on] @ step) * potential[on, t][:, None, :]
        across[on] = moved / moved.max((1, 2), keepdims=True)
    ahead, back = np.full((len(text), labels), 1 / labels), np.ones((len(text), labels))
    order = np.argsort(number, kind="stable")
    edges = np.searchsorted(number[order], np.arange(number.max() + 2))
    for k in range(1, len(edges) - 1):
        now = order[edges[k] : edges[k + 1]]
        message = np.einsum("si,sij->sj", ahead[now - 1], across[now - 1])
        ahead[now] = message / message.sum(1, keepdims=True)
    for k in range(len(edges) - 2, 0, -1):
        now = order[edges[k] : edges[k + 1]]
        message = np.einsum("sij,sj->si", across[now], back[now])
        back[now - 1] = message / message.sum(1, keepdims=True)
    forward = np.zeros((len(text), SEGMENT, labels))
    for t in range(SEGMENT):
        ahead = (ahead @ step) * potential[:, t]
        ahead /= ahead.sum(1, keepdims=True)
        forward[:, t] = ahead
    for t in range(SEGMENT - 1, -1, -1):
        on = inside[:, t]
        forward[on, t] *= back[on]
        message = (back[on] * potential[on, t]) @ step.T
        back[on] = message / message.sum(1, keepdims=True)
    out = forward[inside]
    return out / out.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language; bucket 0 is no feature
    lexicon: np.ndarray  # sorted hashes of frequent words
    lexicon_weights: np.ndarray  # the last row is for other words
    transitions: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """What each distinct word says for each language, for every word."""
        _, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(where):
            return np.zeros((0, len(self.languages)))
        buckets, at = _features(words, where)
        return (np.add.reduceat(self.weights[buckets], at) + self.lexicon_weights[self._entry(words.hashes[where])])[which]

    def _entry(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each language's share of each text's words with a letter; 0 for all if there are none."""
        words = find_words(texts)
        found = marginals(self.evidence(words), words.first, self.transitions)
        letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
        found = found * (letters[words.end] > letters[words.start])[:, None]
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(found, 0)])
        total = total[words.first[1:]] - total[words.first[:-1]]
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit(texts: list[str], labels: list[str], rounds: int = 30, lexicon_words: int = 5000, run: int = 16,
        chain: int = 64, seed: int = 5) -> LanguageModel:
    """Fit on texts of one language each.

    Runs of ``run`` words from different texts are put together into chains of ``chain`` words, so
    the transitions are learned on text that does switch.  Gradient steps are scaled per weight.
    """
    languages = sorted(set(labels))
    words = find_words(pa.array(texts, pa.string()))
    n_labels, rng = len(languages), np.random.default_rng(seed)
    label = np.searchsorted(languages, labels)[words.text_index] if len(words.start) else np.zeros(0, np.int64)
    names, where, which, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    lexicon = np.sort(names[np.argsort(-counts, kind="stable")[:lexicon_words]])
    model = LanguageModel(languages, np.zeros((BUCKETS, n_labels)), lexicon if len(lexicon) else np.zeros(1, np.uint64),
                          np.zeros((max(len(lexicon), 1) + 1, n_labels)), np.zeros((n_labels, n_labels)))
    if len(names) == 0 or n_labels < 2:
        return model
    pieces = np.arange(len(which) // run * run).reshape(-1, run)
    pieces = rng.permutation(pieces) if len(pieces) else np.arange(len(which))[None]
    row = pieces.ravel()
    first = np.append(np.arange(0, len(row), chain), len(row))
    which, label = which[row], label[row]
    begins = np.isin(np.arange(len(row)), first)
    target = np.eye(n_labels)[label]
    buckets, at = _features(words, where)
    entry = model._entry(names)
    per_word = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(buckets))))
    moved = [np.full_like(w, 1e-6) for w in (model.weights, model.lexicon_weights, model.transitions)]
    agree = np.zeros((n_labels, n_labels))
    np.add.at(agree, (label[:-1][~begins[1:]], label[1:][~begins[1:]]), 1)
    sums = lambda keys, values, size: np.stack([np.bincount(keys, v, size) for v in values.T], 1)
    for _ in range(rounds):
        evidence = (np.add.reduceat(model.weights[buckets], at) + model.lexicon_weights[entry])[which]
        found = marginals(evidence, first, model.transitions)
        off = sums(which, target - found, len(names)) / len(row)
        # neighbours' joint probabilities, from what each side says without the other
        left, right = found[:-1][~begins[1:]], found[1:][~begins[1:]]
        joint = np.zeros_like(agree)
        scale = np.exp(model.transitions)
        for a in range(0, len(left), 100_000):
            pair = left[a : a + 100_000, :, None] * scale * right[a : a + 100_000, None, :]
            joint += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        gradients = (sums(buckets, off[per_word], BUCKETS), sums(entry, off, len(model.lexicon_weights)), (agree - joint) / len(row))
        for weights, gradient, size in zip((model.weights, model.lexicon_weights, model.transitions), gradients, moved):
            size += gradient**2
            weights += 0.3 * gradient / np.sqrt(size)
        model.weights[0] = 0
    return model


def train(docs: DataFrame, texts_per_language: int = 150) -> LanguageModel:
    """Fit on about ``texts_per_language`` texts of each non-null lang, picked by a hash of doc_id."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return fit([], [])
    part = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, texts_per_language / r["count"])])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.where(chance < part[F.col("lang")]).select("text", "lang").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def _identify(model: LanguageModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                shares = model.shares(texts) if model.languages else np.zeros((len(texts), 1))
                best = shares.argmax(1)
                names, scores = [], []
                for i, text in enumerate(texts):
                    # bytes tell letters from signs only in ASCII; look closer where no word had one
                    known = bool(shares[i].any()) and any(c.isalpha() for c in text.as_py())
                    names.append(model.languages[best[i]] if known else "und")
                    scores.append(float(shares[i, best[i]]) if known else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(names), pa.array(scores),
                     pa.array([list(zip(model.languages, s)) for s in shares.tolist()], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "shares"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and every language's share of the words of each text.

    Only the text is looked at.  A null text or one without a letter is ``und`` with score 0, and so
    is every text if the model saw no labelled one.  Repeated rows get the same answer.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _identify(model), "doc_id long, lang_pred string, score double, shares map<string,double>")
