"""Toxic texts, by a learned lexicon, misspellings included, and the words around each hit.

The lexicon has the words, and the beginnings of words, that toxic texts use and others don't.  It is
a trie.  Its Levenshtein automaton runs along a word's letters and keeps the set of trie nodes that
are within reach together with the edits spent; sets and the moves between them are built when they
are first met, so a word costs one dictionary look-up a letter and most words end after a few.  A hit
counts less inside quotation marks or near a word of reporting.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SPACE, written
from .words import find_words, text_slices

EDGES = string.punctuation + "“”„«»‘’…¡¿"
#: Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote called quoted quote cited term word slur sagte schrieb nannte zitat wort "
                      "dit écrit appelé cite mot dijo escribió llamó cita palabra".split())
QUOTED, MISSPELLED = 0.25, 0.7
WINDOW = 8


@dataclass(frozen=True)
class Term:
    text: str
    beginning: bool  # matches every word that begins with it


@dataclass
class Automaton:
    """Accepts words within ``edits`` insertions, deletions or substitutions of a term.

    Terms under ``least`` letters, and terms that are beginnings, must match exactly.
    """

    terms: list[Term]
    edits: int = 1
    least: int = 5
    _moves: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.children: list[dict[str, int]] = [{}]
        self.whole: list[int] = [0]  # 1: a term ends here, 2: one that may be misspelled
        self.begins: list[bool] = [False]
        self.loose: list[bool] = [False]
        for term in self.terms:
            node, loose = 0, not term.beginning and len(term.text) >= self.least
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.whole.append(0), self.begins.append(False), self.loose.append(False)
                node = self.children[node][letter]
                self.loose[node] |= loose
            self.begins[node] |= term.beginning
            self.whole[node] = max(self.whole[node], 0 if term.beginning else 1 + loose)
        self.start = self._closed({0: 0})

    def __getstate__(self):
        return self.__dict__ | {"_moves": {}}

    def _closed(self, reach: dict[int, int]) -> tuple:
        """Adds the nodes reached by leaving letters of a term out of the word."""
        queue = list(reach)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                if reach[node] < self.edits and self.loose[child] and reach.get(child, 99) > reach[node] + 1:
                    reach[child] = reach[node] + 1
                    queue.append(child)
        return tuple(sorted(reach.items()))

    def _next(self, state: tuple, letter: str) -> tuple:
        reach: dict[int, int] = {}
        for node, spent in state:
            options = [(self.children[node][letter], spent)] if letter in self.children[node] else []
            if spent < self.edits:
                options += [(child, spent + 1) for child in self.children[node].values() if self.loose[child]]
                options += [(node, spent + 1)] if self.loose[node] or node == 0 else []
            for to, cost in options:
                if reach.get(to, 99) > cost:
                    reach[to] = cost
        return self._closed(reach)

    def distance(self, word: str) -> int | None:
        """The edits between the word and the nearest term, or None beyond the limit."""
        state, begun = self.start, None
        for letter in word:
            key = (state, letter)
            state = self._moves.get(key)
            if state is None:
                state = self._moves[key] = self._next(*key)
            if not state:
                return begun
            if begun is None and any(spent == 0 and self.begins[node] for node, spent in state):
                begun = 0
        ends = [spent for node, spent in state if self.whole[node] > (spent > 0)]
        return min(ends) if ends and begun is None else begun


@dataclass
class ToxicityModel:
    automaton: Automaton
    known: frozenset[str]  # harmless words that look like misspelled terms
    slope: float = 0.0
    intercept: float = -3.0

    def hits(self, texts: pa.Array) -> np.ndarray:
        """For each text the sum of its hits' weights."""
        words = find_words(texts)
        _, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        weight = np.zeros(len(where))
        for i, word in enumerate(words.strings(where)):
            word = word.strip(EDGES)
            edits = self.automaton.distance(word)
            if edits == 0 or edits and word not in self.known:
                weight[i] = MISSPELLED**edits
        total = np.zeros(len(texts))
        if weight.any():
            found = np.flatnonzero(weight[which] > 0)
            for at, text in zip(found, words.text_index[found]):
                low, high = max(at - WINDOW, words.first[text]), min(at + WINDOW + 1, words.first[text + 1])
                around = [bytes(words.data[a:b]).decode("utf-8", "replace")
                          for a, b in zip(words.start[low:high], words.end[low:high])]
                total[text] += weight[which[at]] * (QUOTED if is_quoted(around, at - low) else 1.0)
        return total

    def probability(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(hits))))


def is_quoted(around: list[str], at: int) -> bool:
    """Whether the word stands in quotation marks or follows a word of reporting."""
    before, after = " ".join(around[:at] + [around[at][:1]]), " ".join([around[at][-1:]] + around[at + 1 :])
    marks = before.count('"') % 2 == 1 and '"' in after or any(
        before.count(a) > before.count(b) and b in after for a, b in ("“”", "„“", "«»", "»«", "‘’"))
    return marks or any(w.strip(EDGES) in REPORTING for w in around[:at])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts each word is."""
    for batch in batches:
        for rows, texts in text_slices(batch):
            words = find_words(texts)
            names, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            toxic = rows.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            once = np.unique(which * len(texts) + words.text_index)
            word, label = once // len(texts), toxic[once % len(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.strip(EDGES) for w in words.strings(where)], pa.string()),
                 pa.array(np.bincount(word, label, len(names)).astype(np.int64)),
                 pa.array(np.bincount(word, 1 - label, len(names)).astype(np.int64))], ["word", "toxic", "other"])


def _choose_terms(stems: list) -> list[Term]:
    """The longest beginnings that keep nearly all uses of the shorter ones; whole words where one has them all."""
    uses = {s.stem: s for s in stems}
    chosen = []
    for stem in sorted(uses, key=len):
        longer = [s for s in uses if len(s) == len(stem) + 1 and s.startswith(stem) and uses[s].toxic >= 0.9 * uses[stem].toxic]
        if not longer and not any(stem.startswith(t) for t in chosen):
            chosen.append(stem)
    return [Term(uses[s].word, False) if uses[s].most >= 0.8 * uses[s].toxic else Term(s, True) for s in chosen]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_terms: int = 2000,
          least_odds: float = 20.0) -> ToxicityModel:
    """Learn the lexicon and the scale of scores from the texts that ``labels`` marks.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is left out).  At most
    ``sample_rows`` labelled rows are used, picked by a hash of doc_id.  The lexicon's terms come from
    the ``most_terms`` word beginnings that most toxic texts have, and the model knows up to ten times
    as many harmless words that are spelled like a term.  Without toxic texts every score is low.
    """
    sample = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    sample = F.broadcast(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.join(sample, "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    # copies would pass their own words off as toxic ones; most copies share their smallest four-word hash
    pairs = F.zip_with("_words", F.slice(F.col("_words"), 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    fours = F.zip_with("_pairs", F.slice(F.col("_pairs"), 3, 1 << 30), lambda a, b: F.xxhash64(a, b))
    texts = written(texts.where(F.col("text").isNotNull()).withColumn("_words", F.split(F.lower("text"), SPACE + "+"))
                    .withColumn("_pairs", pairs).withColumn("_sketch", F.array_min(fours))
                    .dropDuplicates(["_sketch"]).select("text", "toxic"), "toxicity-sample")
    toxic, other = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic:
        return ToxicityModel(Automaton([]), frozenset())
    words = (texts.mapInArrow(_count_words, "word string, toxic long, other long").where("word <> ''")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))).persist()
    stems = (words.select("word", "toxic", "other", F.explode(F.sequence(F.least(F.length("word"), F.lit(3)), F.least(F.length("word"), F.lit(12)))).alias("n"))
             .groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.max("toxic").alias("most"), F.max_by("word", "toxic").alias("word")))
    odds = (F.col("toxic") / toxic) / ((F.col("other") + 0.5) / max(other, 1))
    stems = stems.where((odds >= least_odds) & (F.col("toxic") >= max(3, toxic / 100)))
    terms = _choose_terms(stems.orderBy(F.desc("toxic"), "stem").limit(most_terms).collect())
    automaton = Automaton(terms)
    near = F.pandas_udf(lambda ws: ws.map(lambda w: bool(automaton.distance(w))), "boolean")
    known = words.where("other > 1").where(near("word")).orderBy(F.desc("other"), "word").limit(most_terms * 10).collect()
    words.unpersist()
    model = ToxicityModel(automaton, frozenset(r.word for r in known))
    rows = texts.mapInArrow(_features(model), "hits double, label double").select(
        array_to_vector(F.array(F.log1p("hits"))).alias("features"), "label").persist()
    fitted = LogisticRegression(regParam=1e-3, standardization=False).fit(rows)
    rows.unpersist()
    model.slope, model.intercept = float(fitted.coefficients[0]), float(fitted.intercept)
    return model


def _features(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.hits(texts)), rows.column(1).cast(pa.float64())], ["hits", "label"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and hits (their summed weights) of every text.

    Null and empty texts have no hits and the lowest score; repeated rows score alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                hits = model.hits(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(model.probability(hits)), pa.array(hits)], ["doc_id", "score", "hits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, hits double")
