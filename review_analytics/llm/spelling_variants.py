"""Spelling variants: words one letter apart, found through an index of grams of different lengths.

1. Grams of 3 letters or more are counted over all words.  The dictionary keeps those that many words
   have; the others are rare.
2. From each of its letters on, a word has one gram: the shortest that isn't in the dictionary.  A
   gram depends on its own letters alone, so words with the same letters there have the same gram.
3. One changed letter can only touch the grams that reach over it.  Of its grams, rarest first, a word
   needs one more than that to share an untouched one with every near word.  Those are its keys, and
   merging the lists of words per key gives the candidates.
4. A frequent gram is no key, since its list would be long.  Words that need one are listed under what
   is left of them without one of their letters instead, which near words share too.  So no list holds
   more than LIST words or those that one inserted letter makes of the same rest.
5. Candidates are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import has_rows, written

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
#: Words that share a gram before it counts as frequent.
LIST = 60
#: Grams in the dictionary at most.  If there are more frequent ones, all words are listed as in step 4.
DICTIONARY = 400_000
#: Words from this length on have their halves as grams.
LONG_WORD = 64


def letter_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """doc_id and word of every run of at least ``shortest`` letters, with A-Z in lower case.

    Letters are A-Z and the characters from U+00C0 to U+00FF.  A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word")))


def _count_grams(longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for word in batch.column(0).to_pylist():
                if len(word) <= LONG_WORD:
                    marked = f"^{word}$"
                    counts.update({marked[a : a + n] for n in range(SHORTEST_GRAM, longest + 1)
                                   for a in range(len(marked) - n + 1)})
            yield pa.RecordBatch.from_pydict({"gram": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
    return run


class GramDictionary:
    """Frequent grams with the number of words that have them."""

    def __init__(self, counts: dict[str, int], longest: int = LONGEST_GRAM):
        self.counts, self.longest = counts, longest
        # a gram left out of a full dictionary may be as frequent as the last one in it
        self.others = min(counts.values()) if len(counts) >= DICTIONARY else 0

    def decompose(self, word: str) -> list[tuple[int, str]]:
        """The word's grams by their first letter, each with its count."""
        marked, grams = f"^{word}$", []
        for a in range(len(marked) - SHORTEST_GRAM + 1):
            b = a + SHORTEST_GRAM
            while (n := self.counts.get(marked[a:b], self.others)) > LIST and b - a < self.longest and b < len(marked):
                b += 1
            grams.append((n, marked[a:b]))
        return grams

    def keys(self, word: str) -> set[str]:
        """What the word is listed under; words one letter apart have at least one in common."""
        found = set()
        if len(word) >= LONG_WORD:
            # the other word may be one letter shorter or longer; then they meet at the shorter one's length
            for n in len(word) - 1, len(word):
                found |= {f"{n}<{word[: n // 2]}", f"{n}>{word[-(n // 2):]}"}
        if len(word) <= LONG_WORD:
            grams = self.decompose(word)
            touched = max(sum(a + len(grams[a][1]) > i for a in range(max(0, i - self.longest + 1), min(i + 1, len(grams))))
                          for i in range(1, len(word) + 1))
            needed = sorted(grams)[: touched + 1]
            found |= {gram for n, gram in needed if n <= LIST}
            if needed[-1][0] > LIST:
                found |= {f"-{word}", *(f"-{word[:i]}{word[i + 1:]}" for i in range(len(word)))}
        return found


def _list_words(dictionary: GramDictionary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(dictionary.keys(word)) for word in batch.column(0).to_pylist()]
            which = pa.array(chain.from_iterable([i] * len(k) for i, k in enumerate(keys)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(chain.from_iterable(keys), pa.string()), *[c.take(which) for c in batch.columns]], ["key", "word", "n"])
    return run


def near_words(counted: DataFrame, shortest: int = 7) -> DataFrame:
    """All pairs of words with exactly one letter inserted, deleted or replaced, both ways round.

    ``counted`` has distinct words of at least ``shortest`` letters (4 or more) and their n.  Returns
    word, n, other and other_n.
    """
    if shortest <= SHORTEST_GRAM:
        raise ValueError(f"words need more than {SHORTEST_GRAM} letters")
    # a word must have more grams than one letter can touch
    longest = min(LONGEST_GRAM, shortest - 1)
    grams = counted.select("word").mapInArrow(_count_grams(longest), "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = grams.where(F.col("n") > LIST).orderBy(F.desc("n"), "gram").limit(DICTIONARY).collect()
    dictionary = GramDictionary({r.gram: r.n for r in frequent}, longest)
    lists = written(counted.select("word", "n").mapInArrow(_list_words(dictionary), "key string, word string, n long"), "gram-lists")
    others = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (lists.join(others, "key")
            .where((F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1)
                   & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "n", "other", "other_n").distinct())
    near = written(near, "near-words")
    return near.unionAll(near.select("other", "other_n", "word", "n"))


def group_spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The common form of every word, among the words one letter apart from it.

    ``words`` has one row per occurrence, with the word; other columns are ignored, and so are nulls,
    words of fewer than ``shortest`` letters and those that occur fewer than ``least`` times.  Returns
    one row per word:

    * form: its near word that occurs most, if at least ``ratio`` times as often; of several, the
      first in code-point order; null if there is none
    * root: the last of the forms from the word on, or the word itself
    * n, n_near, form_n: how often it occurs, its number of near words, how often its form occurs

    An empty table gives an empty result.
    """
    counted = written(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = written(near_words(counted, shortest).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
                   .select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(
                       F.col("best.form").alias("form"), (-F.col("best.less")).alias("n"))).alias("form")), "near-words")
    forms = near.where(F.col("form").isNotNull()).select("word", F.col("form.form").alias("root"))
    # forms occur ever more often, so each path ends, and every round doubles the steps taken
    while has_rows(further := forms.join(forms.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")):
        forms = written(forms.join(further.select("word", "next"), "word", "left")
                        .select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return counted.join(near, "word", "left").join(forms, "word", "left").select(
        "word", F.col("form.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("form.n").alias("form_n"))
