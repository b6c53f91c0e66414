"""Quality rules: a table of thresholds, compiled into one projection over the texts.

Every measure and every rule is a built-in column expression, so a text is judged in the scan that
reads it, without a user function and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACE, let

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that was for on are with as be at by this from or an "
    "der die und das den von zu mit ist des auf für im dem nicht ein eine sich auch es "
    "le la les et des en un une du que dans est pour qui par sur au ce pas plus "
    "el los las y que se del una por con no su para al lo como más pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if low <= measure / per <= high; texts under ``from_words`` words are let pass."""

    name: str
    measure: str
    per: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, measures: Column) -> Column:
        value, out = F.try_divide(measures[self.measure], measures[self.per]), F.lit(False)
        if self.low is not None:
            out = out | (value < self.low)
        if self.high is not None:
            out = out | (value > self.high)
        return (measures["n_words"] >= self.from_words) & F.coalesce(out, F.lit(False))


#: Bounds on word length, symbols, stop words and lines.
RULES = (
    Rule("mean word length", "word_chars", "n_words", 2, 15, from_words=10),
    Rule("symbols per word", "n_symbols", "n_words", high=0.2),
    Rule("stop words per word", "n_stop_words", "n_words", 0.04, from_words=30),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", high=0.6, from_words=10),
)


def _windows(words: Column, window: int) -> Column:
    """A hash of each ``window`` words in a row, from joining ever wider windows."""
    def widened(hashes: Column, width: int) -> Column:
        if width == window:
            return F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        step = min(width, window - width)
        joined = F.zip_with(hashes, F.slice(hashes, step + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))
        return let(joined, lambda wider: widened(wider, width + step))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: widened(hashes, 1))


def _repeated_words(words: Column, window: int) -> Column:
    """Words in windows that occur twice or more: sorted by hash, equal windows are neighbours."""
    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda at, i: F.least(
            F.coalesce(F.get(places, i + 1) - at, F.lit(window)), F.lit(window)).cast("long")),
            F.lit(0).cast("long"), lambda a, b: a + b)

    def twice(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(ordered, lambda o: let(twice(o), covered))).otherwise(F.lit(0).cast("long"))

    return let(_windows(words, window), count)


def judge_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10,
                max_repeated_percent: int = 20, window: int = 5) -> DataFrame:
    """``docs`` with the measures of each text and the verdict of the rules.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in runs of ``window`` words that the text has
    twice or more), n_lines, n_stop_words, base_failed (fewer than ``min_words`` words, or too many
    repeated ones), broken_rules (their names) and kept.  Columns of ``docs`` with these names are
    replaced.  A null or empty text has no words and isn't kept; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    of_words = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(words, window).alias("n_repeat_words"))
    of_lines = lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    parts = F.struct(
        let(F.array_remove(F.split(text, SPACE + "+"), ""), of_words).alias("words"),
        let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")), of_lines).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    names = {"n_words": "words", "word_chars": "words", "n_symbols": None, "n_dup_lines": "lines", "n_repeat_words": "words",
             "n_lines": "lines", "n_stop_words": "words"}
    flat = lambda p: F.struct(*[(p[part][name] if part else p[name]).alias(name) for name, part in names.items()])
    failed = lambda m: (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])
    judged = lambda m: F.struct(
        *[m[name].alias(name) for name in names], failed(m).alias("base_failed"),
        F.array_compact(F.array(*[F.when(rule.broken(m), F.lit(rule.name)) for rule in rules])).alias("broken_rules"))
    verdict = let(let(let(parts, flat), judged), lambda v: F.struct(
        *[v[name].alias(name) for name in [*names, "base_failed", "broken_rules"]],
        (~v["base_failed"] & (F.size(v["broken_rules"]) == 0)).alias("kept")))
    own = [*names, "base_failed", "broken_rules", "kept"]
    return docs.withColumn("_verdict", verdict).select(
        *[c for c in docs.columns if c not in own], *[F.col("_verdict")[name].alias(name) for name in own])
