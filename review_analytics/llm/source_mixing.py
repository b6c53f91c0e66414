"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the budget.  A source can't be read more than ``max_epochs``
times; what it can't take goes to the others by weight, again and again until no source is above
its cap.  A target of 1.4 times a source's size then means one whole repetition of its documents
and a seeded sample of two fifths of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import count_words, running_total, written


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` (with a column source) with the weights dealt out by code point order, null last."""
    ranked = running_total(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"], F.lit(1), "_rank")
    dealt = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("_rank", F.lit(len(weights))).cast("int"))
    return ranked.withColumn("weight", dealt).drop("_last", "_rank")


def fill_to_targets(sources: DataFrame, budget: float, max_epochs: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with the target of each.

    Each round clamps the sources that their share would lift above their cap; at least one is
    clamped a round, and the rounds end when none is.  A source of size 0 or weight 0 gets 0.
    """
    cap = F.col("source_size") * max_epochs
    share, clamped = 0.0, F.lit(False)
    while True:
        taken, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0)),
            F.count_if(clamped)).first()
        level = max(0.0, budget - taken) / weight if weight else 0.0
        now = F.col("weight") * F.lit(level) > cap
        both = clamped | now if count else now
        if not sources.where(both & ~clamped).limit(1).take(1):
            return sources.withColumn("target", F.when(clamped, cap).otherwise(F.col("weight") * level))
        # the level only rises, so what was above its cap stays above it
        share, clamped = level, now


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document is taken so that its source reaches its target.

    ``docs`` has doc_id, text and source.  The sources, by code point with null last, weigh
    ``weights`` in turn and share ``total`` times all words.  Returns doc_id, source, size (words),
    source_size, target (the source's), copies and taken (copies * size), one row per row of
    ``docs``.  Whole repetitions are of every document.  For the fraction f that remains, a source's
    documents are lined up by size and every 1/f-th is taken from a seeded start, so the sample has
    about f of the words, not only of the documents.  A null or empty text has size 0; repeated rows
    may be sampled differently, but a rerun takes the same.
    """
    sized = written(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    sources = written(repeating_weights(sources, weights), "sources")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_to_targets(sources, budget * total, max_epochs)
    lined_up = running_total(sized.withColumn("_mixed", F.xxhash64("doc_id", F.lit(seed))),
                             ["source", "size", "_mixed", "doc_id"], F.lit(1), "_place")
    pick = lined_up.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    part = F.col("_epochs") - F.floor("_epochs")
    step = lambda place: F.floor(place * part + start)
    return (pick.withColumn("_epochs", epochs)
            .withColumn("copies", F.floor("_epochs") + step(F.col("_place") + 1) - step(F.col("_place")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
