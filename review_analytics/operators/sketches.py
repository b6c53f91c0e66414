"""Approximate analyses with bounded memory per task.

Each one trades exactness for a summary of fixed size: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries (``percentile_approx``) for
quantiles, a count-min sketch for token frequencies, frequent-items summaries
for heavy hitters, a hash-based sample, and MinHash signatures with banding
for set similarity.  All summaries merge across tasks, so they scale with the
cluster rather than with the largest key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import category_tokens, decode_base64_text, text_length
from .common import checkpointed, pair_overlap, spread_join
from .graph import node_degrees


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null user ids (relative std. deviation ``rsd``)."""
    return reviews.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_estimate"))


def _quantile_rows(pct: F.Column, qs: list[float], value_type: str) -> F.Column:
    return F.array(*[
        F.struct(F.lit(q).alias("q"), F.element_at(pct, i + 1).cast(value_type).alias("value"))
        for i, q in enumerate(qs)])


DEGREE_QUANTILES = [0.25, 0.5, 0.75, 0.99]
LENGTH_QUANTILES = [0.5, 0.9, 0.99]


def approx_degree_quantiles(friendships: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles per direction; rank error at most 1/``accuracy`` of n."""
    degrees = node_degrees(friendships)
    pct = F.percentile_approx("degree", DEGREE_QUANTILES, accuracy)
    per_dir = degrees.groupBy("direction").agg(pct.alias("pct"))
    return per_dir.select("direction", F.inline(_quantile_rows(F.col("pct"), DEGREE_QUANTILES, "long")))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of decoded review length."""
    lengths = reviews.select(text_length(decode_base64_text("review_text")).alias("n"))
    pct = lengths.agg(F.percentile_approx("n", LENGTH_QUANTILES, accuracy).alias("pct"))
    return pct.select(F.inline(_quantile_rows(F.col("pct"), LENGTH_QUANTILES, "int")))


def approx_category_counts(businesses: DataFrame, epsilon: float = 0.001, depth: int = 5,
                           width: int | None = None) -> DataFrame:
    """Token frequencies estimated from a count-min sketch; never below the true count.

    The sketch is ``depth`` rows of ``width`` counters (default the next power
    of two above 64 / ``epsilon``), filled by one keyed count over
    (row, column) cells, so its size is fixed whatever the data size.  Each
    token's estimate is the smallest of its ``depth`` cells.  With width >= 64/epsilon a cell exceeds the truth by more
    than epsilon * T with probability below 1/64, and all ``depth`` cells do
    so with probability below 64**-depth.
    """
    if width is None:
        width = 1
        while width < 64 / epsilon:
            width *= 2
    tokens = businesses.select(F.explode(category_tokens("categories")).alias("category"))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def cells(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(rows).alias("row")).withColumn(
            "col", F.pmod(F.xxhash64(F.col("row"), F.col("category")), F.lit(width)))

    sketch = cells(tokens).groupBy("row", "col").agg(F.count(F.lit(1)).alias("n"))
    distinct_tokens = tokens.distinct()
    probes = cells(distinct_tokens).join(sketch, ["row", "col"])
    return probes.groupBy("category").agg(F.min("n").alias("n_estimate"))


def heavy_hitter_reviewers(reviews: DataFrame, phi: float = 0.01, epsilon: float = 0.0005) -> DataFrame:
    """Users with at least ``phi`` of all review rows, from Spark's frequent-items summary.

    One pass: every task summarises its rows in a bounded number of counters and the summaries are
    merged.  With m counters an estimate is never below the true count and at most 3.5 / m of all
    rows above it, so 3.5 / ``epsilon`` counters keep it within ``epsilon``.  Everyone at phi * N or
    above appears and nobody below (phi - epsilon) * N does.  At most 1 / (phi - epsilon) users can
    qualify, and missing user ids count as one more.
    """
    most = int(1 / (phi - epsilon)) + 1
    found = reviews.agg(
        F.expr(f"approx_top_k(user_id, {most}, {max(most, math.ceil(3.5 / epsilon))})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(phi) * F.col("n")))
            .select(F.col("item").alias("user_id"), F.col("count").alias("n_estimate")))


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reviews kept by a fixed hash of (seed, review_id): repeatable, and a repeat follows its review."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(1 << 30)) / float(1 << 30)
    return reviews.where(bucket < fraction)


def sampled_review_length(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean decoded length over a repeatable ``fraction`` sample of distinct reviews.

    The sample is taken before anything else, so only the kept rows are
    decoded and de-duplicated.
    """
    kept = sample_reviews(reviews.select("review_id", "review_text"), fraction, seed)
    unique = kept.dropDuplicates(["review_id"])
    return unique.agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.avg(text_length(decode_base64_text("review_text"))).alias("avg_length_estimate"))


def similar_reviewers(reviews: DataFrame, threshold: float = 0.5, min_listings: int = 5,
                      bands: int = 70, seed: int = 7) -> DataFrame:
    """Reviewer pairs whose listing sets have Jaccard similarity of at least ``threshold``.

    Candidates come from MinHash banding: 3 * ``bands`` minima per user, combined in the map tasks,
    and two users are candidates when all three minima of some band agree.  The low bits of a
    minimum name its listing.  Bands in which one listing has all three minima are skipped: they
    only say "this listing comes first", which a very popular listing says for many small sets.

    A pair with similarity J agrees on a band with probability about J**3, so a pair at
    J >= threshold + 0.1 is missed with probability below (1 - 0.96 * 0.216)**70, about 1e-7, while
    one at 0.1 becomes a candidate in 7 % of cases.  Users of a bucket meet in slices, so one large
    bucket is spread over tasks.  Candidates are then checked exactly: every returned similarity is
    exact and no pair below ``threshold`` is returned.
    """
    memberships = reviews.select("user_id", "business_id").where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).distinct()
    sizes = memberships.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_b"))
    eligible = sizes.where(F.col("n_b") >= min_listings)
    kept = memberships.join(eligible.select("user_id"), "user_id", "left_semi")
    name_bits = F.lit((1 << 24) - 1)
    minimum = lambda i: F.min(F.xxhash64(F.lit(seed + i), F.col("listing")).bitwiseAND(F.bitwise_not(name_bits.cast("long")))
                              .bitwiseOR(F.col("listing").bitwiseAND(name_bits)))
    signature = kept.withColumn("listing", F.xxhash64("business_id")).groupBy("user_id").agg(
        *[minimum(i).alias(f"m{i}") for i in range(3 * bands)])

    def band(b: int) -> F.Column:
        three = [F.col(f"m{3 * b + i}") for i in range(3)]
        names = [m.bitwiseAND(name_bits) for m in three]
        several = (names[0] != names[1]) | (names[0] != names[2])
        return F.when(several, F.xxhash64(F.lit(b), *three))

    keys = signature.select("user_id", F.explode(F.array(*[band(b) for b in range(bands)])).alias("bucket")).where(
        F.col("bucket").isNotNull())
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") > 1)
    buckets = checkpointed(keys.join(shared.select("bucket"), "bucket", "left_semi"))
    candidates = (spread_join(buckets.select("bucket", F.col("user_id").alias("user_a")),
                              buckets.select("bucket", F.col("user_id").alias("user_b")), "bucket", "user_b")
                  .where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct())
    common = pair_overlap(candidates, "user_a", "user_b", kept, "user_id", "business_id")
    scored = (common
              .join(eligible.select(F.col("user_id").alias("user_a"), F.col("n_b").alias("na")), "user_a")
              .join(eligible.select(F.col("user_id").alias("user_b"), F.col("n_b").alias("nb")), "user_b")
              .select("user_a", "user_b",
                      (F.col("n_common") / (F.col("na") + F.col("nb") - F.col("n_common")))
                      .alias("jaccard_estimate")))
    return scored.where(F.col("jaccard_estimate") >= threshold)
