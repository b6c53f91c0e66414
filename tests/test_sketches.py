"""Approximate analyses stay within their stated error bounds."""

import math

import pytest

from review_analytics.functions.text import decode_base64_text, text_length
from review_analytics.operators import businesses as biz
from review_analytics.operators import sketches
from review_analytics.operators import reviews as rev
from review_analytics.sources.tables import load_businesses, load_reviews


@pytest.fixture(scope="module")
def r(spark, sf001):
    return load_reviews(spark, sf001)


def test_distinct_estimate_within_five_percent(r):
    exact = rev.distinct_reviewers(r).first()[0]
    est = sketches.approx_distinct_reviewers(r).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def _rank_ok(sorted_values, q, value):
    n = len(sorted_values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return sorted_values[lo - 1] <= value <= sorted_values[hi - 1]


def test_length_quantiles_within_rank_error(r):
    lengths = sorted(x[0] for x in r.select(text_length(decode_base64_text("review_text"))).collect()
                     if x[0] is not None)
    out = sketches.approx_review_length_quantiles(r).collect()
    assert [x.q for x in out] == [0.5, 0.9, 0.99]
    for x in out:
        assert _rank_ok(lengths, x.q, x.value)


def test_count_min_never_below_truth(spark, sf001):
    b = load_businesses(spark, sf001)
    exact = dict(tuple(x) for x in biz.category_counts(b).collect())
    total = sum(exact.values())
    est = dict(tuple(x) for x in sketches.approx_category_counts(b).collect())
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert v <= est[k] <= v + 0.001 * total


def test_count_min_with_a_tiny_sketch_still_overestimates(spark, sf001):
    b = load_businesses(spark, sf001)
    exact = dict(tuple(x) for x in biz.category_counts(b).collect())
    est = dict(tuple(x) for x in sketches.approx_category_counts(b, width=8, depth=2).collect())
    assert all(est[k] >= v for k, v in exact.items())


def test_heavy_hitters_bounds(r):
    n = r.count()
    exact = dict(tuple(x) for x in r.groupBy("user_id").count().collect())
    got = dict(tuple(x) for x in sketches.heavy_hitter_reviewers(r).collect())
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
    for user, c in got.items():
        assert exact[user] >= (0.01 - 0.001) * n
        assert abs(c - exact[user]) <= 0.001 * n


def test_heavy_hitters_survive_tiny_summaries(spark, r):
    n = r.count()
    exact = dict(tuple(x) for x in r.groupBy("user_id").count().collect())
    got = dict(tuple(x) for x in sketches.heavy_hitter_reviewers(r.repartition(7), 0.05, 0.01).collect())
    for user, c in exact.items():
        if c >= 0.05 * n:
            assert user in got and exact[user] - got[user] <= 0.01 * n


def test_sample_is_repeatable_and_follows_review_ids(r):
    a = sketches.sample_reviews(r, 0.2, 5).select("review_id").distinct().collect()
    b = sketches.sample_reviews(r.repartition(3), 0.2, 5).select("review_id").distinct().collect()
    assert sorted(a) == sorted(b)
    full = sketches.sampled_review_length(r, 1.0).first()
    assert full.n_sampled == r.select("review_id").distinct().count()


def test_similar_reviewers_exact_on_candidates(spark, r):
    memberships = {}
    for x in r.select("user_id", "business_id").distinct().collect():
        memberships.setdefault(x.user_id, set()).add(x.business_id)
    eligible = {u: s for u, s in memberships.items() if len(s) >= 5}
    got = {(x.user_a, x.user_b): x.jaccard_estimate for x in sketches.similar_reviewers(r).collect()}
    for (a, b), j in got.items():
        sa, sb = eligible[a], eligible[b]
        assert a < b and j == pytest.approx(len(sa & sb) / len(sa | sb)) and j >= 0.5
    users = sorted(eligible)
    for i, a in enumerate(users):
        for b in users[i + 1:]:
            j = len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
            if j >= 0.6:
                assert (a, b) in got


def test_popular_listing_does_not_make_everyone_a_candidate(spark):
    """Made-up reviews: 300 users with five listings each, all sharing one popular listing."""
    from review_analytics.sources.tables import REVIEW_SCHEMA

    data = []
    for u in range(300):
        for j, biz_id in enumerate(["hot"] + [f"l{u}-{k}" for k in range(4)]):
            data.append((f"r{u}-{j}", f"u{u:03d}", biz_id, "", 1.0))
    # two near-identical users that must be found
    for j, biz_id in enumerate(["hot", "x1", "x2", "x3", "x4"]):
        data.append((f"a{j}", "twin_a", biz_id, "", 1.0))
        data.append((f"b{j}", "twin_b", biz_id, "", 1.0))
    df = spark.createDataFrame(data, REVIEW_SCHEMA)
    got = {(x.user_a, x.user_b): x.jaccard_estimate for x in sketches.similar_reviewers(df).collect()}
    assert got == {("twin_a", "twin_b"): 1.0}
