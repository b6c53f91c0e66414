"""Analyses on the hand-written tables, with answers worked out by hand."""


import pytest
from pyspark.sql import functions as F

from review_analytics.operators import businesses as biz
from review_analytics.operators import joins
from review_analytics.operators import reviews as rev
from review_analytics.sources.tables import load_reviews

from .fixtures import rows, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_row_counts(t):
    r, b, f = t
    assert rows(rev.table_row_counts(b, r, f)) == [
        ("business_table", 4), ("friendship_graph", 10), ("review_table", 6)]


def test_review_statistics(t):
    r, _, _ = t
    assert rows(rev.distinct_reviewers(r)) == [(3,)]
    assert rows(rev.avg_review_length(r)) == [(4.0,)]
    assert rows(rev.reviews_per_year(r)) == [(2010, 2), (2011, 1), (2014, 1), (2017, 1), (2018, 1)]
    assert rows(rev.reviews_per_year(r, "Europe/Oslo")) == [(2010, 1), (2011, 2), (2014, 1), (2018, 2)]
    span = rev.review_time_span(r).select(
        F.date_format("first_review", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("last_review", "yyyy-MM-dd HH:mm:ss")).first()
    assert tuple(span) == ("2010-01-01 00:00:00", "2018-01-01 00:00:00")
    assert rows(rev.reviewer_stats(r)) == [("3u", 1, 7, 7.0), ("u1", 3, 9, 3.0), ("u2", 2, 8, 4.0)]
    assert rev.activity_length_correlation(r).first()[0] == pytest.approx(-0.960769, abs=1e-6)


def test_correlation_is_null_when_undefined(spark, t):
    r, _, _ = t
    one_user = r.where(F.col("user_id") == "u1")
    assert rev.activity_length_correlation(one_user).first()[0] is None
    empty = r.where(F.lit(False))
    assert rev.activity_length_correlation(empty).first()[0] is None


def test_rankings(t):
    r, b, _ = t
    assert rows(rev.top_businesses(r)) == [(1, "b1", 3), (2, "2b", 2), (3, "bX", 1)]
    assert rows(rev.top_reviewers(r)) == [(1, "u1", 3), (2, "u2", 2), (3, "3u", 1)]
    assert rows(biz.top_categories(b, 2)) == [(1, "Food", 3), (2, "Bars", 2)]


def test_listing_analyses(t):
    _, b, _ = t
    assert rows(biz.avg_rating_by_city(b)) == sorted(
        [("Elmton", 3.5), ("elmton", 5.0), (None, 2.0)], key=repr)
    assert rows(biz.category_counts(b)) == sorted(
        [("Food", 3), ("Bars", 2), ("Beer", 1), ("Wine & Spirits", 1)], key=repr)
    assert rows(biz.postal_code_centroids(b)) == sorted(
        [("01001", 33.5, -111.5), ("M1A 1A1", 43.5, -79.5), (None, 44.0, -80.0)], key=repr)
    assert rows(biz.business_categories(b).where(F.col("business_id") == "b1")) == [
        ("b1", 0, "Beer"), ("b1", 1, "Wine & Spirits"), ("b1", 2, "Food")]
    assert rows(biz.city_name_variants(b)) == [("elmton", 2, 3)]


def test_first_seen_categories_follow_stored_order(spark, scratch, t):
    _, b, _ = t
    b.coalesce(1).write.parquet(scratch + "/businesses.parquet")
    stored = spark.read.parquet(scratch + "/businesses.parquet")
    assert rows(biz.first_seen_categories(stored, 2)) == [(1, "Beer", 1), (2, "Wine & Spirits", 1)]
    assert rows(biz.first_seen_categories(stored, 10)) == [
        (1, "Beer", 1), (2, "Wine & Spirits", 1), (3, "Food", 3), (4, "Bars", 2)]


def test_enriched_join(t):
    r, b, _ = t
    joined = joins.enriched_reviews(r, b)
    assert joined.count() == 5 and len(joined.columns) == 15
    assert "r6" not in {x.review_id for x in joined.collect()}
    assert rows(joins.orphan_reviews(r, b), "business_id", "n_reviews", "n_users") == [("bX", 1, 1)]
    first = rows(joins.first_reviews_per_business(r, b), "business_id", "review_id")
    assert first == [("2b", "r3"), ("b1", "r1")]


def test_yearly_counts_add_up(spark, sf001):
    r = load_reviews(spark, sf001)
    total = sum(x.n_reviews for x in rev.reviews_per_year(r).collect())
    assert total == r.count()


def test_results_survive_repartitioning(spark, sf001):
    r = load_reviews(spark, sf001)
    a = rows(rev.reviewer_stats(r))
    b = rows(rev.reviewer_stats(r.repartition(13)))
    assert a == b


def test_profile_summary_matches_separate_analyses(spark, sf001):
    r = load_reviews(spark, sf001)
    s = rev.profile_summary(rev.reviewer_profile(r)).first()
    assert s.n_reviews == r.count()
    assert s.n_users == rev.distinct_reviewers(r).first()[0]
    assert s.avg_length == pytest.approx(rev.avg_review_length(r).first()[0], rel=1e-12)
    assert s.pearson_r == pytest.approx(rev.activity_length_correlation(r).first()[0], rel=1e-9)
    span = rev.review_time_span(r).first()
    assert (s.first_review, s.last_review) == (span.first_review, span.last_review)


def test_listing_summary_matches_a_direct_aggregation(spark, sf001):
    from review_analytics.functions.text import decode_base64_text, text_length
    from review_analytics.functions.time import review_time
    from review_analytics.sources.tables import load_businesses

    r, b = load_reviews(spark, sf001), load_businesses(spark, sf001)
    facts = r.dropDuplicates(["review_id"]).select(
        "business_id", "user_id", review_time("review_date").alias("t"),
        text_length(decode_base64_text("review_text")).alias("n"))
    direct = facts.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.count_distinct("user_id").alias("n_reviewers"),
        F.min("t").alias("first_review"), F.max("t").alias("last_review"), F.avg("n").alias("avg_length"))
    got = joins.business_review_summary(r, b).where("n_reviews > 0").drop("name", "city", "stars")
    want = direct.join(b.select("business_id").distinct(), "business_id", "left_semi")
    assert got.count() == want.count()
    diff = got.join(want, "business_id").where(
        (got.n_reviews != want.n_reviews) | (got.n_reviewers != want.n_reviewers)
        | (got.first_review != want.first_review) | (got.last_review != want.last_review)
        | (F.abs(got.avg_length - want.avg_length) > 1e-9))
    assert diff.count() == 0


def test_edges_do_not_meet_cities_as_rows(spark, t):
    reviews, businesses, friendships = t
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joins.city_friend_density(friendships, reviews, businesses)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("dst_user_id" in keys and "city" in keys for keys in dealt)
