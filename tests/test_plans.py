"""Physical plans have the shape the analyses are written for."""

import pytest

from review_analytics.operators import businesses as biz
from review_analytics.operators import joins
from review_analytics.operators import reviews as rev
from review_analytics.sources.tables import load_businesses, load_friendships, load_reviews


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_reviews(spark, sf001), load_businesses(spark, sf001), load_friendships(spark, sf001)


def test_scans_read_only_needed_columns(t):
    r, b, _ = t
    p = plan(biz.avg_rating_by_city(b))
    assert "ReadSchema: struct<city:string,stars:double>" in p
    p = plan(rev.reviews_per_year(r))
    assert "ReadSchema: struct<review_date:double>" in p


def test_join_aggregates_reviews_first(t):
    r, b, _ = t
    p = plan(joins.city_review_activity(r, b))
    before_join = p.split("Join")[1] if "Join" in p else p
    assert "HashAggregate" in before_join
