"""Made-up rows for the cases that the given tables hardly have: poles, date line, malls, hubs, exact gaps."""

import base64
import math
import os

import numpy as np
import pytest

from review_analytics.operators import competitors, recommendations
from review_analytics.operators.common import spread_join
from review_analytics.operators.joins import reviewer_sessions
from review_analytics.sources.tables import RATED_REVIEW_SCHEMA, load_rated_reviews


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_competitors_anywhere_on_earth(spark):
    rng = np.random.default_rng(4)
    centres = [(89.999, 10.0), (-90.0, 0.0), (12.0, 180.0), (12.0, -179.999), (45.0, 7.0), (0.0, 0.001)]
    rows = []
    for i in range(240):
        lat, lon = centres[i % len(centres)]
        if i % 4:  # the rest stand at exactly one place, as in a mall
            lat, lon = min(max(lat + rng.normal(0, 0.006), -90), 90), (lon + rng.normal(0, 0.006) + 180) % 360 - 180
        rows.append((f"b{i}", float(lat), float(lon), [None, 1.5, 3.0, 5.0][rng.integers(4)],
                     [None, "", "Food", "Food, Bars", " Bars,,Bars", "Shops"][rng.integers(6)]))
    rows += [("x1", None, 1.0, 3.0, "Food"), ("x2", 0.0, 0.0, 3.0, "Food"), ("x3", 95.0, 1.0, 3.0, "Food"), rows[0]]
    found = competitors.nearby_competitors(spark.createDataFrame(
        rows, "business_id string, latitude double, longitude double, stars double, categories string"))
    tokens = lambda r: {t.strip() for t in (r[4] or "").split(",")} - {""}
    want = {}
    for a in rows[:240]:
        near = [(km(a[1:3], b[1:3]), b[3]) for b in rows[:240] if a[0] != b[0] and tokens(a) & tokens(b) and km(a[1:3], b[1:3]) <= 1]
        stars = [s for _, s in near if s is not None]
        want[a[0]] = (len(near), min(d for d, _ in near) if near else None, sum(stars) / len(stars) if stars else None)
    got = {r.business_id: tuple(r)[1:] for r in found.collect()}
    assert got.keys() == want.keys() and sum(w[0] for w in want.values()) > 500
    for name, values in want.items():
        assert got[name] == pytest.approx(values, abs=1e-5), name


@pytest.mark.parametrize("rows_per_slice", [1, 50, 10**6])
def test_spread_join_makes_each_pair_once(spark, rows_per_slice):
    left = spark.range(60).selectExpr("if(id < 40, 0, id % 5) k", "id a")
    right = spark.range(90).selectExpr("if(id < 50, 0, id % 7) k", "id b")
    pairs = lambda df: sorted(map(tuple, df.select("k", "a", "b").collect()))
    assert pairs(spread_join(left, right, "k", "b", rows_per_slice)) == pairs(left.join(right, "k"))


def test_a_day_and_a_second_ends_a_session(spark):
    rows = [(f"r{i}", "u", "b", float(at)) for i, at in enumerate([0, 86_400, 172_801, 172_801 + 86_400])]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, review_date double")
    assert sorted((r.duration_seconds, r.n_reviews) for r in reviewer_sessions(df).collect()) == [(86_400, 2), (86_400, 2)]


def test_recommendations_follow_taste_and_skip_what_was_reviewed(spark):
    """Made-up ratings: half of the users like the listings a*, the others b*."""
    rng, rows = np.random.default_rng(2), []
    for u in range(60):
        for i in rng.choice(60, 25, replace=False):
            liked = (u % 2 == 0) == (i < 30)
            rows.append((f"r{u}-{i}", f"u{u}", f"{'a' if i < 30 else 'b'}{i}", "", 1.0, int(5 if liked else 1)))
    rows += [("q1", "u0", "a99", "", 1.0, None), ("q2", "silent", "a1", "", 1.0, 0), ("q3", "u1", "unknown", "", 1.0, 5)]
    listings = spark.createDataFrame([(f"{'a' if i < 30 else 'b'}{i}",) for i in range(60)] + [("a99",), ("unrated",)], "business_id string")
    found = recommendations.recommend_businesses(spark.createDataFrame(rows, RATED_REVIEW_SCHEMA), listings).collect()
    reviewed = {(r[1], r[2]) for r in rows}
    by_user = {}
    for r in found:
        by_user.setdefault(r.user_id, []).append((r["rank"], r.business_id, r.predicted_stars))
        assert (r.user_id, r.business_id) not in reviewed and r.business_id not in ("unknown", "unrated", "a99")
    assert len(by_user) == 60
    for user, best in by_user.items():
        best.sort()
        assert [b[0] for b in best] == list(range(1, 11)) and [b[2] for b in best] == sorted((b[2] for b in best), reverse=True)
        wanted = "a" if int(user[1:]) % 2 == 0 else "b"
        assert np.mean([b[1][0] == wanted for b in best]) > 0.9


def test_recommendations_are_the_best_of_all_listings(spark, monkeypatch):
    """Made-up vectors: every user's ten best, over several blocks and portions, are those of scoring all pairs."""
    rng = np.random.default_rng(5)
    users, items = rng.normal(0, 0.3, (23, 4)), rng.normal(0, 0.3, (1500, 4))
    table = lambda key, rows: spark.createDataFrame([(f"{key[0]}{i}", v.tolist()) for i, v in enumerate(rows)], f"{key} string, vector array<double>")
    model = recommendations.RatingModel(3.0, table("user_id", users), table("business_id", items))
    monkeypatch.setattr(recommendations, "fit_ratings", lambda rated: model)
    monkeypatch.setattr(recommendations, "USER_BLOCK", 10)
    monkeypatch.setattr(recommendations, "ITEM_BLOCK", 700)
    scores = users[:, :1] + items[:, 0] + users[:, 1:] @ items[:, 1:].T
    # the first users have reviewed the listings that suit them best; one has reviewed all but three
    seen = {(u, int(i)) for u in range(12) for i in np.argsort(-scores[u])[:5 * u]} | {(22, i) for i in range(1497)}
    reviews = spark.createDataFrame([(f"r{u}-{i}", f"u{u}", f"b{i}", "", 1.0, 3) for u, i in seen], RATED_REVIEW_SCHEMA)
    found = {}
    for r in recommendations.recommend_businesses(reviews, model.businesses).orderBy("user_id", "rank").collect():
        found.setdefault(int(r.user_id[1:]), []).append(r.business_id)
    for u, i in seen:
        scores[u, i] = -np.inf
    for u in range(23):
        assert found[u] == [f"b{i}" for i in np.argsort(-scores[u])[:3 if u == 22 else 10]]


def test_later_ratings_are_predicted_better_than_by_the_mean(spark, data_root):
    rated = load_rated_reviews(spark, os.path.join(data_root, "sf0.1"))
    errors = recommendations.prediction_errors(recommendations.check_on_later_ratings(rated)).first()
    assert errors.n_ratings > 1000 and errors.error <= 0.9 * errors.error_of_mean


def load_businesses_like(spark):
    return spark.createDataFrame([("b",)], "business_id string")
