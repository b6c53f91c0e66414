"""Analyses that join reviews to listings or to the friendship graph.

Join strategy is left to Spark: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger is a
sort-merge join, and adaptive execution re-plans with the real sizes and
splits skewed partitions.  Where a review-side aggregate is all a join needs,
reviews are aggregated per key first, so a hot listing or reviewer reaches the
join as one row per key instead of one row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_base64_text, text_length
from ..functions.time import review_time, utc_fields
from .businesses import SQL_TOKENS, listing_tokens
from .common import distinct_rows, pair_overlap

ENRICHED_COLUMNS = [
    "business_id", "review_id", "user_id", "review_text", "review_time", "name", "address",
    "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "categories",
]

_SQL_TIME = "make_timestamp(CAST(trunc(review_date) AS BIGINT) * 1000000)"


def enriched_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join of every review row to every listing row with the same business_id."""
    r = reviews.select("business_id", "review_id", "user_id", "review_text",
                       review_time("review_date").alias("review_time"))
    return r.join(businesses, "business_id", "inner").select(*ENRICHED_COLUMNS)


ENRICHED_REVIEWS_SQL = f"""
SELECT r.business_id, r.review_id, r.user_id, r.review_text, {_SQL_TIME} AS review_time,
       b.name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude, b.stars,
       b.review_count, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""


def _review_facts(reviews: DataFrame, with_length: bool = False) -> DataFrame:
    """One narrow row per distinct review_id (text reduced to its length if asked)."""
    cols = [F.col("review_id"), F.col("user_id"), F.col("business_id"),
            review_time("review_date").alias("review_time")]
    if with_length:
        cols.append(text_length(decode_base64_text("review_text")).alias("text_length"))
    return distinct_rows(reviews.select(*cols))


def _per_listing_reviews(facts: DataFrame) -> DataFrame:
    """Per business_id: reviews, distinct reviewers, time span and length totals.

    Reviews are first combined per (listing, reviewer), so the distinct
    reviewer count is a plain count of those rows and no row is duplicated
    for a distinct aggregate; a listing with many reviews is spread over its
    reviewers before it is summed.
    """
    per_pair = [F.count(F.lit(1)).alias("n"), F.min("review_time").alias("first_review"),
                F.max("review_time").alias("last_review")]
    per_listing = [F.sum("n").alias("n_reviews"), F.count("user_id").alias("n_reviewers"),
                   F.min("first_review").alias("first_review"),
                   F.max("last_review").alias("last_review")]
    if "text_length" in facts.columns:
        per_pair += [F.count("text_length").alias("n_texts"),
                     F.sum("text_length").alias("total_length")]
        per_listing += [F.sum("n_texts").alias("n_texts"),
                        F.sum("total_length").alias("total_length")]
    pairs = facts.groupBy("business_id", "user_id").agg(*per_pair)
    return pairs.groupBy("business_id").agg(*per_listing)


def business_review_summary(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per listing: its descriptive columns and the statistics of its reviews."""
    per_business = _per_listing_reviews(_review_facts(reviews, with_length=True)).select(
        "business_id", "n_reviews", "n_reviewers", "first_review", "last_review",
        F.try_divide(F.col("total_length"), F.col("n_texts")).alias("avg_length"))
    listings = distinct_rows(businesses.select("business_id", "name", "city", "stars"))
    return (listings.join(per_business, "business_id", "left")
            .fillna({"n_reviews": 0, "n_reviewers": 0})
            .select("business_id", "name", "city", "stars", "n_reviews", "n_reviewers",
                    "first_review", "last_review", "avg_length"))


def city_review_activity(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct dated reviews of known listings per exact city and UTC year."""
    facts = _review_facts(reviews).where(F.col("review_time").isNotNull())
    per_business_year = facts.groupBy(
        "business_id", utc_fields(F.col("review_time"))["year"].alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    listings = distinct_rows(businesses.select("business_id", "city"))
    joined = per_business_year.join(listings, "business_id", "inner")
    return joined.groupBy("city", "year").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_businesses"))


CITY_REVIEW_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, business_id, review_date FROM reviews WHERE review_date IS NOT NULL),
l AS (SELECT DISTINCT business_id, city FROM businesses)
SELECT l.city, CAST(year({_SQL_TIME}) AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT r.business_id) AS n_businesses
FROM r JOIN l ON r.business_id = l.business_id GROUP BY 1, 2
"""


def _reviews_per_business(reviews: DataFrame) -> DataFrame:
    return _review_facts(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))


def category_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per non-empty token: listings carrying it and distinct reviews of those listings."""
    tokens = listing_tokens(businesses)
    joined = tokens.join(_reviews_per_business(reviews), "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_reviews"))


CATEGORY_REVIEW_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT business_id, categories FROM businesses),
t AS (SELECT DISTINCT business_id, category
      FROM (SELECT business_id, unnest({SQL_TOKENS}) AS category FROM l) WHERE category <> ''),
r AS (SELECT business_id, count(*) AS n FROM (SELECT DISTINCT review_id, business_id FROM reviews)
      GROUP BY business_id)
SELECT t.category, count(*) AS n_businesses, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_reviews
FROM t LEFT JOIN r ON r.business_id = t.business_id GROUP BY t.category
"""


def reviewer_business_reach(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per user: distinct reviews, listings and cities reviewed, and reviews of unknown ids."""
    pairs = _review_facts(reviews).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"))
    listings = distinct_rows(businesses.select("business_id", "city")).withColumn(
        "known", F.lit(True))
    joined = pairs.join(listings, "business_id", "left")
    # Combine per (user, city) first, so the cities are a plain count of rows.
    per_city = joined.groupBy("user_id", "city").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_b"),
        F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("n_unknown"))
    return per_city.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.sum("n_b").alias("n_businesses"),
        F.count("city").alias("n_cities"),
        F.coalesce(F.sum("n_unknown"), F.lit(0)).cast("long").alias("n_unknown"),
    )


REVIEWER_BUSINESS_REACH_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id FROM reviews),
l AS (SELECT DISTINCT business_id, city FROM businesses)
SELECT r.user_id, count(*) AS n_reviews, count(DISTINCT r.business_id) AS n_businesses,
       count(DISTINCT l.city) AS n_cities,
       count(*) FILTER (WHERE l.business_id IS NULL) AS n_unknown
FROM r LEFT JOIN l ON r.business_id = l.business_id GROUP BY r.user_id
"""


def friend_review_overlap(friendships: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct edge between different users: listings both users reviewed.

    Only the smaller of the two users' listing sets is walked per edge and
    probed against the other (see :func:`pair_overlap`), so no pairs of users
    are formed inside a listing, however popular it is.
    """
    edges = (friendships.where(F.col("src_user_id").isNotNull() & F.col("dst_user_id").isNotNull()
                               & (F.col("src_user_id") != F.col("dst_user_id")))
             .select("src_user_id", "dst_user_id").distinct())
    user_business = reviews.select("user_id", "business_id").distinct()
    return pair_overlap(edges, "src_user_id", "dst_user_id", user_business, "user_id", "business_id")


FRIEND_REVIEW_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT src_user_id, dst_user_id FROM friendships
           WHERE src_user_id IS NOT NULL AND dst_user_id IS NOT NULL AND src_user_id <> dst_user_id),
ub AS (SELECT DISTINCT user_id, business_id FROM reviews)
SELECT e.src_user_id, e.dst_user_id, count(*) AS n_common
FROM e JOIN ub a ON a.user_id = e.src_user_id
       JOIN ub b ON b.user_id = e.dst_user_id AND b.business_id = a.business_id
GROUP BY 1, 2
"""


def reviewer_degree_profile(reviews: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews next to out-degree and in-degree (edge rows)."""
    per_user = _review_facts(reviews).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    out_deg = friendships.groupBy(F.col("src_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    in_deg = friendships.where(F.col("dst_user_id").isNotNull()).groupBy(
        F.col("dst_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (per_user.join(out_deg, "user_id", "left").join(in_deg, "user_id", "left")
            .fillna({"out_degree": 0, "in_degree": 0})
            .select("user_id", "n_reviews", "out_degree", "in_degree"))


REVIEWER_DEGREE_PROFILE_SQL = """
WITH u AS (SELECT user_id, count(*) AS n_reviews FROM (SELECT DISTINCT review_id, user_id FROM reviews)
           GROUP BY user_id),
o AS (SELECT src_user_id AS user_id, count(*) AS d FROM friendships GROUP BY 1),
i AS (SELECT dst_user_id AS user_id, count(*) AS d FROM friendships WHERE dst_user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, u.n_reviews, coalesce(o.d, 0) AS out_degree, coalesce(i.d, 0) AS in_degree
FROM u LEFT JOIN o ON o.user_id = u.user_id LEFT JOIN i ON i.user_id = u.user_id
"""


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids named by reviews but missing from the listings, with review statistics."""
    per_business = _per_listing_reviews(_review_facts(reviews)).select(
        "business_id", "n_reviews", F.col("n_reviewers").alias("n_users"),
        "first_review", "last_review")
    known = businesses.select("business_id")
    return per_business.join(known, "business_id", "left_anti")


ORPHAN_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, review_date FROM reviews)
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       min({_SQL_TIME}) AS first_review, max({_SQL_TIME}) AS last_review
FROM r WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
GROUP BY business_id
"""


def reviewer_category_profile(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per user and token: the user's distinct reviews of listings carrying the token."""
    pairs = _review_facts(reviews).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"))
    joined = pairs.join(listing_tokens(businesses), "business_id", "inner")
    return joined.groupBy("user_id", "category").agg(F.sum("n").alias("n_reviews"))


REVIEWER_CATEGORY_PROFILE_SQL = f"""
WITH l AS (SELECT DISTINCT business_id, categories FROM businesses),
t AS (SELECT DISTINCT business_id, category
      FROM (SELECT business_id, unnest({SQL_TOKENS}) AS category FROM l) WHERE category <> ''),
r AS (SELECT DISTINCT review_id, user_id, business_id FROM reviews)
SELECT r.user_id, t.category, count(*) AS n_reviews
FROM r JOIN t ON t.business_id = r.business_id GROUP BY 1, 2
"""


def first_reviews_per_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """The earliest dated review of each known listing; ties go to the smaller review_id.

    ``min`` over a (time, review_id, user_id) struct is combined inside each
    task, so a listing with millions of reviews still reaches the final
    aggregate as one row per task.
    """
    dated = reviews.where(F.col("review_date").isNotNull()).select(
        "business_id",
        F.struct(review_time("review_date").alias("review_time"), "review_id", "user_id")
        .alias("first"))
    first = dated.groupBy("business_id").agg(F.min("first").alias("first"))
    known = businesses.select("business_id")
    return (first.join(known, "business_id", "left_semi")
            .select("business_id", "first.review_id", "first.user_id", "first.review_time"))


FIRST_REVIEWS_PER_BUSINESS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, {_SQL_TIME} AS review_time
           FROM reviews WHERE review_date IS NOT NULL
             AND business_id IN (SELECT business_id FROM businesses)),
o AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_time, review_id) AS rn FROM r)
SELECT business_id, review_id, user_id, review_time FROM o WHERE rn = 1
"""


def category_yearly_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per non-empty category token and UTC year: distinct dated reviews of listings carrying it.

    Reviews are first counted per (listing, year), so the join with the
    listing tokens sees one row per listing and year, however popular the
    listing is.
    """
    facts = _review_facts(reviews).where(F.col("review_time").isNotNull())
    per_business_year = facts.groupBy(
        "business_id", utc_fields(F.col("review_time"))["year"].alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_business_year.join(listing_tokens(businesses), "business_id")
    return joined.groupBy("category", "year").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_businesses"))


CATEGORY_YEARLY_REVIEWS_SQL = f"""
WITH l AS (SELECT DISTINCT business_id, categories FROM businesses),
t AS (SELECT DISTINCT business_id, category
      FROM (SELECT business_id, unnest({SQL_TOKENS}) AS category FROM l) WHERE category <> ''),
r AS (SELECT DISTINCT review_id, business_id, review_date FROM reviews WHERE review_date IS NOT NULL)
SELECT t.category, CAST(year({_SQL_TIME}) AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT r.business_id) AS n_businesses
FROM r JOIN t ON t.business_id = r.business_id GROUP BY 1, 2
"""


def reviewer_friend_activity(reviews: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per reviewer: distinct friends (out-edges to other users) and how many of them review too.

    The set of reviewers is one distinct projection; the edge list is
    de-duplicated and marked against it with a left join on the friend's id,
    then counted per source, so a user with millions of friends is summed in
    the map tasks.
    """
    reviewers = reviews.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    edges = (friendships.where(F.col("dst_user_id").isNotNull()
                               & (F.col("src_user_id") != F.col("dst_user_id")))
             .select(F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("friend"))
             .distinct())
    marked = edges.join(reviewers.select(F.col("user_id").alias("friend"), F.lit(1).alias("reviews")),
                        "friend", "left")
    counts = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_friends"),
        F.count("reviews").alias("n_reviewing_friends"))
    return (reviewers.join(counts, "user_id", "left")
            .fillna({"n_friends": 0, "n_reviewing_friends": 0}))


REVIEWER_FRIEND_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL),
e AS (SELECT DISTINCT src_user_id AS user_id, dst_user_id AS friend FROM friendships
      WHERE dst_user_id IS NOT NULL AND src_user_id <> dst_user_id),
c AS (SELECT e.user_id, count(*) AS n_friends,
             count(*) FILTER (WHERE e.friend IN (SELECT user_id FROM u)) AS n_reviewing_friends
      FROM e GROUP BY e.user_id)
SELECT u.user_id, coalesce(c.n_friends, 0) AS n_friends,
       coalesce(c.n_reviewing_friends, 0) AS n_reviewing_friends
FROM u LEFT JOIN c ON c.user_id = u.user_id
"""



def reviewer_sessions(reviews: DataFrame, gap_seconds: int = 86_400) -> DataFrame:
    """Bursts of reviews by one reviewer: each follows the one before by at most ``gap_seconds``.

    Counts distinct dated reviews.  Spark's session windows group them, so no
    reviewer's whole history is one window.
    """
    dated = (reviews.where(F.col("review_date").isNotNull()).select("review_id", "user_id", "business_id", "review_date")
             .distinct().select("user_id", "business_id", review_time().alias("at")))
    # windows that only touch are joined too
    burst = F.session_window("at", f"{gap_seconds} seconds").alias("burst")
    found = dated.groupBy("user_id", burst).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.count(F.lit(1)).alias("n_reviews"),
        F.size(F.collect_set("business_id")).cast("long").alias("n_businesses"))
    return found.select("user_id", "session_start", "session_end",
                        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration_seconds"),
                        "n_reviews", "n_businesses")


REVIEWER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, CAST(trunc(review_date) AS BIGINT) AS s
           FROM reviews WHERE review_date IS NOT NULL),
g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY user_id ORDER BY s, review_id) <= 86400 THEN 0 ELSE 1 END AS new
      FROM r),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY s, review_id ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_id, make_timestamp(min(s) * 1000000) AS session_start, make_timestamp(max(s) * 1000000) AS session_end,
       max(s) - min(s) AS duration_seconds, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses
FROM n GROUP BY user_id, k
"""


def city_friend_density(friendships: DataFrame, reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per city, the share of friendship edges whose two users both reviewed listings there.

    Each reviewer has one row with all their cities.  Edges first lose those with
    a user who reviewed nowhere, then meet the cities of both users, and only the
    shared cities become rows, which are counted before they are shuffled.
    """
    cities = businesses.where(F.col("city").isNotNull()).select("business_id", "city").distinct()
    there = (reviews.select("user_id", "business_id").distinct().join(cities, "business_id")
             .select("user_id", "city").distinct())
    edges = (friendships.where(F.col("src_user_id") != F.col("dst_user_id")).select("src_user_id", "dst_user_id").distinct())
    visited = there.groupBy("user_id").agg(F.collect_list("city").alias("cities"))
    of = lambda user, cities: visited.select(F.col("user_id").alias(user), F.col("cities").alias(cities))
    shared = (edges.join(of("src_user_id", "_").drop("_"), "src_user_id", "left_semi")
              .join(of("dst_user_id", "_there"), "dst_user_id").join(of("src_user_id", "_here"), "src_user_id")
              .select(F.explode(F.array_intersect("_here", "_there")).alias("city"))
              .groupBy("city").agg(F.count(F.lit(1)).alias("n_edges")))
    total = edges.agg(F.count(F.lit(1))).scalar()
    return (there.groupBy("city").agg(F.count(F.lit(1)).alias("n_reviewers")).join(shared, "city", "left")
            .select("city", "n_reviewers", F.coalesce("n_edges", F.lit(0).cast("long")).alias("n_edges"))
            .withColumn("edge_share", F.try_divide("n_edges", total)))


CITY_FRIEND_DENSITY_SQL = """
WITH u AS (SELECT DISTINCT r.user_id, b.city FROM reviews r JOIN businesses b USING (business_id)
           WHERE b.city IS NOT NULL AND r.user_id IS NOT NULL),
e AS (SELECT DISTINCT src_user_id AS s, dst_user_id AS d FROM friendships WHERE src_user_id <> dst_user_id),
c AS (SELECT a.city, count(*) AS n FROM e JOIN u a ON a.user_id = e.s JOIN u b ON b.user_id = e.d AND b.city = a.city
      GROUP BY a.city)
SELECT u.city, count(*) AS n_reviewers, coalesce(max(c.n), 0) AS n_edges,
       coalesce(max(c.n), 0) / nullif((SELECT count(*) FROM e), 0) AS edge_share
FROM u LEFT JOIN c ON c.city = u.city GROUP BY u.city
"""
