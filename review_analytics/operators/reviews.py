"""Analyses of the review table: counts, lengths, times and rankings.

Unless an analysis says otherwise every review row counts, exact re-deliveries
included, as the source files deliver them.  Analyses that count reviews as
distinct review_id values say so and de-duplicate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import decode_base64_text, text_length
from ..functions.time import calendar_year, format_time, review_time, utc_fields
from .common import count_by, distinct_by, distinct_rows, top_k_by_count

# Review time on the DuckDB side: whole seconds toward zero, as UTC.
_SQL_TIME = "make_timestamp(CAST(trunc(review_date) AS BIGINT) * 1000000)"


def table_row_counts(businesses: DataFrame, reviews: DataFrame, friendships: DataFrame) -> DataFrame:
    """Rows in each of the three tables, repeated rows and rows with nulls included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in (("business_table", businesses), ("review_table", reviews),
                         ("friendship_graph", friendships))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TABLE_ROW_COUNTS_SQL = """
SELECT 'business_table' AS table_name, count(*) AS n_rows FROM businesses
UNION ALL SELECT 'review_table', count(*) FROM reviews
UNION ALL SELECT 'friendship_graph', count(*) FROM friendships
"""


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct non-null user_id values."""
    return reviews.agg(F.count_distinct("user_id").alias("n_users"))


DISTINCT_REVIEWERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM reviews"


def decoded_reviews(reviews: DataFrame) -> DataFrame:
    """Every review row with its text decoded, its length and its review time."""
    return reviews.select(
        "review_id", "user_id", "business_id",
        decode_base64_text("review_text").alias("review_text"),
        review_time("review_date").alias("review_time"),
    ).withColumn("text_length", text_length("review_text"))


def decode_review_text(reviews: DataFrame) -> DataFrame:
    """The typed review table: one row per review_id, text decoded, time converted."""
    return decoded_reviews(distinct_by(reviews, "review_id")).select(
        "review_id", "user_id", "business_id", "review_text", "text_length", "review_time")


def avg_review_length(reviews: DataFrame) -> DataFrame:
    """Mean decoded length in code points over rows whose text decodes."""
    lengths = text_length(decode_base64_text("review_text"))
    return reviews.agg(F.avg(lengths).alias("avg_length"))


def reviews_per_year(reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rows per calendar year of review time on ``zone``'s clock; null dates form one row."""
    years = reviews.select(calendar_year("review_date", zone).alias("year"))
    return count_by(years, "year", "n_reviews")


REVIEWS_PER_YEAR_SQL = f"""
SELECT CAST(year({_SQL_TIME}) AS INTEGER) AS year, count(*) AS n_reviews
FROM reviews GROUP BY 1
"""

REVIEWS_PER_YEAR_LOCAL_SQL = f"""
SELECT CAST(year(timezone('Europe/Oslo', {_SQL_TIME} AT TIME ZONE 'UTC')) AS INTEGER) AS year,
       count(*) AS n_reviews
FROM reviews GROUP BY 1
"""


def review_time_span(reviews: DataFrame) -> DataFrame:
    """Earliest and latest review time, nulls ignored."""
    t = review_time("review_date")
    return reviews.agg(F.min(t).alias("first_review"), F.max(t).alias("last_review"))


REVIEW_TIME_SPAN_SQL = f"""
SELECT min({_SQL_TIME}) AS first_review, max({_SQL_TIME}) AS last_review FROM reviews
"""


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Per user: review rows, total and mean decoded length (rows with text only)."""
    lengths = text_length(decode_base64_text("review_text"))
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(lengths).alias("total_length"),
        F.avg(lengths).alias("avg_length"),
    )


def activity_length_correlation(reviews: DataFrame) -> DataFrame:
    """Pearson r between a reviewer's review count and mean length, one point per user.

    Written as population covariance over the product of population standard
    deviations with ``try_divide``, so a constant measure or a single user
    yields null instead of a division error.
    """
    stats = reviewer_stats(reviews).where(F.col("avg_length").isNotNull())
    x = F.col("n_reviews").cast("double")
    y = F.col("avg_length")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    return stats.agg(F.when(F.count(F.lit(1)) >= 2, clamped).alias("pearson_r"))


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Per user: rows, rows with decodable text, total length, first and last review time.

    This one aggregation (one scan, one decode of the text) holds everything
    the review summaries need: distinct reviewers, mean length, time span and
    the activity-length correlation are all small aggregates over it.
    """
    lengths = text_length(decode_base64_text("review_text"))
    t = review_time("review_date")
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(lengths).alias("n_texts"),
        F.sum(lengths).alias("total_length"),
        F.min(t).alias("first_review"),
        F.max(t).alias("last_review"),
    )


def profile_summary(profile: DataFrame) -> DataFrame:
    """One row from :func:`reviewer_profile`: rows, reviewers, mean length, span and Pearson r."""
    qualifies = F.col("n_texts") > 0
    x = F.when(qualifies, F.col("n_reviews").cast("double"))
    y = F.when(qualifies, F.col("total_length") / F.col("n_texts"))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return profile.agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("total_length"), F.sum("n_texts")).alias("avg_length"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
        F.when(F.count(x) >= 2, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("pearson_r"),
    )


def top_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` business ids with the most review rows, known listings or not."""
    return top_k_by_count(reviews, "business_id", "n_reviews", k)


TOP_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank,
       business_id, n_reviews
FROM (SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id)
ORDER BY n_reviews DESC, business_id LIMIT 10
"""


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most review rows."""
    return top_k_by_count(reviews, "user_id", "n_reviews", k)


TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank,
       user_id, n_reviews
FROM (SELECT user_id, count(*) AS n_reviews FROM reviews GROUP BY user_id)
ORDER BY n_reviews DESC, user_id LIMIT 20
"""


def format_review_time(reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each review's time as ``yyyy-MM-dd HH:mm:ss`` on ``zone``'s clock."""
    return distinct_rows(reviews.select("review_id", "review_date")).select(
        "review_id", format_time("review_date", zone).alias("review_time_text"))


FORMAT_REVIEW_TIME_SQL = f"""
SELECT DISTINCT review_id, strftime({_SQL_TIME}, '%Y-%m-%d %H:%M:%S') AS review_time_text
FROM reviews
"""


def _dated_distinct_reviews(reviews: DataFrame, *cols: str) -> DataFrame:
    unique = distinct_rows(reviews.select("review_id", "review_date", *cols))
    return unique.where(F.col("review_date").isNotNull()).withColumn(
        "review_time", review_time("review_date"))


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and active users per UTC year and month.

    Reviews are counted per (month, user) first, so the active users are a
    plain count of those rows and a prolific reviewer is one row per month.
    """
    dated = _dated_distinct_reviews(reviews, "user_id")
    f = utc_fields(F.col("review_time"))
    per_user = dated.groupBy(f["year"].alias("year"), f["month"].alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("year", "month").agg(
        F.sum("n").alias("n_reviews"), F.count("user_id").alias("n_users"))


MONTHLY_REVIEW_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, user_id, review_date FROM reviews WHERE review_date IS NOT NULL)
SELECT CAST(year({_SQL_TIME}) AS INTEGER) AS year, CAST(month({_SQL_TIME}) AS INTEGER) AS month,
       count(*) AS n_reviews, count(DISTINCT user_id) AS n_users
FROM r GROUP BY 1, 2
"""


def review_weekday_hour(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per UTC ISO weekday (1 = Monday) and hour."""
    dated = _dated_distinct_reviews(reviews)
    f = utc_fields(F.col("review_time"))
    return dated.groupBy(f["weekday"].alias("weekday"), f["hour"].alias("hour")).agg(
        F.count(F.lit(1)).alias("n_reviews"))


REVIEW_WEEKDAY_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, review_date FROM reviews WHERE review_date IS NOT NULL)
SELECT CAST(isodow({_SQL_TIME}) AS INTEGER) AS weekday, CAST(hour({_SQL_TIME}) AS INTEGER) AS hour,
       count(*) AS n_reviews
FROM r GROUP BY 1, 2
"""


def reviewer_year_activity(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and distinct businesses per user and UTC year.

    Reviews are counted per (user, year, listing) first, so the listings are
    a plain count of those rows rather than a distinct aggregate.
    """
    dated = _dated_distinct_reviews(reviews, "user_id", "business_id")
    year = utc_fields(F.col("review_time"))["year"].alias("year")
    per_listing = dated.groupBy("user_id", year, "business_id").agg(F.count(F.lit(1)).alias("n"))
    return per_listing.groupBy("user_id", "year").agg(
        F.sum("n").alias("n_reviews"), F.count("business_id").alias("n_businesses"))


REVIEWER_YEAR_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, review_date FROM reviews
           WHERE review_date IS NOT NULL)
SELECT user_id, CAST(year({_SQL_TIME}) AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses
FROM r GROUP BY 1, 2
"""


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id with the five stored columns (text still base64)."""
    return distinct_by(reviews, "review_id")


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT review_id, user_id, business_id, review_text, review_date FROM reviews"


def new_reviewers_per_month(reviews: DataFrame) -> DataFrame:
    """Reviewers whose first dated review falls in each UTC year and month.

    Each reviewer's first review time is one ``min`` per user (combined in the
    map tasks, so a prolific reviewer costs one row per task), and the
    cohorts are then counted per month.  Also returns the running total of
    reviewers seen up to that month, a window over the cohort table, which
    has at most one row per calendar month.
    """
    first = (reviews.where(F.col("review_date").isNotNull())
             .groupBy("user_id").agg(F.min(review_time("review_date")).alias("first_review")))
    f = utc_fields(F.col("first_review"))
    cohorts = first.groupBy(f["year"].alias("year"), f["month"].alias("month")).agg(
        F.count(F.lit(1)).alias("n_new_reviewers"))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cohorts.withColumn("n_reviewers_so_far", F.sum("n_new_reviewers").over(running))


NEW_REVIEWERS_PER_MONTH_SQL = f"""
WITH f AS (SELECT user_id, min({_SQL_TIME}) AS t FROM reviews WHERE review_date IS NOT NULL
           GROUP BY user_id),
c AS (SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
             count(*) AS n_new_reviewers FROM f GROUP BY 1, 2)
SELECT year, month, n_new_reviewers,
       CAST(sum(n_new_reviewers) OVER (ORDER BY year, month) AS BIGINT) AS n_reviewers_so_far
FROM c
"""


def repeat_reviewers_per_business(reviews: DataFrame) -> DataFrame:
    """Per business id: distinct reviewers, and those who reviewed it more than once.

    Reviews count as distinct review ids.  One keyed count per
    (business, reviewer) pair, then one per business, so a popular listing
    is spread over its reviewers before it is summed.
    """
    pairs = distinct_rows(reviews.select("review_id", "business_id", "user_id")).groupBy(
        "business_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviewers"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_repeat_reviewers"),
        F.sum("n").alias("n_reviews"))


REPEAT_REVIEWERS_PER_BUSINESS_SQL = """
WITH p AS (SELECT business_id, user_id, count(*) AS n
           FROM (SELECT DISTINCT review_id, business_id, user_id FROM reviews) GROUP BY 1, 2)
SELECT business_id, count(*) AS n_reviewers, count(*) FILTER (WHERE n > 1) AS n_repeat_reviewers,
       sum(n) AS n_reviews
FROM p GROUP BY business_id
"""



def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the reviewers who started in a UTC year, how many reviewed in it and in each later year.

    Each reviewer is reduced to the set of their years first; the smallest is their cohort.  Undated
    reviews are left out.  Returns cohort_year, year, n_cohort, n_active and active_share.
    """
    years = (reviews.where(F.col("review_date").isNotNull()).groupBy("user_id")
             .agg(F.collect_set(calendar_year()).alias("years")))
    active = (years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
              .groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_active")))
    # the window is over one row per year
    cohort = F.first("n_active").over(Window.partitionBy("cohort_year").orderBy("year"))
    return active.select("cohort_year", "year", cohort.alias("n_cohort"), "n_active").withColumn(
        "active_share", F.col("n_active") / F.col("n_cohort"))


REVIEWER_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT user_id, year({_SQL_TIME}) AS year FROM reviews WHERE review_date IS NOT NULL),
c AS (SELECT user_id, min(year) AS cohort_year FROM y GROUP BY 1),
n AS (SELECT cohort_year, count(*) AS n_cohort FROM c GROUP BY 1)
SELECT cohort_year, year, any_value(n_cohort) AS n_cohort, count(*) AS n_active, count(*) / any_value(n_cohort) AS active_share
FROM y JOIN c USING (user_id) JOIN n USING (cohort_year) GROUP BY 1, 2
"""
