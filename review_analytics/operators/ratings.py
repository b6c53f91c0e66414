"""Analyses of the stars that reviewers gave.

A rating is a distinct review_id with 1 to 5 stars; rows with other stars or none are no ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import calendar_year, review_time
from .common import distinct_rows


def ratings(rated_reviews: DataFrame, *columns: str) -> DataFrame:
    """Distinct ratings with their stars and the named columns."""
    return distinct_rows(rated_reviews.where(F.col("stars").between(1, 5)).select("review_id", "stars", *columns))


def reviewer_rating_bias(rated_reviews: DataFrame) -> DataFrame:
    """Per reviewer: their mean stars against those that other people gave the same listings.

    A listing's sums less the reviewer's own give the others' mean exactly, so no rating ever meets
    another one.  Ratings of listings that nobody else rated are left out.  Returns user_id, n_ratings,
    own_stars, others_stars and bias.
    """
    own = (ratings(rated_reviews, "user_id", "business_id").groupBy("business_id", "user_id")
           .agg(F.sum("stars").alias("own"), F.count(F.lit(1)).alias("n")))
    everyone = own.groupBy("business_id").agg(F.sum("own").alias("all"), F.sum("n").alias("n_all"))
    others = own.join(everyone, "business_id").where(F.col("n_all") > F.col("n")).withColumn(
        "others", (F.col("all") - F.col("own")) / (F.col("n_all") - F.col("n")))
    per_user = others.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"), (F.sum("own") / F.sum("n")).alias("own_stars"),
        (F.sum(F.col("others") * F.col("n")) / F.sum("n")).alias("others_stars"))
    return per_user.withColumn("bias", F.round(F.col("own_stars") - F.col("others_stars"), 6))


REVIEWER_RATING_BIAS_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM rated_reviews WHERE stars BETWEEN 1 AND 5),
o AS (SELECT a.user_id, a.stars, (SELECT avg(b.stars) FROM r b WHERE b.business_id = a.business_id AND b.user_id <> a.user_id) AS others
      FROM r a)
SELECT user_id, count(*) AS n_ratings, avg(stars) AS own_stars, avg(others) AS others_stars,
       round(avg(stars) - avg(others), 6) AS bias
FROM o WHERE others IS NOT NULL GROUP BY user_id
"""


def business_rating_trends(rated_reviews: DataFrame) -> DataFrame:
    """Per listing and UTC year with a dated rating: mean stars, and the change since the last such year.

    Only the yearly sums of a listing are put in order, so a busy listing is no larger than others.
    Returns business_id, year, n_ratings, mean_stars and change; change is null in the first year.
    """
    dated = ratings(rated_reviews.where(F.col("review_date").isNotNull()), "business_id", "review_date")
    yearly = dated.groupBy("business_id", calendar_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars"))
    before = F.lag("mean_stars").over(Window.partitionBy("business_id").orderBy("year"))
    return yearly.withColumn("change", F.col("mean_stars") - before)


BUSINESS_RATING_TRENDS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, stars, year(make_timestamp(CAST(trunc(review_date) AS BIGINT) * 1000000)) AS year
           FROM rated_reviews WHERE stars BETWEEN 1 AND 5 AND review_date IS NOT NULL),
y AS (SELECT business_id, year, count(*) AS n_ratings, avg(stars) AS mean_stars FROM r GROUP BY 1, 2)
SELECT *, mean_stars - lag(mean_stars) OVER (PARTITION BY business_id ORDER BY year) AS change FROM y
"""


def _earlier_ratings(dated: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and second with a rating: number and mean stars of the key's ratings before that second.

    Seconds are summed up within their day and days within their key.  So one task puts in order the
    seconds of one day or the days of one key, however many ratings the key has.
    """
    seconds = (dated.groupBy(key, "second").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
               .withColumn("day", F.floor(F.col("second") / 86400)))
    days = seconds.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(column: str, order: str, *keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    days = days.select(key, "day", before("n", "day", key).alias("n_days"), before("total", "day", key).alias("total_days"))
    summed = seconds.select(key, "second", "day", before("n", "second", key, "day").alias("n"),
                            before("total", "second", key, "day").alias("total")).join(days, [key, "day"])
    n = F.col("n") + F.col("n_days")
    return summed.select(key, "second", n.alias(f"{name}_ratings"),
                         F.when(n > 0, (F.col("total") + F.col("total_days")) / n).alias(f"{name}_stars"))


def ratings_with_history(rated_reviews: DataFrame) -> DataFrame:
    """Each dated rating with what was known just before it, to study or predict ratings without looking ahead.

    Returns review_id, stars, and the number and mean stars of all ratings at earlier seconds: of the same
    listing (business_ratings, business_stars) and by the same reviewer (user_ratings, user_stars).
    Without any, the number is 0 and the mean null.
    """
    dated = (ratings(rated_reviews.where(F.col("review_date").isNotNull()), "business_id", "user_id", "review_date")
             .withColumn("second", F.unix_seconds(review_time())))
    return (dated.join(_earlier_ratings(dated, "business_id", "business"), ["business_id", "second"])
            .join(_earlier_ratings(dated, "user_id", "user"), ["user_id", "second"])
            .select("review_id", "stars", "business_ratings", "business_stars", "user_ratings", "user_stars"))


RATINGS_WITH_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, business_id, stars, CAST(trunc(review_date) AS BIGINT) AS t
           FROM rated_reviews WHERE stars BETWEEN 1 AND 5 AND review_date IS NOT NULL)
SELECT review_id, stars, count(*) OVER b AS business_ratings, avg(stars) OVER b AS business_stars,
       count(*) OVER u AS user_ratings, avg(stars) OVER u AS user_stars
FROM r
WINDOW b AS (PARTITION BY business_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
