"""Listings that a reviewer would probably rate highest, learned from all star ratings.

A rating is taken to be the overall mean, plus how generous the reviewer is, how good the listing is,
and how well the two match: the product of a few numbers of each.  Reviewers and listings are fitted in
turns.  Each turn is a least-squares problem per reviewer (or listing) whose sums Spark aggregates, so
someone with a large share of all ratings costs no task more than others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed
from .ratings import ratings

#: Reviewers and listings that are scored against each other by one task at a time.
USER_BLOCK, ITEM_BLOCK = 10_000, 50_000


@dataclass
class RatingModel:
    """The mean rating, and per user_id and business_id a vector: their own part, then what is matched."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with predicted_stars; whoever has no ratings counts as average."""
        found = (pairs.join(self.users.withColumnRenamed("vector", "_u"), "user_id", "left")
                 .join(self.businesses.withColumnRenamed("vector", "_b"), "business_id", "left"))
        own = lambda v: F.coalesce(F.get(v, F.lit(0)), F.lit(0.0))
        rank = F.greatest(F.size("_u"), F.size("_b"))
        match = F.aggregate(F.sequence(F.lit(1), rank - 1), F.lit(0.0), lambda s, i: s + F.get("_u", i) * F.get("_b", i))
        stars = F.lit(self.mean) + own("_u") + own("_b") + F.when(rank > 1, F.coalesce(match, F.lit(0.0))).otherwise(0.0)
        return found.select(*pairs.columns, _as_stars(stars).alias("predicted_stars"))


def _as_stars(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(1.0)), F.lit(5.0))


def _fit_one_side(rows: DataFrame, key: str, other: DataFrame, other_key: str, rank: int, own: float, matched: float) -> DataFrame:
    """The vectors of ``key`` that fit the ratings best, given those of the other side."""
    known = rows.join(other, other_key)
    x = [F.lit(1.0), *[F.get("vector", F.lit(i)) for i in range(1, rank + 1)]]
    y = F.col("off") - F.get("vector", F.lit(0))
    products = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]]
    sums = known.groupBy(key).agg(F.array(*products, *[F.sum(a * y) for a in x]).alias("sums"))
    upper = np.triu_indices(rank + 1)

    @F.pandas_udf("array<double>")
    def solve(column: pd.Series) -> pd.Series:
        values = np.stack(column.to_list())
        left = np.zeros((len(values), rank + 1, rank + 1))
        left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = values[:, : len(upper[0])]
        left += np.diag([own] + [matched] * rank)
        return pd.Series(list(np.linalg.solve(left, values[:, len(upper[0]):, None])[:, :, 0]))

    return sums.select(key, solve("sums").alias("vector"))


def fit_ratings(rated: DataFrame, rank: int = 3, turns: int = 4, own: float = 4.0, matched: float = 6.0) -> RatingModel:
    """Fit on rows of user_id, business_id and stars.

    ``own`` and ``matched`` are the numbers of average ratings that everyone is taken to have besides
    their own, so that few ratings don't say much.  The first matches are drawn by a hash of the id.
    """
    # the rows are joined many times with few columns
    rows = checkpointed(rated.select("user_id", "business_id", "stars"))
    mean = rows.agg(F.avg("stars")).first()[0] or 0.0
    rows = rows.select("user_id", "business_id", (F.col("stars") - F.lit(mean)).alias("off"))
    drawn = [F.pmod(F.xxhash64("business_id", F.lit(i)), F.lit(2001)) / 1000 - 1 for i in range(rank)]
    businesses = rows.select("business_id").distinct().select("business_id", F.array(F.lit(0.0), *drawn).alias("vector"))
    users = None
    for _ in range(turns):
        users = checkpointed(_fit_one_side(rows, "user_id", businesses, "business_id", rank, own, matched))
        businesses = checkpointed(_fit_one_side(rows, "business_id", users, "user_id", rank, own, matched))
    return RatingModel(mean, users, businesses)


def _members(block: pa.Table, side: str, key: str) -> tuple[pa.Array, np.ndarray]:
    """The ids of one side of a block, and their vectors as the rows of a matrix."""
    members = pc.list_flatten(block[side]).combine_chunks()
    ids, vectors = members.field(key), members.field("vector")
    return ids, vectors.flatten().to_numpy().reshape(len(ids), -1)


def _best_of_block(k: int):
    """Scores a block of users against a block of listings and keeps each user's ``k`` best.

    Listings come in portions, the most promising first.  A user's k-th best score so far is the floor
    for the later ones, and a portion that can't reach it is left out for that user.
    """
    def run(block: pa.Table) -> pa.Table:
        users, u = _members(block, "users", "user_id")
        items, b = _members(block, "items", "business_id")
        length = np.linalg.norm(b[:, 1:], axis=1)
        order = np.argsort(-(b[:, 0] + length))
        b, length, place = b[order], length[order], np.argsort(order)
        # what is a user's own adds the same to all listings, so it waits until the end
        taste = np.hstack([np.ones((len(u), 1)), u[:, 1:]])
        reach = np.linalg.norm(u[:, 1:], axis=1)
        pairs = pc.list_flatten(block["seen"]).combine_chunks()
        seen = (pc.index_in(pairs.field("user_id"), users).to_numpy().astype("int64") * len(b)
                + place[pc.index_in(pairs.field("business_id"), items).to_numpy()])

        floor = np.full(len(u), -np.inf)
        who, what, score = np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0)
        start, width = 0, 64
        while start < len(b):
            part = b[start:start + width]
            most = part[:, 0].max() + reach * length[start:start + width].max()
            near = np.flatnonzero(most + 1e-9 > floor)
            scores = taste[near] @ part.T
            row, column = np.nonzero(scores > floor[near, None])
            found, listing = near[row], start + column
            new = ~np.isin(found * len(b) + listing, seen)
            who, what = np.append(who, found[new]), np.append(what, listing[new])
            score = np.append(score, scores[row, column][new])
            best = np.lexsort((-score, who))
            who, what, score = who[best], what[best], score[best]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            floor[who[rank == k - 1]] = score[rank == k - 1]
            who, what, score = (x[rank < k] for x in (who, what, score))
            start, width = start + width, min(2 * width, 512)
        return pa.table({"user_id": users.take(pa.array(who)), "business_id": items.take(pa.array(order[what])),
                         "score": score + u[who, 0]})
    return run


def recommend_businesses(rated_reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known listings that each user with a rating would probably rate highest.

    Only listings with a rating are candidates, and none that the user has reviewed, rated or not.
    Blocks of users and blocks of listings are scored as matrices; each pair of blocks keeps ``k`` rows
    a user.  Returns user_id, rank, business_id and predicted_stars (1 to 5).
    """
    model = fit_ratings(ratings(rated_reviews, "user_id", "business_id"))
    items = model.businesses.join(businesses.select("business_id").distinct(), "business_id", "left_semi")
    n_users, n_items = 1 + model.users.count() // USER_BLOCK, 1 + items.count() // ITEM_BLOCK
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n))
    users = model.users.withColumn("user_block", block("user_id", n_users))
    items = items.withColumn("item_block", block("business_id", n_items))
    seen = (rated_reviews.select("user_id", "business_id").distinct()
            .join(users.select("user_id", "user_block"), "user_id").join(items.select("business_id", "item_block"), "business_id")
            .groupBy("user_block", "item_block").agg(F.collect_list(F.struct("user_id", "business_id")).alias("seen")))
    blocks = (users.groupBy("user_block").agg(F.collect_list(F.struct("user_id", "vector")).alias("users"))
              .withColumn("item_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_items - 1).cast("long"))))
              .join(items.groupBy("item_block").agg(F.collect_list(F.struct("business_id", "vector")).alias("items")), "item_block")
              .join(seen, ["user_block", "item_block"], "left"))
    best = blocks.groupBy("user_block", "item_block").applyInArrow(
        _best_of_block(k), "user_id string, business_id string, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", _as_stars(F.col("score") + F.lit(model.mean)).alias("predicted_stars")))


def check_on_later_ratings(rated_reviews: DataFrame, from_date: str = "2017-01-01") -> DataFrame:
    """Ratings dated from ``from_date`` (UTC) on, predicted from the earlier ones alone.

    Returns review_id, user_id, business_id, stars, predicted_stars and mean_stars, the mean of the
    earlier ratings.
    """
    dated = ratings(rated_reviews.where(F.col("review_date").isNotNull()), "user_id", "business_id", "review_date")
    later = F.col("review_date").cast("long") >= F.unix_seconds(F.lit(f"{from_date} 00:00:00+00:00").cast("timestamp"))
    model = fit_ratings(dated.where(~later))
    return model.predict(dated.where(later).select("review_id", "user_id", "business_id", "stars")).withColumn(
        "mean_stars", F.lit(model.mean))


def prediction_errors(checked: DataFrame) -> DataFrame:
    """One row: the number of ratings, and the root-mean-square errors of the predictions and of the mean."""
    error = lambda column: F.sqrt(F.avg(F.pow(F.col("stars") - F.col(column), 2)))
    return checked.agg(F.count(F.lit(1)).alias("n_ratings"), error("predicted_stars").alias("error"), error("mean_stars").alias("error_of_mean"))
