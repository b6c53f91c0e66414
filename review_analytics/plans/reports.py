"""Whole analysis runs: compute a group of results, write each one, return a summary.

These are the batch jobs a team schedules.  Each writes one folder per result
(a single headerless part file, since every result here is an aggregate or a
top-k list) and returns a one-row or per-direction summary DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import businesses as biz
from ..operators import graph, joins, reviews as rev
from ..session import checkpoint_root
from ..functions.time import wall_clock
from ..sources.sinks import read_lines, result_lines, write_csv, write_lines, write_result


def _scalar(df: DataFrame) -> F.Column:
    """A one-row, one-column DataFrame as a scalar-subquery column."""
    return df.scalar()


def review_report(reviews: DataFrame, businesses: DataFrame, friendships: DataFrame,
                  out_dir: str, overwrite: bool = False) -> DataFrame:
    """Row counts, reviewers, mean length, busiest listings, yearly counts, span and correlation.

    The text-dependent results all come from one per-reviewer aggregate,
    checkpointed once, so the review text is scanned and decoded a single
    time; the listing ranking and yearly counts read only their own columns.
    Each result is written to its own folder under ``out_dir``; the returned
    row summarises the run.
    """
    summary = profile_summary(reviews)
    results = {
        "table_row_counts": rev.table_row_counts(businesses, reviews, friendships),
        "distinct_reviewers": summary.select("n_users"),
        "avg_review_length": summary.select("avg_length"),
        "top_businesses": rev.top_businesses(reviews, 10).select("business_id", "n_reviews"),
        "reviews_per_year": rev.reviews_per_year(reviews).orderBy("year"),
        "review_time_span": span_lines(summary),
        "activity_length_correlation": summary.select("pearson_r"),
    }
    for name, df in results.items():
        write_result(df, os.path.join(out_dir, name), overwrite=overwrite)
    return summary


def checkpointed_degrees(friendships: DataFrame) -> DataFrame:
    """The node degree table, written once to the shared checkpoint folder."""
    checkpoint_root(friendships.sparkSession)
    return graph.node_degrees(friendships).checkpoint(eager=True)


def profile_summary(reviews: DataFrame) -> DataFrame:
    """The one-row review summary, from a checkpointed per-reviewer aggregate."""
    checkpoint_root(reviews.sparkSession)
    profile = rev.reviewer_profile(reviews).checkpoint(eager=True)
    return rev.profile_summary(profile)


def review_summary(reviews: DataFrame) -> DataFrame:
    """One row: review rows, distinct users, mean decoded length, time span and correlation."""
    return rev.profile_summary(rev.reviewer_profile(reviews))


def span_lines(summary: DataFrame) -> DataFrame:
    """The time span as two text rows, first then last, as the span export lists it."""
    return summary.select(F.inline(F.array(
        F.struct(F.lit(0).alias("i"), F.col("first_review").alias("review_time")),
        F.struct(F.lit(1).alias("i"), F.col("last_review").alias("review_time")),
    ))).orderBy("i").select(wall_clock(F.col("review_time")).cast("string").alias("review_time"))


def business_report(businesses: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Ratings by city, first-seen categories and postal-code centroids, each written out."""
    by_city = biz.avg_rating_by_city(businesses)
    first_seen = biz.first_seen_categories(businesses, 10).select("category", "n_occurrences")
    centroids = biz.postal_code_centroids(businesses)
    write_result(by_city, os.path.join(out_dir, "avg_rating_by_city"), overwrite=overwrite)
    write_result(first_seen, os.path.join(out_dir, "first_seen_categories"), overwrite=overwrite)
    write_result(centroids, os.path.join(out_dir, "postal_code_centroids"), overwrite=overwrite)
    spark = businesses.sparkSession
    return spark.range(1).select(
        _scalar(by_city.agg(F.count(F.lit(1)))).alias("n_cities"),
        _scalar(biz.category_counts(businesses).agg(F.count(F.lit(1)))).alias("n_categories"),
        _scalar(centroids.agg(F.count(F.lit(1)))).alias("n_postal_codes"),
    )


def nested_degree_lines(friendships: DataFrame, k: int = 10,
                        degrees: DataFrame | None = None) -> DataFrame:
    """Per direction, the top-k list as one line: ``user,degree`` entries joined by tabs."""
    top = graph.top_nodes_by_degree(friendships, k, degrees)
    entries = top.groupBy("direction").agg(
        F.array_sort(F.collect_list(F.struct("rank", "user_id", "degree"))).alias("entries"))
    line = F.array_join(F.transform(
        "entries",
        lambda e: F.concat(F.coalesce(e["user_id"], F.lit("NULL")), F.lit(","),
                           F.coalesce(e["degree"].cast("string"), F.lit("NULL")))), "\t")
    both = friendships.sparkSession.range(1).select(F.explode(F.array(F.lit("out"), F.lit("in"))).alias("direction"))
    return both.join(entries.select("direction", line.alias("line")), "direction", "left").select(
        "direction", F.coalesce("line", F.lit("")).alias("line"))


def graph_report(friendships: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Top-k users per direction in the nested layout, and mean and median degrees, written out.

    The degree table is computed once and checkpointed, and every written
    result reads it instead of aggregating the edges again.
    """
    degrees = checkpointed_degrees(friendships)
    summary = graph.degree_summary(friendships, degrees)
    lines = nested_degree_lines(friendships, 10, degrees)
    ordered = lines.orderBy(F.when(F.col("direction") == "out", 0).otherwise(1)).select("line")
    write_lines(ordered, os.path.join(out_dir, "top_nodes_by_degree"), overwrite=overwrite)
    write_lines(mean_median_lines(summary), os.path.join(out_dir, "degree_stats"),
                overwrite=overwrite)
    return summary.select("direction", "n_nodes", "max_degree", "mean_degree", "median_degree")


def mean_median_lines(summary: DataFrame, separator: str = "\t") -> DataFrame:
    """Two lines: the out and in means, then the out and in medians."""
    by_dir = summary.groupBy().agg(
        F.max(F.when(F.col("direction") == "out", F.col("mean_degree"))).alias("mean_out"),
        F.max(F.when(F.col("direction") == "in", F.col("mean_degree"))).alias("mean_in"),
        F.max(F.when(F.col("direction") == "out", F.col("median_degree"))).alias("median_out"),
        F.max(F.when(F.col("direction") == "in", F.col("median_degree"))).alias("median_in"),
    )

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))

    return by_dir.select(F.inline(F.array(
        F.struct(F.lit(0).alias("i"), F.concat_ws(separator, txt("mean_out"), txt("mean_in")).alias("line")),
        F.struct(F.lit(1).alias("i"), F.concat_ws(separator, txt("median_out"), txt("median_in")).alias("line")),
    ))).orderBy("i").select("line")


def register_enriched_view(reviews: DataFrame, businesses: DataFrame,
                           name: str = "temp_table") -> tuple[DataFrame, list, list]:
    """Publish the review-listing join as a session view and report its catalog entry.

    Returns the report row plus the catalog listings before and after, which
    are driver-side metadata (names only, no data).
    """
    spark = reviews.sparkSession
    before = [t.name for t in spark.catalog.listTables()]
    joins.enriched_reviews(reviews, businesses).createOrReplaceTempView(name)
    after = spark.catalog.listTables()
    entry = [t for t in after if t.name == name]
    is_temporary = bool(entry and entry[0].isTemporary)
    report = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("view_name"), F.lit(is_temporary).alias("is_temporary"), "n_rows")
    return report, before, [t.name for t in after]


def joined_row_count(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Row count of the review-listing inner join without building the join.

    Both sides are counted per business_id first, so the join sees one row
    per key and the answer is the sum of the products.
    """
    r = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("nr"))
    b = businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("nb"))
    return r.join(b, "business_id").agg(
        F.coalesce(F.sum(F.col("nr") * F.col("nb")), F.lit(0)).cast("long").alias("n_joined"))


def enriched_join_report(reviews: DataFrame, businesses: DataFrame, out_dir: str,
                         write_join: bool = False, overwrite: bool = False) -> DataFrame:
    """Join count, unmatched reviews, the join as view temp_table and the top 20 reviewers."""
    register_enriched_view(reviews, businesses, "temp_table")
    top = rev.top_reviewers(reviews, 20)
    write_result(top.select("user_id", "n_reviews"), os.path.join(out_dir, "top_reviewers"),
                 overwrite=overwrite)
    if write_join:
        write_csv(joins.enriched_reviews(reviews, businesses),
                  os.path.join(out_dir, "enriched_reviews"), overwrite=overwrite)
    unmatched = reviews.join(businesses.select("business_id"), "business_id", "left_anti")
    spark = reviews.sparkSession
    return spark.range(1).select(
        _scalar(joined_row_count(reviews, businesses)).alias("n_joined"),
        _scalar(unmatched.agg(F.count(F.lit(1)))).alias("n_unmatched_reviews"),
        _scalar(top.agg(F.count(F.lit(1)))).alias("n_top_reviewers"),
    )


def export_results(reviews: DataFrame, businesses: DataFrame, friendships: DataFrame,
                   out_dir: str, separator: str = "\t", overwrite: bool = False) -> DataFrame:
    """Run the standard set of analyses and write each result to its own folder.

    The folders are named ``task_<id>`` after the fixed analysis ids 1a-6c
    that downstream readers of the export expect.  Returns (subtask, n_lines),
    counted from the written folders.
    """
    degrees = checkpointed_degrees(friendships)
    summary = graph.degree_summary(friendships, degrees)
    review_stats = profile_summary(reviews)
    results = {
        "1a": rev.table_row_counts(businesses, reviews, friendships),
        "2a": review_stats.select("n_users"),
        "2b": review_stats.select("avg_length"),
        "2c": rev.top_businesses(reviews, 10).select("business_id", "n_reviews"),
        "2d": rev.reviews_per_year(reviews).orderBy("year"),
        "2e": span_lines(review_stats),
        "2f": review_stats.select("pearson_r"),
        "3a": biz.avg_rating_by_city(businesses),
        "3b": biz.first_seen_categories(businesses, 10).select("category", "n_occurrences"),
        "3c": biz.postal_code_centroids(businesses),
        "6c": rev.top_reviewers(reviews, 20).select("user_id", "n_reviews"),
    }
    written = {}
    for subtask, df in results.items():
        path = os.path.join(out_dir, f"task_{subtask}")
        write_lines(result_lines(df, separator), path, overwrite=overwrite)
        written[subtask] = path
    path_4a = os.path.join(out_dir, "task_4a")
    nested = nested_degree_lines(friendships, 10, degrees)
    write_lines(nested.orderBy(F.when(F.col("direction") == "out", 0).otherwise(1)).select("line"),
                path_4a, overwrite=overwrite)
    written["4a"] = path_4a
    path_4b = os.path.join(out_dir, "task_4b")
    write_lines(mean_median_lines(summary, separator), path_4b, overwrite=overwrite)
    written["4b"] = path_4b
    spark = reviews.sparkSession
    counts = [read_lines(spark, path).agg(F.count(F.lit(1)).alias("n_lines"))
              .select(F.lit(subtask).alias("subtask"), "n_lines")
              for subtask, path in sorted(written.items())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
