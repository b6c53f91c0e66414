"""Jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

A job loads what it reads with declared schemas and calls the matching
analysis.  Jobs that write output put it in a fresh folder under the shared
checkpoint root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import businesses as biz
from ..operators import (competitors, friends, graph, graph_algorithms, joins, learning, ratings, recommendations,
                         sketches, validation)
from ..operators import reviews as rev
from ..session import scratch_folder
from ..sources import delivered
from ..sources.sinks import read_csv, read_lines, write_csv, write_lines, result_lines
from ..sources.tables import (load_businesses, load_friendships, load_rated_reviews, load_reviews,
                              load_source_lines)
from . import ingest, preview, reports


def _three(spark: SparkSession, folder: str):
    return (load_reviews(spark, folder), load_businesses(spark, folder),
            load_friendships(spark, folder))


# Review table ---------------------------------------------------------------

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    r, b, f = _three(spark, folder)
    return rev.table_row_counts(b, r, f)


def distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return rev.distinct_reviewers(load_reviews(spark, folder))


def avg_review_length(spark: SparkSession, folder: str) -> DataFrame:
    return rev.avg_review_length(load_reviews(spark, folder))


def decode_review_text(spark: SparkSession, folder: str) -> DataFrame:
    return rev.decode_review_text(load_reviews(spark, folder))


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return rev.reviews_per_year(load_reviews(spark, folder))


def reviews_per_year_local(spark: SparkSession, folder: str, zone: str = "Europe/Oslo") -> DataFrame:
    return rev.reviews_per_year(load_reviews(spark, folder), zone)


def review_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return rev.review_time_span(load_reviews(spark, folder))


def reviewer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rev.reviewer_stats(load_reviews(spark, folder))


def activity_length_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return rev.activity_length_correlation(load_reviews(spark, folder))


def top_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return rev.top_businesses(load_reviews(spark, folder), k)


def top_reviewers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return rev.top_reviewers(load_reviews(spark, folder), k)


def format_review_time(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return rev.format_review_time(load_reviews(spark, folder), zone)


def monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rev.monthly_review_counts(load_reviews(spark, folder))


def review_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return rev.review_weekday_hour(load_reviews(spark, folder))


def reviewer_year_activity(spark: SparkSession, folder: str) -> DataFrame:
    return rev.reviewer_year_activity(load_reviews(spark, folder))


def new_reviewers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return rev.new_reviewers_per_month(load_reviews(spark, folder))


def repeat_reviewers_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return rev.repeat_reviewers_per_business(load_reviews(spark, folder))


def dedupe_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated review table and return it as read back.

    The write replaces the folder, so a rerun (or a rerun over its own
    output) leaves the same rows.
    """
    out = out_dir or scratch_folder(spark, "dedupe_reviews")
    rev.dedupe_reviews(load_reviews(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(load_reviews(spark, folder).schema).parquet(out)


# Listings ---------------------------------------------------------------------

def avg_rating_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return biz.avg_rating_by_city(load_businesses(spark, folder))


def business_categories(spark: SparkSession, folder: str) -> DataFrame:
    return biz.business_categories(load_businesses(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_counts(load_businesses(spark, folder))


def top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return biz.top_categories(load_businesses(spark, folder), k)


def first_seen_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return biz.first_seen_categories(load_businesses(spark, folder), k)


def postal_code_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return biz.postal_code_centroids(load_businesses(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return biz.city_name_variants(load_businesses(spark, folder))


def state_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return biz.state_rating_summary(load_businesses(spark, folder))


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_rating_summary(load_businesses(spark, folder))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return biz.category_cooccurrence(load_businesses(spark, folder))


# Joins ------------------------------------------------------------------------

def enriched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return joins.enriched_reviews(load_reviews(spark, folder), load_businesses(spark, folder))


def business_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return joins.business_review_summary(load_reviews(spark, folder), load_businesses(spark, folder))


def city_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    return joins.city_review_activity(load_reviews(spark, folder), load_businesses(spark, folder))


def category_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return joins.category_review_counts(load_reviews(spark, folder), load_businesses(spark, folder))


def reviewer_business_reach(spark: SparkSession, folder: str) -> DataFrame:
    return joins.reviewer_business_reach(load_reviews(spark, folder), load_businesses(spark, folder))


def friend_review_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return joins.friend_review_overlap(load_friendships(spark, folder), load_reviews(spark, folder))


def reviewer_degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    return joins.reviewer_degree_profile(load_reviews(spark, folder), load_friendships(spark, folder))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return joins.orphan_reviews(load_reviews(spark, folder), load_businesses(spark, folder))


def reviewer_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    return joins.reviewer_category_profile(load_reviews(spark, folder), load_businesses(spark, folder))


def first_reviews_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return joins.first_reviews_per_business(load_reviews(spark, folder), load_businesses(spark, folder))


def category_yearly_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return joins.category_yearly_reviews(load_reviews(spark, folder), load_businesses(spark, folder))


def reviewer_friend_activity(spark: SparkSession, folder: str) -> DataFrame:
    return joins.reviewer_friend_activity(load_reviews(spark, folder), load_friendships(spark, folder))


def reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return joins.reviewer_sessions(load_reviews(spark, folder))


def city_friend_density(spark: SparkSession, folder: str) -> DataFrame:
    return joins.city_friend_density(load_friendships(spark, folder), load_reviews(spark, folder),
                                     load_businesses(spark, folder))


def register_enriched_view(spark: SparkSession, folder: str, name: str = "temp_table") -> DataFrame:
    report, _, _ = reports.register_enriched_view(
        load_reviews(spark, folder), load_businesses(spark, folder), name)
    return report


def write_enriched_reviews(spark: SparkSession, folder: str, out_dir: str | None = None,
                           overwrite: bool = False, single_file: bool = False) -> DataFrame:
    """Write the whole join as headerless CSV part files, or one file, and return it read back."""
    out = out_dir or scratch_folder(spark, "enriched_reviews")
    joined = joins.enriched_reviews(load_reviews(spark, folder), load_businesses(spark, folder))
    write_csv(joined, out, overwrite=overwrite, single_file=single_file)
    return read_csv(spark, out, joined.schema)


def write_result_tsv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the top-10 listings by reviews as one headerless TSV file; return its lines."""
    out = out_dir or scratch_folder(spark, "top_businesses")
    top = rev.top_businesses(load_reviews(spark, folder), 10).select("business_id", "n_reviews")
    write_lines(result_lines(top), out)
    return read_lines(spark, out)


def flatten_nested(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.nested_degree_lines(load_friendships(spark, folder), k)


def review_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    r, b, f = _three(spark, folder)
    return reports.review_report(r, b, f, out_dir or scratch_folder(spark, "review_report"))


def business_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return reports.business_report(load_businesses(spark, folder),
                                   out_dir or scratch_folder(spark, "business_report"))


def graph_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return reports.graph_report(load_friendships(spark, folder),
                                out_dir or scratch_folder(spark, "graph_report"))


def enriched_join_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                         write_join: bool = False) -> DataFrame:
    r, b, _ = _three(spark, folder)
    return reports.enriched_join_report(r, b, out_dir or scratch_folder(spark, "join_report"),
                                        write_join=write_join)


def export_results(spark: SparkSession, folder: str, out_dir: str | None = None,
                   separator: str = "\t", overwrite: bool = False) -> DataFrame:
    r, b, f = _three(spark, folder)
    return reports.export_results(r, b, f, out_dir or scratch_folder(spark, "export"),
                                  separator=separator, overwrite=overwrite)


# Graph ------------------------------------------------------------------------

def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_degrees(load_friendships(spark, folder))


def degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_stats(load_friendships(spark, folder))


def degree_stats_shifted(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_stats_shifted(load_friendships(spark, folder))


def top_nodes_by_degree(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return graph.top_nodes_by_degree(load_friendships(spark, folder), k)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degree_distribution(load_friendships(spark, folder))


def reciprocal_friendships(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocal_friendships(load_friendships(spark, folder))


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_reach(load_friendships(spark, folder))


# Validation -------------------------------------------------------------------

def validate_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_businesses(load_businesses(spark, folder))


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_reviews(load_reviews(spark, folder), load_businesses(spark, folder))


def validate_friendships(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_friendships(load_friendships(spark, folder))


# Delivered files -----------------------------------------------------------------

def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return delivered.read_raw_lines(load_source_lines(spark, folder))


def load_businesses_from_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the delivered businesses as a typed table beside a quarantine; return the table."""
    return ingest.load_delivered(load_source_lines(spark, folder), "businesses",
                                 out_dir or scratch_folder(spark, "load-businesses"))


def load_reviews_from_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the delivered reviews as a typed table beside a quarantine; return the table."""
    return ingest.load_delivered(load_source_lines(spark, folder), "reviews",
                                 out_dir or scratch_folder(spark, "load-reviews"))


def load_friendships_from_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the delivered friendships as a typed table beside a quarantine; return the table."""
    return ingest.load_delivered(load_source_lines(spark, folder), "friendships",
                                 out_dir or scratch_folder(spark, "load-friendships"))


def ingest_source_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every delivered file into typed tables plus quarantine; safe to rerun."""
    return ingest.ingest_source_files(load_source_lines(spark, folder),
                                      out_dir or scratch_folder(spark, "ingest"))


def preview_tables(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    r, b, f = _three(spark, folder)
    return preview.preview_tables(r, b, f, n)


# Graph algorithms -------------------------------------------------------------

def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return graph_algorithms.triangle_count(load_friendships(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph_algorithms.connected_components(load_friendships(spark, folder))


def user_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph_algorithms.user_pagerank(load_friendships(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph_algorithms.label_propagation_communities(load_friendships(spark, folder))


# Approximate analyses ----------------------------------------------------------

def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_reviewers(load_reviews(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_degree_quantiles(load_friendships(spark, folder))


def approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_review_length_quantiles(load_reviews(spark, folder))


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_category_counts(load_businesses(spark, folder))


def heavy_hitter_reviewers(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_reviewers(load_reviews(spark, folder), phi)


def sampled_review_length(spark: SparkSession, folder: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    return sketches.sampled_review_length(load_reviews(spark, folder), fraction, seed)


def similar_reviewers(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return sketches.similar_reviewers(load_reviews(spark, folder), threshold)


# Models --------------------------------------------------------------------------

def business_stars_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return learning.business_stars_from_reviews(load_reviews(spark, folder),
                                                load_businesses(spark, folder))


def review_stars_from_text(spark: SparkSession, folder: str) -> DataFrame:
    return learning.review_stars_from_text(load_rated_reviews(spark, folder))


def recommend_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's recommendations, and how well the same method predicts later ratings.

    The tables ``recommendations``, ``later_ratings`` and ``errors`` go to a new folder; the first is
    returned, and the errors are logged.
    """
    rated = load_rated_reviews(spark, folder)
    place = scratch_folder(spark, "recommend-businesses")
    checked = recommendations.check_on_later_ratings(rated)
    checked.write.parquet(f"{place}/later_ratings")
    recommendations.prediction_errors(spark.read.schema(checked.schema).parquet(f"{place}/later_ratings")).write.parquet(f"{place}/errors")
    errors = spark.read.parquet(f"{place}/errors").first()
    logging.getLogger(__name__).info("%s later ratings: root-mean-square error %s, of the mean %s; tables in %s",
                                     errors.n_ratings, errors.error, errors.error_of_mean, place)
    best = recommendations.recommend_businesses(rated, load_businesses(spark, folder))
    best.write.parquet(f"{place}/recommendations")
    return spark.read.schema(best.schema).parquet(f"{place}/recommendations")


# Ratings, friends and places -------------------------------------------------------

def reviewer_rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.reviewer_rating_bias(load_rated_reviews(spark, folder))


def business_rating_trends(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.business_rating_trends(load_rated_reviews(spark, folder))


def ratings_with_history(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_with_history(load_rated_reviews(spark, folder))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return rev.reviewer_retention(load_reviews(spark, folder))


def friend_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return friends.friend_suggestions(load_friendships(spark, folder), k)


def friend_led_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return friends.friend_led_reviews(load_reviews(spark, folder), load_friendships(spark, folder))


def nearby_competitors(spark: SparkSession, folder: str, km: float = 1.0) -> DataFrame:
    return competitors.nearby_competitors(load_businesses(spark, folder), km)


def business_location_clusters(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return learning.business_location_clusters(load_businesses(spark, folder), k)


def review_text_topics(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return learning.review_text_topics(load_reviews(spark, folder), load_businesses(spark, folder), k)
