"""A look at the tables for a person: schema, row count and a few rows of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import enriched_reviews
from ..sources.sinks import result_lines


def _preview_one(name: str, df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """One row: table name, schema text, row count and the first ``n`` rows by key, rendered."""
    sample = result_lines(df.orderBy(*keys).limit(n)).agg(
        F.collect_list("line").alias("rows"))
    count = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return count.select(F.lit(name).alias("table_name"),
                        F.lit(df.schema.simpleString()).alias("schema"),
                        "n_rows", sample.scalar().alias("rows"))


def preview_tables(reviews: DataFrame, businesses: DataFrame, friendships: DataFrame,
                   n: int = 5) -> DataFrame:
    """Schema, row count and the first ``n`` rows (by key) of each table and of the join.

    The rows are a top-n per table, so nothing beyond ``n`` rows per table
    reaches the result.
    """
    parts = [
        _preview_one("businesses", businesses, ["business_id", "name"], n),
        _preview_one("reviews", reviews, ["review_id"], n),
        _preview_one("friendships", friendships, ["src_user_id", "dst_user_id"], n),
        _preview_one("enriched_reviews", enriched_reviews(reviews, businesses),
                     ["review_id", "business_id", "name"], n),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
