"""Declared schemas and loaders for the three analysed tables and the raw lines.

Tables are Parquet files named after the table inside one folder.  Every
read states its schema, so nothing is inferred, and Spark prunes columns and
pushes filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.DoubleType()),
])

RATED_REVIEW_SCHEMA = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("stars", T.IntegerType())])

FRIENDSHIP_SCHEMA = T.StructType([
    T.StructField("src_user_id", T.StringType()),
    T.StructField("dst_user_id", T.StringType()),
])

SOURCE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "rated_reviews": RATED_REVIEW_SCHEMA,
    "friendships": FRIENDSHIP_SCHEMA,
    "source_lines": SOURCE_LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "businesses")


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "reviews")


def load_rated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rated_reviews")


def load_friendships(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "friendships")


def load_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "source_lines")


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``stored_order``: the row's place in storage (file path, then row).

    Parquet exposes each row's index within its file as metadata, so the
    order of the stored rows survives any later shuffle as a sortable struct.
    A DataFrame not read from files has no such metadata; its order is then
    the partition order, taken from ``monotonically_increasing_id``.
    """
    in_files = F.struct(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    try:
        return df.withColumn("stored_order", in_files)
    except AnalysisException:
        in_partitions = F.struct(F.lit("").alias("file"),
                                 F.monotonically_increasing_id().alias("row"))
        return df.withColumn("stored_order", in_partitions)
