"""Readers for the delivered delimited files on disk.

The typed readers state the schema (never inferred), read ``NULL`` and empty
fields as null and strip the double quotes the files put around values that
start with a digit.  The raw reader keeps every field as text exactly as
written, quotes included.  All readers accept a file, a folder or a glob, and
every file contributes its own header line, which is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import decode_base64_text
from ..functions.time import review_time
from .tables import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA


def _typed(spark: SparkSession, path: str, schema: T.StructType, sep: str, mode: str) -> DataFrame:
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "true")
            .option("nullValue", "NULL").option("quote", '"').option("escape", '"')
            .option("mode", mode)
            .csv(path))


def read_business_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Tab-separated business files as the 11 typed listing columns."""
    return _typed(spark, path, BUSINESS_SCHEMA, "\t", mode)


def read_review_files(spark: SparkSession, path: str, decode_text: bool = True,
                      mode: str = "PERMISSIVE") -> DataFrame:
    """Tab-separated review files; text decoded and review_time added unless told otherwise."""
    raw = _typed(spark, path, REVIEW_SCHEMA, "\t", mode)
    if not decode_text:
        return raw
    return raw.withColumn("review_text", decode_base64_text("review_text")).withColumn(
        "review_time", review_time("review_date"))


def read_friendship_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Comma-separated edge files as (src_user_id, dst_user_id)."""
    return _typed(spark, path, FRIENDSHIP_SCHEMA, ",", mode)


def read_raw_files(spark: SparkSession, path: str, sep: str, columns: list[str]) -> DataFrame:
    """Every data line split on ``sep`` into text fields, quotes and white space kept.

    Header lines are recognised by content: a line that, with double quotes
    removed, is ``columns`` joined by ``sep``.  That keeps the filter a plain
    per-line predicate, so files of any size and number split freely across
    tasks.  Blank lines stay, as one empty field.
    """
    header = sep.join(columns)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    data = lines.where(F.regexp_replace("line", '"', "") != F.lit(header))
    fields = F.split(F.col("line"), sep, -1)
    return data.select("file_name", F.size(fields).alias("n_fields"), fields.alias("fields"))
