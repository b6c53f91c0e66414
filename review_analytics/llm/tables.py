"""Shared steps of the corpus jobs: intermediate tables, safe column access, running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_folder


#: Characters that separate words, as a regular expression class.
SPACE = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value worked out once however often the body uses it.

    Steps in columns of their own would be copied into each other where a filter on the result
    moves down to the scan.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^" + SPACE[1:] + "+")).cast("long")


def written(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the shared checkpoint folder.

    Later steps read the table instead of running its plan again, and a lost executor costs only
    the tasks that were reading.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder, **options)
    return spark.read.schema(df.schema).parquet(folder)


def has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).take(1)) > 0


def spread(spark: SparkSession) -> int:
    """The number of partitions that the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all rows that come before a row in the order of ``order``.

    The rows are range-partitioned and written once, so that the ranges stay as they are; each
    range then sums by itself, and only one total per range is summed over all of them.  Rows
    that tie in every order column may come in either order, so give enough columns.
    """
    ranged = (df.withColumn("_amount", amount).repartitionByRange(spread(df.sparkSession), *order)
              .withColumn("_range", F.spark_partition_id()))
    ranged = written(ranged, "ranges")
    totals = ranged.groupBy("_range").agg(F.sum("_amount").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inner", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_inner"))
            .drop("_range", "_amount", "_inner", "_offset"))
