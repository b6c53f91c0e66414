"""Structured Streaming versions of the review and graph analyses.

Sources are folders of Parquet files read as append-only streams; every query
keeps its progress and state (RocksDB state store when configured) under a
checkpoint folder, so a stopped query restarted with the same checkpoint
resumes where it stopped without losing or double-counting rows.  Sinks are
either Spark's file sink, whose commit log makes appends exactly-once, or
``foreachBatch`` writers that overwrite a folder named after the batch, so a
replayed batch rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.time import calendar_year, review_time
from ..operators.common import checkpointed, distinct_by, top_k
from ..operators.joins import ENRICHED_COLUMNS


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files in ``folder`` matching ``pattern``, as a stream with the oldest file first.

    A match may also be a table's folder, whose part files are then read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # braces make the path a pattern, which may name a single file; a plain path must be a folder
    return reader.parquet(f"{folder}/{{{pattern}}}")


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def reviews_per_year_stream(reviews: DataFrame) -> DataFrame:
    """Running review counts per UTC year (null dates form one group)."""
    return reviews.groupBy(calendar_year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"))


def run_reviews_per_year(reviews: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the per-year counts current: every micro-batch commits them as a new version.

    Readers take :func:`latest_version`, so they never meet a half-written table.
    """
    writer = (reviews_per_year_stream(reviews).writeStream.outputMode("complete")
              .foreachBatch(_batch_writer(out_dir, "version")))
    return _run(writer, checkpoint)


def business_counts_stream(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed ``version=N`` sub-folders of ``folder`` (those with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed version of a versioned result folder."""
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no committed version under {folder}")
    return spark.read.parquet(os.path.join(folder, f"version={versions[-1]}"))


def run_top_businesses(reviews: DataFrame, out_dir: str, checkpoint: str, k: int = 10) -> StreamingQuery:
    """Keep the top-``k`` listings by review rows current, one committed version per batch.

    Counts only grow on an append-only stream, so a listing outside the
    previous top-k that received nothing in this batch cannot enter it: the
    new top-k is the top-k of the previous one and the counts updated in the
    batch.  Each batch therefore reads k rows plus its own updates (update
    output mode), never the whole count table.  Versions are named after the
    batch; a replayed batch starts again from the version before it and
    rewrites its own, so the result is the same.
    """
    order = [F.col("n_reviews").desc(), F.col("business_id").asc()]
    written: list[int] = []

    def write(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        # only the first batch after a start has to look for what earlier runs left
        earlier = written or [v for v in _versions(spark, out_dir) if v < batch_id]
        # used twice below; without this the stateful part of the query would run twice
        changed = updated.select("business_id", "n_reviews").persist()
        candidates = changed
        if earlier:
            previous = spark.read.parquet(os.path.join(out_dir, f"version={earlier[-1]}"))
            kept = previous.select("business_id", "n_reviews").join(
                changed.select("business_id"), "business_id", "left_anti")
            candidates = changed.unionByName(kept)
        top_k(candidates, order, k).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"version={batch_id}"))
        changed.unpersist()
        written[:] = [batch_id]

    writer = business_counts_stream(reviews).writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, checkpoint)


def node_degrees_stream(friendships: DataFrame) -> DataFrame:
    """Out- and in-degree per user as edges arrive (null destinations make no node)."""
    ends = F.filter(
        F.array(F.struct(F.lit("out").alias("direction"), F.col("src_user_id").alias("user_id")),
                F.struct(F.lit("in").alias("direction"), F.col("dst_user_id").alias("user_id"))),
        lambda e: e["user_id"].isNotNull())
    return (friendships.select(F.inline(ends)).groupBy("direction", "user_id")
            .agg(F.count(F.lit(1)).alias("degree")))


def run_node_degrees(friendships: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write each batch's changed degrees under a folder named after the batch.

    Update output mode hands every batch only the users whose degree
    changed, so a batch writes what it touched rather than the whole degree
    table; :func:`latest_by_key` reads the current degrees back.
    """
    writer = (node_degrees_stream(friendships).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(out_dir)))
    return _run(writer, checkpoint)


def _batch_writer(out_dir: str, name: str = "batch"):
    """foreachBatch sink writing the batch to ``<name>=<id>``; a replay overwrites the same folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}={batch_id}"))
    return write


def latest_by_key(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key from per-batch update folders: the latest batch wins.

    The ``batch`` column comes from the folder names; each key's values are
    taken from its newest row with one keyed ``max_by`` aggregation.
    """
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def enriched_append_stream(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """New reviews (first delivery of each review_id) joined to ``businesses``, one row per listing.

    De-duplication keeps the seen review ids as streaming state, so a
    re-delivery is dropped in any later batch and after a restart.
    """
    fresh = reviews.dropDuplicates(["review_id"]).select(
        "business_id", "review_id", "user_id", "review_text",
        review_time("review_date").alias("review_time"))
    return fresh.join(businesses, "business_id", "inner").select(*ENRICHED_COLUMNS)


def run_enriched_append(reviews: DataFrame, businesses: DataFrame, out_dir: str,
                        checkpoint: str) -> StreamingQuery:
    """Append enriched new reviews to the Parquet table at ``out_dir``, exactly once.

    Repeated listings are dropped once, before the stream starts.
    """
    listings = checkpointed(distinct_by(businesses, "business_id"))
    writer = (enriched_append_stream(reviews, listings).writeStream.outputMode("append")
              .format("parquet").option("path", out_dir))
    return _run(writer, checkpoint)


def late_review_counts_stream(reviews: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Review counts per UTC day in event time; reviews older than the watermark are dropped."""
    timed = reviews.where(F.col("review_date").isNotNull()).select(
        review_time("review_date").alias("review_time"))
    return (timed.withWatermark("review_time", lateness)
            .groupBy(F.window("review_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .select(F.date_from_unix_date(F.floor(F.unix_seconds("day.start") / 86400).cast("int")).alias("day"), "n_reviews"))


def run_late_review_counts(reviews: DataFrame, out_dir: str, checkpoint: str,
                           lateness: str = "7 days") -> StreamingQuery:
    """Write each batch's updated day counts under a folder named after the batch."""
    writer = (late_review_counts_stream(reviews, lateness).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(out_dir)))
    return _run(writer, checkpoint)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final count per day from the per-batch update folders."""
    return latest_by_key(spark, out_dir, ["day"], ["n_reviews"])
