"""Streaming jobs equal their batch counterparts, also across a restart."""

import datetime
import os
import shutil

from pyspark.sql import functions as F
from review_analytics.operators import reviews as rev
from review_analytics.sources.tables import REVIEW_SCHEMA, load_reviews
from review_analytics.streaming import queries

from .fixtures import rows


def _chunks(spark, reviews, folder, n):
    """Write the review table as ``n`` files in stored order (the test's own input)."""
    ordered = reviews.withColumn("chunk", F.floor(F.col("_metadata.row_index") * n / reviews.count()))
    staged = folder + "_staged"
    ordered.repartition("chunk").write.partitionBy("chunk").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    chunks = sorted((int(c.split("=")[1]), c) for c in os.listdir(staged) if c.startswith("chunk="))
    stamp = 1_000_000_000
    for number, c in chunks:
        for i, f in enumerate(sorted(x for x in os.listdir(os.path.join(staged, c)) if x.endswith(".parquet"))):
            target = os.path.join(folder, f"{number:04d}-{i}.parquet")
            shutil.copy(os.path.join(staged, c, f), target)
            # the file stream takes files oldest first, so the times fix the arrival order
            stamp += 10
            os.utime(target, (stamp, stamp))


def _in_parts(df, folder, name):
    """Write a table as a folder of several part files (the test's own input)."""
    df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_restart_resumes_without_loss_or_double_count(spark, sf001, scratch):
    r = load_reviews(spark, sf001)
    chunks = scratch + "/all"
    _chunks(spark, r, chunks, 6)
    landing = scratch + "/landing"
    os.makedirs(landing)
    files = sorted(os.listdir(chunks))
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(os.path.join(chunks, f), landing)
    ckpt, out = scratch + "/ckpt", scratch + "/out"
    stream = queries.file_stream(spark, landing, REVIEW_SCHEMA)
    queries.run_reviews_per_year(stream, out, ckpt)
    partial = sum(x.n_reviews for x in queries.latest_version(spark, out).collect())
    assert 0 < partial < r.count()
    for f in files[half:]:
        shutil.copy(os.path.join(chunks, f), landing)
    queries.run_reviews_per_year(queries.file_stream(spark, landing, REVIEW_SCHEMA), out, ckpt)
    assert rows(queries.latest_version(spark, out)) == rows(rev.reviews_per_year(r))


def test_top_k_restart_resumes(spark, sf001, scratch):
    r = load_reviews(spark, sf001)
    chunks = scratch + "/all"
    _chunks(spark, r, chunks, 6)
    landing = scratch + "/landing"
    os.makedirs(landing)
    files = sorted(os.listdir(chunks))
    for f in files[:3]:
        shutil.copy(os.path.join(chunks, f), landing)
    out, ckpt = scratch + "/out", scratch + "/ckpt"
    queries.run_top_businesses(queries.file_stream(spark, landing, REVIEW_SCHEMA), out, ckpt)
    for f in files[3:]:
        shutil.copy(os.path.join(chunks, f), landing)
    queries.run_top_businesses(queries.file_stream(spark, landing, REVIEW_SCHEMA), out, ckpt)
    assert rows(queries.latest_version(spark, out)) == rows(rev.top_businesses(r))
