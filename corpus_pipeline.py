"""From raw documents to token files: the stages that prepare a training corpus, in order.

Every stage takes (spark, docs, folder) and works on all that the stage before it kept.  Its result is
written and read again, so a lost executor never sets the run back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_analytics.llm import decontamination, jaccard_join, jobs, quality_rules, source_mixing
from review_analytics.llm.tables import written


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an ``_id``: the doc_id or, for a row without one, a very high number made from its text.

    Rows without a doc_id share a number only if their texts are equal, and then all is decided alike.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), made))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # the documents' own columns stay apart from the measures, which may have the same names
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality_rules.judge_texts(whole).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    named = _identified(docs)
    groups = jaccard_join.jaccard_components(named.select(F.col("_id").alias("doc_id"), "text"))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id"))
    return named.join(others, "_id", "left_anti").dropDuplicates(["_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't hold half of any benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    named = _identified(docs)
    found = decontamination.find_test_items(named.select(F.col("_id").alias("doc_id"), "text"), items)
    leaks = written(found.select(F.col("doc_id").alias("_id")).distinct(), "leaks")
    return named.join(leaks, "_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    named = _identified(docs)
    sized = named.select(F.col("_id").alias("doc_id"), "text", "source")
    copies = source_mixing.mix_sources(sized).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = named.join(copies.where("_copies > 0"), "_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns what they hold."""
    # the workers still hold memory from the stages before
    return jobs.token_digest(docs, remembered_words=1_500_000)


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a folder's ``documents``; returns the last stage's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
