"""Corpus jobs: each reads a folder's ``documents`` table whole and returns one row per document.

Jobs that learn hold a fixed part of the documents back, told by a checksum of doc_id, so that their
results show how well they do on texts they haven't seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, jaccard_join, kneser_ney, language_id, personal_data, quality_model, quality_rules,
               secret_scan, source_mixing, token_files, tokenizer_alignment, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(remainder: int, parts: int = 5) -> Column:
    """One document in five, or another number of parts; the same ones in every run."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def _span_columns(spans: str, base: tuple[str, ...]) -> list[Column]:
    """Counts of the base kinds, a checksum of their places, and all places as text."""
    text = lambda column: F.array_join(F.transform(
        column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*[count(kind) for kind in base],
            F.sha2(text(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
            text(F.col(spans)).alias("spans")]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), personal_data.train(spark))
    return found.select("doc_id", *_span_columns("spans", personal_data.KINDS[:4]))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the matching passages."""
    return decontamination.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return source_mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be toxic, learned from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out(0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_table(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to binary files and describe what the files hold."""
    return token_digest(_table(spark, folder, "documents"), tokenizer, end_id)


def token_digest(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, **options) -> DataFrame:
    """doc_id, start, n_tokens and a checksum of the ids, read back from newly written token files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, place = token_files.write_token_files(docs, tokenizer, end_id, **options)
    return token_files.read_token_files(docs.sparkSession, files, place).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds a password, key or other secret."""
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *_span_columns("secrets", tuple(kind for kind, *_ in secret_scan.FORMS)))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a three-word model of those that aren't held out."""
    docs = _table(spark, folder, "documents")
    scores = kneser_ney.score_texts(docs, kneser_ney.train(docs.where(~_held_out(1))))
    return scores.select("doc_id", _held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_languages(docs, language_id.train(docs.where(~_held_out(0))))
    return found.select("doc_id", _held_out(0).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality_rules.judge_texts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("broken_rules", ", ").alias("broken_rules"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document: those that share 85 % of their four-word n-grams, directly or in steps."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), k=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is likely to be, learned from the labelled ones that aren't held out."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(2, parts=4)
    model = quality_model.train(docs, _table(spark, folder, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "n_passages", "first_word")


def tokenizer_correspondence(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How every document's tokens under two tokenizers correspond, with a checksum of the groups."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = tokenizer_alignment.align_tokenizers(_table(spark, folder, "documents"), first, second)
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
                        "n_best", "count_sum",
                        F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
