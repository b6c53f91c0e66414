"""Batch ingest of delivered files into typed tables with a quarantine.

Every table is partitioned by the delivered file's name and written with
dynamic partition overwrite: a run replaces exactly the partitions of the
files it loads, in one commit per table.  A run that stops part-way commits
nothing for the table it was writing, and a rerun over the same files
rewrites the same partitions, so rows are never lost or doubled.  A file that
is delivered again, corrected, also empties the partitions in which it has no
rows any more.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import checkpointed
from ..sources.delivered import PARSERS, accepted, rejected

QUARANTINE = "quarantine"


def _replace_files(df: DataFrame, path: str, delivered: DataFrame) -> None:
    """Put ``df`` in the table at ``path`` in place of all that the ``delivered`` files had there."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(path))
    spark = df.sparkSession
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    left_behind = (spark.read.schema(df.schema).parquet(path)
                   .select("file_name", F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("folder")).distinct()
                   .join(delivered, "file_name", "left_semi")
                   .join(df.select("file_name").distinct(), "file_name", "left_anti"))
    nothing = spark.createDataFrame([], df.drop("file_name").schema)
    for row in left_behind.collect():  # corrected files only
        nothing.write.mode("overwrite").parquet(row.folder)


def load_delivered(source_lines: DataFrame, kind: str, out_dir: str) -> DataFrame:
    """Load one kind of delivered file and return its typed table as written.

    Accepted lines go to ``out_dir``/``kind``, refused ones with their reason to
    ``out_dir``/quarantine/``kind``.
    """
    parsed = PARSERS[kind][1](source_lines).persist()
    good = accepted(parsed)
    path = os.path.join(out_dir, kind)
    good.write.parquet(path)
    rejected(parsed).write.parquet(os.path.join(out_dir, QUARANTINE, kind))
    parsed.unpersist()
    return source_lines.sparkSession.read.schema(good.schema).parquet(path)


def ingest_source_files(source_lines: DataFrame, out_dir: str) -> DataFrame:
    """Load all delivered files into typed tables under ``out_dir`` and report per file.

    Writes ``businesses``, ``reviews`` and ``friendships`` (accepted lines)
    and under ``quarantine`` the rejected lines of each kind with their reason, all
    partitioned by file_name.  Every kind is parsed once.  Returns file_name,
    kind, n_data_lines (non-blank lines after the header), n_loaded and
    n_rejected, the latter two counted from the written tables.
    """
    spark = source_lines.sparkSession
    kind_of = F.lit(None).cast("string")
    for kind, (prefix, _) in PARSERS.items():
        kind_of = F.when(F.col("file_name").startswith(prefix), F.lit(kind)).otherwise(kind_of)
    delivered = checkpointed(
        source_lines.select("file_name", kind_of.alias("kind"), ((F.col("line_no") > 1) & (F.col("line") != "")).alias("data"))
        .where(F.col("kind").isNotNull())
        .groupBy("file_name", "kind").agg(F.count_if("data").alias("n_data_lines")))
    counts = []
    for kind, (_, parse) in PARSERS.items():
        parsed = parse(source_lines).persist()
        names = delivered.where(F.col("kind") == kind).select("file_name")
        for df, path, good in ((accepted(parsed), os.path.join(out_dir, kind), True),
                               (rejected(parsed), os.path.join(out_dir, QUARANTINE, kind), False)):
            _replace_files(df, path, names)
            counts.append(spark.read.schema(df.schema).parquet(path).select("file_name", F.lit(good).alias("good")))
        parsed.unpersist()
    written = (reduce(DataFrame.unionByName, counts).groupBy("file_name")
               .agg(F.count_if("good").alias("n_loaded"), F.count_if(~F.col("good")).alias("n_rejected")))
    return (delivered.join(written, "file_name", "left").fillna({"n_loaded": 0, "n_rejected": 0})
            .select("file_name", "kind", "n_data_lines", "n_loaded", "n_rejected"))
