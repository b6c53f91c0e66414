"""Writers for analysis results and the enriched review table.

Results are exported as one headerless text line per result row, fields
joined by a tab, so a person or a line-oriented tool can read them directly.  Large tables are written as CSV part
files in parallel; a single file is only produced on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def result_lines(df: DataFrame, separator: str = "\t") -> DataFrame:
    """One ``line`` per result row: its columns as text, null as NULL, joined by ``separator``."""
    return df.select(F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                              for c in df.columns]).alias("line"))


def _in_one_partition(df: DataFrame) -> DataFrame:
    """All rows in one partition and in the same order; what makes them still runs in many tasks."""
    return (df.withColumn("_place", F.monotonically_increasing_id()).repartition(1)
            .sortWithinPartitions("_place").drop("_place"))


def write_lines(lines: DataFrame, path: str, single_file: bool = True,
                overwrite: bool = False) -> None:
    """Write a one-column text DataFrame; one part file unless told otherwise.

    An existing folder is an error unless ``overwrite`` is set.
    """
    out = _in_one_partition(lines) if single_file else lines
    out.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_result(df: DataFrame, path: str, overwrite: bool = False, separator: str = "\t") -> None:
    """Export an analysis result as one headerless delimited part file."""
    write_lines(result_lines(df, separator), path, single_file=True, overwrite=overwrite)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written result folder, one row each."""
    return spark.read.text(path).withColumnRenamed("value", "line")


# CSV settings shared by the writer and the reader so a table round-trips:
# RFC 4180 quoting, no trimming, times as UTC wall-clock text, null as an
# empty field (an empty string is written quoted, so the two stay apart).
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "nullValue": "",
    "multiLine": "true",
    # named, since the reader otherwise takes the first line break it meets, even inside a value
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, overwrite: bool = False, single_file: bool = False,
              header: bool = False) -> None:
    """Write a table as comma-separated part files, in parallel unless one file is asked for."""
    out = _in_one_partition(df) if single_file else df
    (out.write.mode("overwrite" if overwrite else "errorifexists")
     .options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path))


# On read, an unquoted empty field yields the parser's null marker and a quoted
# empty field yields the empty value.  The reader's null marker must differ
# from "" or quoted empty strings would come back as null too; a control
# character that the writer never emits keeps the two apart.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", _READ_NULL_MARKER).option("emptyValue", "")
            .option("header", str(header).lower()).option("mode", "FAILFAST").csv(path))
