"""Delivered-line loaders, writers and the ingest job."""

import os

from pyspark.sql import functions as F

from review_analytics.operators import joins
from review_analytics.plans import ingest, reports
from review_analytics.sources import sinks
from review_analytics.sources.tables import SOURCE_LINE_SCHEMA

from .fixtures import rows, tables

BUSINESS_FILE = "yelp_businesses-00000.tsv"
REVIEW_FILE = "yelp_top_reviewers_with_reviews-00000.tsv"
EDGE_FILE = "yelp_top_users_friendship_graph-00000.csv"

# Made-up delivered lines, including deliberately broken ones.
LINES = [
    (BUSINESS_FILE, 1, '"business_id"\t"name"\t"address"\t"city"\t"state"\t"postal_code"\t"latitude"\t"longitude"\t"stars"\t"review_count"\t"categories"'),
    (BUSINESS_FILE, 2, 'b1\tCafé\t"1 Main St, Ste 2"\tElmton \tAZ\t"01001"\t33.0\t-112.0\t3.5\t30\tFood, Bars'),
    (BUSINESS_FILE, 3, '"2b"\tBeta\tNULL\tElmton\tNV\t"01001"\t34.0\t-111.0\toops\t20\tBars'),
    (BUSINESS_FILE, 4, 'b3\t"Gamma\t9 King St\telmton\tON\tM1A 1A1\t43.5\t-79.5\t5\t7\tFood'),
    (BUSINESS_FILE, 5, 'b4\tDelta\tNULL\tNULL\tON\tNULL\t44.0\t-80.0\t2\t3'),
    (BUSINESS_FILE, 6, ''),
    (BUSINESS_FILE, 7, 'b5\tJoe"s\t""\tX\tON\tNULL\tNULL\tNULL\tNULL\tNULL\tNULL'),
    (REVIEW_FILE, 1, '"review_id"\t"user_id"\t"business_id"\t"review_text"\t"review_date"'),
    (REVIEW_FILE, 2, 'r1\tu1\tb1\taGk=\t1262304000.0'),
    (REVIEW_FILE, 3, 'r2\tu1\t"2b"\tYf9i\tyesterday'),
    (REVIEW_FILE, 4, 'r3\t"3u"\tunknownBusiness0000000\tY2Fmw6k\t1293839999.9'),
    (EDGE_FILE, 1, '"src_user_id","dst_user_id"'),
    (EDGE_FILE, 2, 'a,"5e"'),
    (EDGE_FILE, 3, 'a,b,c'),
    (EDGE_FILE, 4, '"a,b'),
    (EDGE_FILE, 5, 'c,NULL'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, SOURCE_LINE_SCHEMA)


def test_ingest_is_idempotent(spark, scratch):
    lines = _lines(spark)
    first = rows(ingest.ingest_source_files(lines, scratch))
    again = rows(ingest.ingest_source_files(lines, scratch))
    assert first == again
    assert (BUSINESS_FILE, "businesses", 5, 2, 3) in first
    table = spark.read.parquet(os.path.join(scratch, "businesses"))
    assert table.count() == 2


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    r, b, _ = tables(spark)
    joined = joins.enriched_reviews(r, b).withColumn(
        "name", F.when(F.col("review_id") == "r1", F.lit("  padded, \"quoted\"\nline ")).otherwise(F.col("name")))
    joined = joined.withColumn("address", F.when(F.col("review_id") == "r2", F.lit("")).otherwise(F.col("address")))
    path = os.path.join(scratch, "joined")
    sinks.write_csv(joined, path)
    back = sinks.read_csv(spark, path, joined.schema)
    assert rows(back) == rows(joined)


def test_existing_folder_needs_overwrite(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "x")
    sinks.write_csv(df, path)
    try:
        sinks.write_csv(df, path)
        raise AssertionError("expected an error for an existing folder")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "exist" in str(exc).lower()
    sinks.write_csv(df, path, overwrite=True)


def test_result_lines(spark):
    df = spark.createDataFrame([("k", 1, None)], "key string, n int, other string")
    assert sinks.result_lines(df).first().line == "k\t1\tNULL"


def test_line_breaks_survive_csv(spark, scratch):
    df = spark.createDataFrame([("a\rb\r\nc\nd", " x "), ("", None)], "text string, other string").coalesce(1)
    path = os.path.join(scratch, "breaks")
    sinks.write_csv(df, path, single_file=True)
    assert sorted(map(tuple, sinks.read_csv(spark, path, df.schema).collect())) == [("", None), ("a\rb\r\nc\nd", " x ")]


def test_degree_lines_without_destinations(spark):
    f = spark.createDataFrame([("a", None)], "src_user_id string, dst_user_id string")
    assert sorted(map(tuple, reports.nested_degree_lines(f).collect())) == [("in", ""), ("out", "a,1")]


def test_loading_writes_table_and_quarantine(spark, sf001, scratch):
    from review_analytics.plans import jobs

    loaded = jobs.load_businesses_from_lines(spark, sf001, scratch)
    written = spark.read.parquet(os.path.join(scratch, "businesses"))
    assert sorted(map(str, loaded.collect())) == sorted(map(str, written.collect())) and loaded.count() > 0
    refused = spark.read.parquet(os.path.join(scratch, "quarantine", "businesses"))
    assert refused.count() > 0 and refused.where("reason is null").count() == 0


def test_nested_degree_lines(spark):
    _, _, f = tables(spark)
    lines = dict(tuple(x) for x in reports.nested_degree_lines(f, 2).collect())
    assert lines == {"out": "d,4\tc,3", "in": "a,3\tb,3"}


def test_export_results_writes_one_file_per_subtask(spark, scratch):
    r, b, f = tables(spark)
    out = dict(tuple(x) for x in reports.export_results(r, b, f, scratch).collect())
    assert out["1a"] == 3 and out["2e"] == 2 and out["4b"] == 2 and out["6c"] == 3
    folder = os.path.join(scratch, "task_2c")
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        assert fh.read().splitlines() == ["b1\t3", "2b\t2", "bX\t1"]


def test_export_with_comma_separator_and_graph_report_lines(spark, scratch):
    r, b, f = tables(spark)
    reports.export_results(r, b, f, os.path.join(scratch, "csv"), separator=",")
    folder = os.path.join(scratch, "csv", "task_1a")
    part = [p for p in os.listdir(folder) if p.startswith("part-")][0]
    with open(os.path.join(folder, part)) as fh:
        assert sorted(fh.read().splitlines()) == [
            "business_table,4", "friendship_graph,10", "review_table,6"]
    summary = reports.graph_report(f, os.path.join(scratch, "graph"))
    assert rows(summary) == [("in", 5, 3, 2.0, 2.0), ("out", 4, 4, 2.5, 2.5)]
    folder = os.path.join(scratch, "graph", "degree_stats")
    part = [p for p in os.listdir(folder) if p.startswith("part-")][0]
    with open(os.path.join(folder, part)) as fh:
        assert fh.read().splitlines() == ["2.5\t2.0", "2.5\t2.0"]


def test_one_file_keeps_the_order_and_the_tasks_before_it(spark, scratch):
    ordered = spark.range(5000).selectExpr("id", "hash(id) h").orderBy("h")
    want = [f"{r.id}\t{r.h}" for r in ordered.collect()]
    path = os.path.join(scratch, "ordered")
    sinks.write_result(ordered, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as file:
        assert file.read().splitlines() == want
