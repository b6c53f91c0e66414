import os

import pytest
from pyspark.sql import functions as F

from review_analytics.functions.text import (WHITE_SPACE_CHARS, category_tokens,
                                             decode_base64_text, strip_white_space)
from review_analytics.functions.time import calendar_year, format_time, review_time
from review_analytics.sources.tables import load_businesses, load_reviews

from .reference import decode_text, tokens

EDGE_TEXTS = [
    "aGk=", "aGk", "a", "###", "", None, "Y2Fmw6k", "Yf9i", "YfCfmIBi",
    "aGVs\r\nbG8=", "aGVsbG8gd29ybGQ", "\"aGk=\"", "a GVs bG8=",
]


def test_decode_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "t string")
    got = [r[0] for r in df.select(decode_base64_text("t")).collect()]
    assert got == [decode_text(t) for t in EDGE_TEXTS]
    assert got[:3] == ["hi", "hi", None]
    assert got[7] == "a�b"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_reference_on_every_review(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no odd copy")
    rows = load_reviews(spark, folder).select(
        "review_text", decode_base64_text("review_text").alias("d")).collect()
    mismatches = [(r.review_text, r.d) for r in rows if decode_text(r.review_text) != r.d]
    assert not mismatches, mismatches[:3]
    assert any(r.d is None for r in rows) or scale == "sf0.01"


def test_strip_white_space_matches_python_strip(spark):
    samples = ["  a ", "\ta\xa0", "　x ", "b ", "", " ", "in side ", "\x1ca\x1f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_white_space("s")).collect()]
    assert got == [s.strip() for s in samples]
    assert all(c.isspace() for c in WHITE_SPACE_CHARS)


def test_category_tokens_keep_empties_and_repeats(spark):
    df = spark.createDataFrame([("a, ,a,",), (None,), ("Beer, Wine & Spirits, Food",)], "c string")
    got = [r[0] for r in df.select(category_tokens("c")).collect()]
    assert got == [["a", "", "a", ""], None, ["Beer", "Wine & Spirits", "Food"]]


def test_category_tokens_match_reference(spark, sf001):
    rows = load_businesses(spark, sf001).select("categories", category_tokens("categories").alias("t")).collect()
    for r in rows:
        assert (r.t or []) == tokens(r.categories)


def test_review_time_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1293839999.9,), (None,), (1514764800.0,)], "review_date double")
    out = df.select(format_time("review_date").alias("t"), calendar_year("review_date").alias("y"),
                    calendar_year("review_date", "Europe/Oslo").alias("oslo")).collect()
    assert [tuple(r) for r in out] == [("2010-12-31 23:59:59", 2010, 2011), (None, None, None),
                                       ("2018-01-01 00:00:00", 2018, 2018)]


def test_calendar_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([(1293839999.9,)], "review_date double")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(format_time("review_date").alias("t"), calendar_year("review_date").alias("y"),
                      format_time("review_date", "Europe/Oslo").alias("o")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.t, r.y, r.o) == ("2010-12-31 23:59:59", 2010, "2011-01-01 00:59:59")


def test_review_time_is_an_instant(spark):
    df = spark.createDataFrame([(0.5,)], "review_date double")
    assert df.select(F.unix_timestamp(review_time("review_date"))).first()[0] == 0


def test_clock_is_the_zones_own_in_any_session(spark):
    from review_analytics.functions.time import format_time, utc_fields, review_time

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 UTC on the day when Los Angeles has no 02:30
        df = spark.createDataFrame([(1268533800.7,)], "review_date double")
        row = df.select(format_time().alias("utc"), format_time(zone="Europe/Oslo").alias("oslo"),
                        utc_fields(review_time())["hour"].alias("hour")).first()
        assert tuple(row) == ("2010-03-14 02:30:00", "2010-03-14 03:30:00", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
