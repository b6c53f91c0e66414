"""Readers of delivered files on disk, on files written from the hand-written tables."""

import os

from review_analytics.sources import files

from .fixtures import rows, tables

# Made-up delivered files in the delivered format (header quoted, NULL for missing).
BUSINESS_TSV = """"business_id"\t"name"\t"address"\t"city"\t"state"\t"postal_code"\t"latitude"\t"longitude"\t"stars"\t"review_count"\t"categories"
b1\tCafé Alpha\t"1 Main St, Ste 2"\tElmton\tAZ\t"01001"\t33.0\t-112.0\t4\t30\tBeer, Wine & Spirits, Food
"2b"\tBeta\tNULL\tElmton\tNV\t"01001"\t34.0\t-111.0\t3\t20\tBars, Food
b3\tGamma\t"9 King St"\telmton\tON\tM1A 1A1\t43.5\t-79.5\t5\t7\tFood, Bars
b4\tDelta\tNULL\tNULL\tON\tNULL\t44.0\t-80.0\t2\t3\tNULL
"""

REVIEW_TSV = """"review_id"\t"user_id"\t"business_id"\t"review_text"\t"review_date"
r1\tu1\tb1\taGk=\t1262304000.0
r2\tu1\tb1\tY2Fmw6k=\t1293839999.9
r3\tu1\t"2b"\tYf9i\t1293840000.0
r4\tu2\tb1\tZ3JlYXQ=\t1400000000.0
r5\tu2\t"2b"\tYfCfmIBi\t1514763000.0
r6\t"3u"\tbX\tc28gZ29vZA==\t1514764800.0
"""

EDGE_CSV = '"src_user_id","dst_user_id"\n' + "\n".join(
    ["a,b", "b,a", "b,c", "c,a", "c,b", "c,d", "d,a", "d,b", "d,c", 'd,"5e"']) + "\n"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_typed_readers_match_the_tables(spark, scratch):
    r, b, f = tables(spark)
    bp = _write(scratch, "businesses.tsv", BUSINESS_TSV)
    rp = _write(scratch, "reviews.tsv", REVIEW_TSV)
    fp = _write(scratch, "edges.csv", EDGE_CSV)
    assert rows(files.read_business_files(spark, bp)) == rows(b)
    assert rows(files.read_review_files(spark, rp, decode_text=False)) == rows(r)
    assert rows(files.read_friendship_files(spark, fp)) == rows(f)
    decoded = {x.review_id: x.review_text for x in files.read_review_files(spark, rp).collect()}
    assert decoded["r2"] == "café" and decoded["r3"] == "a�b"
