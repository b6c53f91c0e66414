"""Small hand-written tables with known answers.

All ids, names and texts here are made up for the tests.  Review texts are
base64 of short strings: 'hi', 'café', 'a' + an invalid byte + 'b',
'great', 'a' + an emoji + 'b' and 'so good' (2, 4, 3, 5, 3 and 7 characters).
"""

from review_analytics.sources.tables import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA

BUSINESS_ROWS = [
    ("b1", "Café Alpha", "1 Main St, Ste 2", "Elmton", "AZ", "01001", 33.0, -112.0, 4.0, 30,
     "Beer, Wine & Spirits, Food"),
    ("2b", "Beta", None, "Elmton", "NV", "01001", 34.0, -111.0, 3.0, 20, "Bars, Food"),
    ("b3", "Gamma", "9 King St", "elmton", "ON", "M1A 1A1", 43.5, -79.5, 5.0, 7, "Food, Bars"),
    ("b4", "Delta", None, None, "ON", None, 44.0, -80.0, 2.0, 3, None),
]

REVIEW_ROWS = [
    ("r1", "u1", "b1", "aGk=", 1262304000.0),
    ("r2", "u1", "b1", "Y2Fmw6k=", 1293839999.9),
    ("r3", "u1", "2b", "Yf9i", 1293840000.0),
    ("r4", "u2", "b1", "Z3JlYXQ=", 1400000000.0),
    ("r5", "u2", "2b", "YfCfmIBi", 1514763000.0),
    ("r6", "3u", "bX", "c28gZ29vZA==", 1514764800.0),
]

EDGE_ROWS = [
    ("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"), ("c", "d"),
    ("d", "a"), ("d", "b"), ("d", "c"), ("d", "5e"),
]


def tables(spark):
    return (spark.createDataFrame(REVIEW_ROWS, REVIEW_SCHEMA),
            spark.createDataFrame(BUSINESS_ROWS, BUSINESS_SCHEMA),
            spark.createDataFrame(EDGE_ROWS, FRIENDSHIP_SCHEMA))


def rows(df, *cols):
    """Result rows as sorted tuples (optionally only some columns)."""
    selected = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in selected.collect()), key=repr)
