"""Analyses of the business listings: ratings, categories and locations.

City, state and postal code are compared exactly: case and surrounding white
space make different groups, and a null value is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE_CHARS, category_tokens, strip_white_space
from ..sources.tables import with_stored_order
from .common import count_by, distinct_rows, top_k

# DuckDB twins of the token rules, used by the SQL statements of the results below
# and by the join analyses.
_SQL_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE_CHARS) + ")"
SQL_TOKENS = f"list_transform(string_split(categories, ','), lambda x: trim(x, {_SQL_WS}))"


def avg_rating_by_city(businesses: DataFrame) -> DataFrame:
    """Unweighted mean of non-null stars per exact city string, every row counted."""
    return businesses.groupBy("city").agg(F.avg("stars").alias("avg_stars"))


AVG_RATING_BY_CITY_SQL = "SELECT city, avg(stars) AS avg_stars FROM businesses GROUP BY city"


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per category token of each listing row, with its zero-based position."""
    return businesses.select(
        "business_id", F.posexplode(category_tokens("categories")).alias("pos", "category"))


BUSINESS_CATEGORIES_SQL = f"""
SELECT business_id, CAST(pos - 1 AS INTEGER) AS pos, category
FROM (SELECT business_id, unnest({SQL_TOKENS}) AS category,
             unnest(generate_series(1, len(string_split(categories, ',')))) AS pos
      FROM businesses WHERE categories IS NOT NULL)
"""


def category_counts(businesses: DataFrame) -> DataFrame:
    """Occurrences of each token over all listing rows (repeats and empty token included)."""
    tokens = businesses.select(F.explode(category_tokens("categories")).alias("category"))
    return count_by(tokens, "category", "n_occurrences")


CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n_occurrences
FROM (SELECT unnest({SQL_TOKENS}) AS category FROM businesses)
GROUP BY category
"""


def top_categories(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the smaller token."""
    counts = category_counts(businesses)
    return top_k(counts, [F.col("n_occurrences").desc(), F.col("category").asc()], k)


TOP_CATEGORIES_SQL = f"""
WITH c AS (
  SELECT category, count(*) AS n_occurrences
  FROM (SELECT unnest({SQL_TOKENS}) AS category FROM businesses) GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, category) AS INTEGER) AS rank,
       category, n_occurrences
FROM c ORDER BY n_occurrences DESC, category LIMIT 10
"""


def first_seen_categories(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` distinct tokens in stored order, each with its full count.

    Stored order is (file, row within file, token position).  Each token keeps
    the smallest such triple and its count in one aggregation, so the order
    survives the shuffle without collecting anything.
    """
    ordered = with_stored_order(businesses).select(
        "stored_order", F.posexplode(category_tokens("categories")).alias("pos", "category"))
    first = ordered.groupBy("category").agg(
        F.min(F.struct(F.col("stored_order.file"), F.col("stored_order.row"), F.col("pos")))
        .alias("first_seen"),
        F.count(F.lit(1)).alias("n_occurrences"),
    )
    return top_k(first, [F.col("first_seen").asc()], k).select("rank", "category", "n_occurrences")


def postal_code_centroids(businesses: DataFrame) -> DataFrame:
    """Arithmetic mean latitude and longitude per exact postal code.

    Only rows holding both coordinates count, so the two means describe the
    same listings; 0.0 is a value like any other.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return businesses.groupBy("postal_code").agg(
        F.avg(F.when(both, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(both, F.col("longitude"))).alias("longitude"),
    )


POSTAL_CODE_CENTROIDS_SQL = """
SELECT postal_code,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS latitude,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS longitude
FROM businesses GROUP BY postal_code
"""


def city_name_variants(businesses: DataFrame) -> DataFrame:
    """Spellings of a city that differ only in case or surrounding white space.

    Copies of a listing agree on its city, so each listing belongs to exactly
    one spelling: distinct listings are counted per spelling first, and the
    spellings of a key are then counted and their listings summed.  A city
    holding a large share of listings is spread over (spelling, listing)
    keys before anything is summed per city.
    """
    keyed = distinct_rows(businesses.where(F.col("city").isNotNull()).select("city", "business_id"))
    per_spelling = keyed.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.groupBy(F.lower(strip_white_space("city")).alias("city_key"))
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_businesses")))


CITY_NAME_VARIANTS_SQL = f"""
SELECT lower(trim(city, {_SQL_WS})) AS city_key, count(DISTINCT city) AS n_variants,
       count(DISTINCT business_id) AS n_businesses
FROM businesses WHERE city IS NOT NULL GROUP BY 1
"""


def state_rating_summary(businesses: DataFrame) -> DataFrame:
    """Distinct listings per exact state and the mean of their stars."""
    listings = distinct_rows(businesses.select("business_id", "state", "stars"))
    return listings.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("avg_stars"))


STATE_RATING_SUMMARY_SQL = """
SELECT state, count(*) AS n_businesses, avg(stars) AS avg_stars
FROM (SELECT DISTINCT business_id, state, stars FROM businesses) GROUP BY state
"""


def listing_tokens(businesses: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct listing and distinct non-empty token it carries."""
    listings = distinct_rows(businesses.select("business_id", "categories", *cols))
    tokens = F.array_distinct(F.filter(category_tokens("categories"), lambda t: t != ""))
    return listings.select("business_id", *cols, F.explode(tokens).alias("category"))


def category_rating_summary(businesses: DataFrame) -> DataFrame:
    """Per non-empty token: distinct listings carrying it and their mean stars."""
    return listing_tokens(businesses, "stars").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("avg_stars"))


CATEGORY_RATING_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT business_id, categories, stars FROM businesses),
t AS (SELECT DISTINCT business_id, stars, category
      FROM (SELECT business_id, stars, unnest({SQL_TOKENS}) AS category FROM l)
      WHERE category <> '')
SELECT category, count(*) AS n_businesses, avg(stars) AS avg_stars FROM t GROUP BY category
"""


def category_cooccurrence(businesses: DataFrame) -> DataFrame:
    """Listings carrying each unordered pair of distinct non-empty tokens.

    Pairs are formed inside each listing's own token array, which is bounded
    by the length of one categories string; no join between listings is
    needed, and the pair counts combine before the shuffle.
    """
    listings = distinct_rows(businesses.select("business_id", "categories"))
    tokens = F.array_sort(F.array_distinct(
        F.filter(category_tokens("categories"), lambda t: t != "")))
    arr = listings.select(tokens.alias("t")).where(F.size("t") >= 2)
    idx = F.sequence(F.lit(0), F.size("t") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("t"), i + 2, F.size("t")),
        lambda b: F.struct(F.element_at(F.col("t"), i + 1).alias("category_a"),
                           b.alias("category_b")))))
    exploded = arr.select(F.explode(pairs).alias("p")).select("p.category_a", "p.category_b")
    return exploded.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("n_businesses"))


CATEGORY_COOCCURRENCE_SQL = f"""
WITH l AS (SELECT DISTINCT business_id, categories FROM businesses),
t AS (SELECT DISTINCT business_id, category
      FROM (SELECT business_id, unnest({SQL_TOKENS}) AS category FROM l)
      WHERE category <> '')
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_businesses
FROM t a JOIN t b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
"""
