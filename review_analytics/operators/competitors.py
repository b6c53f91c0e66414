"""Listings near each other that are in the same business."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import category_tokens
from .businesses import SQL_TOKENS
from .common import distinct_rows

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the surface of a sphere, by the haversine formula; positions in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cell(km: float, offsets: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """Number of the cube of ``km`` edge length that holds a position, or of a cube beside it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    # a little more than km, so that rounding never puts two near positions three cubes apart
    cube = lambda axis: F.floor(axis * (EARTH_RADIUS_KM / (km * (1 + 1e-9)))).cast("long")
    return F.xxhash64(*[cube(axis) + offset for axis, offset in zip(axes, offsets)])


def nearby_competitors(businesses: DataFrame, km: float = 1.0) -> DataFrame:
    """Per listing: the others within ``km`` that share a category token, and their mean stars.

    Positions are put into cubes in space rather than cells of a map, so the poles and the 180th
    meridian are places like any other; whatever is within ``km`` lies in the same cube or one of the
    26 around it.  Listings at one position with the same tokens, as in a mall, are one site and are
    compared with others once.  Listings without a usable position are left out.  Returns business_id,
    n_competitors, nearest_km and competitor_stars; the last two are null where there is no value.
    """
    usable = (F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
              & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    tokens = F.array_sort(F.array_distinct(F.filter(category_tokens(), lambda t: t != "")))
    listings = distinct_rows(businesses.where(usable).select(
        "business_id", "latitude", "longitude", "stars", F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens")))
    site = F.xxhash64("latitude", "longitude", "tokens").alias("site")
    listings = listings.withColumn("site", site)
    sites = (listings.where(F.size("tokens") > 0).groupBy("site", "latitude", "longitude", "tokens")
             .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("n_stars"), F.sum("stars").alias("stars")))
    around = F.array(*[_cell(km, offsets) for offsets in product((-1, 0, 1), repeat=3)])
    # cubes are told by a hash, so two of the 27 could be the same
    own = sites.select("site", "latitude", "longitude", "tokens", F.explode(F.array_distinct(around)).alias("cell"))
    others = sites.select(_cell(km).alias("cell"), *[F.col(c).alias(f"other_{c}") for c in sites.columns])
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    near = (own.join(others, "cell").where((F.col("site") != F.col("other_site")) & F.arrays_overlap("tokens", "other_tokens"))
            .select("site", distance.alias("km"), "other_n", "other_n_stars", "other_stars").where(F.col("km") <= km)
            .groupBy("site").agg(F.sum("other_n").alias("near_n"), F.min("km").alias("near_km"),
                                 F.sum("other_n_stars").alias("near_n_stars"), F.sum("other_stars").alias("near_stars")))
    known = sites.select("site", "n", "n_stars", F.col("stars").alias("site_stars")).join(near, "site", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    # a listing's own site has it among its listings
    count = F.greatest(zero("n") - 1, F.lit(0)) + zero("near_n")
    rated = zero("n_stars") - F.when(F.col("n").isNotNull() & F.col("stars").isNotNull(), 1).otherwise(0) + zero("near_n_stars")
    total = zero("site_stars") - F.when(F.col("n").isNotNull(), zero("stars")).otherwise(0) + zero("near_stars")
    return listings.join(known, "site", "left").select(
        "business_id", count.cast("long").alias("n_competitors"),
        F.when(F.col("n") > 1, F.lit(0.0)).otherwise(F.col("near_km")).alias("nearest_km"),
        F.when(rated > 0, total / rated).alias("competitor_stars"))


NEARBY_COMPETITORS_SQL = f"""
WITH b AS (SELECT DISTINCT business_id, latitude AS lat, longitude AS lon, stars,
                  list_filter({SQL_TOKENS}, lambda x: x <> '') AS tokens
           FROM businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                             AND NOT (latitude = 0 AND longitude = 0)),
p AS (SELECT a.business_id, o.stars,
             2 * 6371 * asin(least(1, sqrt(pow(sin(radians(o.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lon - a.lon) / 2), 2)))) AS km
      FROM b a JOIN b o ON a.business_id <> o.business_id AND list_has_any(a.tokens, o.tokens)),
n AS (SELECT business_id, count(*) AS n, min(km) AS km, avg(stars) AS stars FROM p WHERE km <= 1 GROUP BY 1)
SELECT business_id, coalesce(n.n, 0) AS n_competitors, n.km AS nearest_km, n.stars AS competitor_stars
FROM b LEFT JOIN n USING (business_id)
"""
