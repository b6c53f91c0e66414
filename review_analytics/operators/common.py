"""Building blocks shared by the analyses: counting, top-k and de-duplication."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Slices that the rows of one key are spread over where a join on it multiplies rows.
SLICES = 8


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The rows are cached while they are written, so the plan that produces
    them runs once rather than once for the count and again for the write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def slice_of(*columns: str) -> Column:
    """The slice that a row falls into, by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLICES)).cast("int")


def every_slice() -> Column:
    """One row for each slice, to meet the rows of all of them."""
    return F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))


def spread_join(left: DataFrame, right: DataFrame, key: str, member: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, with the pairs of one key spread over several tasks.

    A key with many rows on both sides makes as many pairs as their numbers multiplied.  Its rows of
    ``right`` are cut by ``member`` into slices of about ``rows_per_slice`` pairs, and its rows of
    ``left`` go to each slice.  Other keys are joined as usual.
    """
    count = F.count(F.lit(1))
    pairs = F.col("_left") * F.col("_right")
    slices = (left.groupBy(key).agg(count.alias("_left")).join(right.groupBy(key).agg(count.alias("_right")), key)
              .where(pairs > rows_per_slice)
              .select(key, F.least(F.ceil(pairs / rows_per_slice), F.col("_right")).alias("_slices")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_slices", F.lit(1)) - 1))
    one = F.pmod(F.xxhash64(member), F.coalesce("_slices", F.lit(1)))
    return (left.join(slices, key, "left").withColumn("_slice", every).drop("_slices")
            .join(right.join(slices, key, "left").withColumn("_slice", one).drop("_slices"), [key, "_slice"]).drop("_slice"))


def with_group_size(df: DataFrame, group: str, member: str, name: str) -> DataFrame:
    """Adds the number of rows that share a row's ``group``.

    The sizes are joined on (group, slice of ``member``), so a group that holds nearly all rows is
    still spread over tasks.  Groups of one row need no partner in the join.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    return (df.withColumn("_slice", slice_of(member))
            .join(sizes.withColumn("_slice", every_slice()), [group, "_slice"], "left")
            .select(*df.columns, F.coalesce(name, F.lit(1).cast("long")).alias(name)))


def count_by(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per exact key value (a null key is one group).

    ``count`` is algebraic, so Spark combines counts inside each map task
    before the shuffle and a hot key costs one row per task, not one per input.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own k best rows and only k rows per task meet in the final merge, so there
    is no global sort.  The rank is numbered over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_name, *[c for c in df.columns])


def top_k_by_count(df: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The ``k`` keys with the most rows; ties go to the smaller key (code point order)."""
    counts = count_by(df, key, count_name)
    return top_k(counts, [F.col(count_name).desc(), F.col(key).asc()], k)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are identical copies.

    The shuffle is hashed on the key alone, so it spreads evenly however
    skewed the other columns are, and wide values (review text) are carried
    along rather than hashed and compared.
    """
    return df.dropDuplicates([key])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated rows of a narrow projection whose copies agree on every column.

    A hash aggregation over the projected columns: partial de-duplication in
    each map task, no sort.  Use :func:`distinct_by` when a column is wide.
    """
    return df.distinct()


def pair_overlap(pairs: DataFrame, left: str, right: str, memberships: DataFrame,
                 member: str, item: str) -> DataFrame:
    """Number of items shared by the two members of each pair.

    For each pair only the smaller of the two item sets is walked; every
    walked (member, item) row is probed against the other member's set with an
    equi-join on the (member, item) pair.  Work is the sum over pairs of the
    smaller set size.  ``memberships`` must hold distinct (member, item) rows.
    Returns the pair columns plus ``n_common`` for pairs sharing at least one item.
    """
    sizes = memberships.groupBy(member).agg(F.count(F.lit(1)).alias("_n"))
    sized = (pairs
             .join(sizes.select(F.col(member).alias(left), F.col("_n").alias("_nl")), left)
             .join(sizes.select(F.col(member).alias(right), F.col("_n").alias("_nr")), right))
    walk_left = F.col("_nl") <= F.col("_nr")
    sized = sized.select(
        left, right,
        F.when(walk_left, F.col(left)).otherwise(F.col(right)).alias("_walk"),
        F.when(walk_left, F.col(right)).otherwise(F.col(left)).alias("_probe"))
    walked = sized.join(memberships.select(F.col(member).alias("_walk"), item), "_walk")
    hits = walked.join(memberships.select(F.col(member).alias("_probe"), item),
                       ["_probe", item], "left_semi")
    return hits.groupBy(left, right).agg(F.count(F.lit(1)).alias("n_common"))
