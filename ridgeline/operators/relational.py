"""Relational building blocks: joins that survive skew, multiset comparison,
per-key top-N, ordered limits and repeatable sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import materialize


def join_small_side(big: DataFrame, small: DataFrame, on: Sequence[str] | Column,
                    how: str = "inner", derived: bool = False,
                    made: list[str] | None = None) -> DataFrame:
    """Join to a side that is normally small, leaving the strategy to Spark.

    Spark broadcasts ``small`` when its size in bytes is under
    ``spark.sql.autoBroadcastJoinThreshold``, so ``big`` is not shuffled;
    beyond that adaptive execution splits the partitions of hot keys.

    ``derived`` marks a small side computed from large inputs: it is written
    once to the work folder first, so the planner knows its real size
    (``made`` collects that table's path).
    """
    if derived:
        small = materialize(small, "small_side", made)
    return big.join(small, on, how)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], salts: int,
                salt_of: Column | None = None) -> DataFrame:
    """Inner equi-join with the left side's rows spread over ``salts`` buckets.

    Each left row gets one salt in ``[0, salts)`` from a hash of its whole
    content (``salt_of`` overrides), each right row is repeated once per
    salt, and the join runs on (keys, salt).  A key that holds a third of the
    left rows is then split over ``salts`` tasks.  The result equals the
    plain join for any ``salts``; the salt column is dropped.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salt = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn("_salt", F.pmod(salt, F.lit(salts)).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, [*keys, "_salt"], "inner").drop("_salt")


def multiset_difference(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows whose counts differ between two tables.

    Both sides are tagged and grouped together in one aggregate, so the
    comparison is a single shuffle with map-side pre-aggregation, and NULLs
    (and NaNs) compare equal as grouping keys do.
    """
    cols = expected.columns
    both = (expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_s"))
            .unionByName(stored.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_s"))))
    counts = both.groupBy(*cols).agg(F.sum("_e").alias("expected"), F.sum("_s").alias("stored"))
    return counts.where(F.col("expected") != F.col("stored"))


def verify_written(expected: DataFrame, stored: DataFrame, overwrite: bool = True) -> DataFrame:
    """Raise if a row meant to be written is missing (or, after an overwrite, extra).

    Returns the difference report (empty when the write is verified), which is stored
    so that the tables are compared once.
    """
    diff = materialize(multiset_difference(expected, stored), "differences")
    cond = (F.col("stored") < F.col("expected"))
    if overwrite:
        cond = cond | (F.col("stored") > F.col("expected"))
    bad = diff.where(cond).limit(1).collect()
    if bad:
        raise RuntimeError(f"written table does not hold the expected rows, e.g. {bad[0]}")
    return diff


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key under ``order``, numbered from 1.

    Written as ``row_number() <= n`` so Spark adds a per-partition group
    limit before the shuffle: a key with a billion rows still ships only
    ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_rows(df: DataFrame, order: Sequence[Column], k: int,
               position_col: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with their position from 1.

    The sort and limit run as a distributed top-k; only the ``k`` survivors
    are numbered, in one small task.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(position_col, F.row_number().over(w))


def repeatable_sample(df: DataFrame, k: int, seed: int) -> DataFrame:
    """``min(k, rows)`` rows chosen uniformly at random, fixed by ``seed``.

    Each row's sort key is a hash of the seed and its content, and the rows
    with the ``k`` smallest keys are taken by a distributed top-k: no
    shuffle, and the same multiset for any partitioning (identical rows
    share a key, and any of them gives the same result).
    """
    cols = [F.col(c) for c in df.columns]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
    return keyed.orderBy("_h").limit(k).drop("_h")


def key_share_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL is one value), share of all rows, and rank.

    The per-key counts are pre-aggregated on the map side; ranking runs over
    the small table of distinct keys.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    w = Window.orderBy(F.desc("rows"))
    return counts.select(key, "rows", (F.col("rows") / total).alias("share"),
                         F.rank().over(w).alias("rank"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, largest first: shows how a shuffle spread the data."""
    return (df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), "partition"))
