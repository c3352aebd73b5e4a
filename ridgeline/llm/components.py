"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import materialize


def _round(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a")
    return (small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.toDF("a", "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has two columns of comparable values; nulls and self-links are dropped.
    Each round shortens all paths; it ends when nothing changes, after a number of
    rounds that grows with the logarithm of the longest path.  Every round's links are
    written to the work folder, so that a lost executor costs one round.
    """
    links = materialize(links.toDF("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.toDF("node", "root")
        state = now
        links = materialize(_round(links), "links")
