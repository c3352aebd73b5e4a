"""Gaps and repeated runs in an integer ID sequence, without a global sort.

A window over all IDs would run in one task.  Instead IDs are cut into
fixed-width ranges; neighbours are found inside each range by a window
partitioned by range, and the first ID of each range learns its predecessor
from a small table holding one row per non-empty range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.relational import join_small_side
from ridgeline.session import materialize

DEFAULT_RANGE = 1 << 20


def _with_predecessor(ids: DataFrame, col: str, width: int) -> DataFrame:
    """Distinct ``col`` values with the next smaller value present (``_prev``)."""
    ranged = ids.withColumn("_rng", F.floor(F.col(col) / F.lit(width)).cast("long"))
    local = Window.partitionBy("_rng").orderBy(col)
    ranged = ranged.withColumn("_lprev", F.lag(col).over(local))
    bounds = ranged.groupBy("_rng").agg(F.max(col).alias("_rmax"))
    carried = bounds.withColumn("_carry", F.lag("_rmax").over(Window.orderBy("_rng")))
    joined = join_small_side(ranged, carried.select("_rng", "_carry"), ["_rng"], derived=True)
    return joined.withColumn("_prev", F.coalesce("_lprev", "_carry")).drop("_lprev", "_carry")


def id_gaps_and_repeats(df: DataFrame, col: str = "ID", width: int = DEFAULT_RANGE) -> DataFrame:
    """Gaps (first and last missing ID) and maximal runs of IDs stored more than once.

    ``copies`` is 0 for gaps and the largest row count of an ID in a run.
    """
    counts = materialize(
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c")), "id_counts")
    with_prev = _with_predecessor(counts, col, width)
    gaps = (with_prev.where(F.col("_prev").isNotNull() & (F.col(col) - F.col("_prev") > 1))
            .select(F.lit("gap").alias("kind"), (F.col("_prev") + 1).alias("from_id"),
                    (F.col(col) - 1).alias("to_id"), F.lit(0).cast("long").alias("copies")))

    repeated = counts.where(F.col("_c") > 1)
    rep_prev = _with_predecessor(repeated, col, width)
    # A run starts where the previous repeated ID is not the one just before.
    starts = rep_prev.withColumn("_start", F.col("_prev").isNull() | (F.col("_prev") != F.col(col) - 1))
    # Run identity = the latest start at or before the ID: within a range by a
    # running maximum, across ranges carried from the previous ranges.
    w_local = Window.partitionBy("_rng").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    staged = starts.withColumn("_run_local", F.max(F.when(F.col("_start"), F.col(col))).over(w_local))
    range_last = staged.groupBy("_rng").agg(F.max(F.when(F.col("_start"), F.col(col))).alias("_last_start"))
    carry = range_last.withColumn(
        "_carry_start",
        F.max("_last_start").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)))
    runs = (join_small_side(staged, carry.select("_rng", "_carry_start"), ["_rng"], derived=True)
            .withColumn("_run", F.coalesce("_run_local", "_carry_start")))
    repeats = (runs.groupBy("_run").agg(F.min(col).alias("from_id"), F.max(col).alias("to_id"),
                                        F.max("_c").alias("copies"))
               .select(F.lit("repeat").alias("kind"), "from_id", "to_id", "copies"))
    return gaps.unionByName(repeats)
