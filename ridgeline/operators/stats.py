"""Statistics that stay exact without gathering a whole group in one place."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators.relational import join_small_side

# Rank accuracy of the sketch that narrows exact quantile searches.
SKETCH_ACCURACY = 10_000


def lower_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "p50") -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group."""
    return lower_quantile(df, keys, value, (1, 2), out)


def lower_quantile(df: DataFrame, keys: Sequence[str], value: str, part: tuple[int, int], out: str) -> DataFrame:
    """Exact quantile per group: the ceil(n * a / b)-th smallest of n values for ``part`` (a, b).

    A mergeable quantile sketch first brackets the answer between two values
    a few hundredths of a percent of ranks apart; only rows inside that
    bracket are then counted by value and ranked exactly.  A group whose bracket misses the answer
    (the sketch's guarantee failed, or the group is tiny) is ranked in full.
    No step gathers all values of a group in one task unless it must.
    """
    keys = list(keys)
    v = F.col(value)
    eps = 3.0 / SKETCH_ACCURACY
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [max(0.0, part[0] / part[1] - eps), min(1.0, part[0] / part[1] + eps)],
                            SKETCH_ACCURACY).alias("_q"))
    stats = stats.select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"),
                         F.ceil(F.col("_n") * part[0] / part[1]).cast("long").alias("_k"))
    rows = df.where(v.isNotNull()).select(*keys, v.alias("_v"))
    # One stats row per group: broadcast after a size check, so the rows of a
    # hot group are never shuffled together.
    tagged = join_small_side(rows, stats, keys, derived=True)
    below = tagged.groupBy(*keys).agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("long")).alias("_below"),
        F.sum(((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).cast("long"))
        .alias("_inside"))
    plan = stats.join(below, keys, "inner").withColumn(
        "_ok", (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside")))
    candidates = join_small_side(tagged, plan.select(*keys, "_ok", "_below"), keys,
                                 derived=True).where(
        ~F.col("_ok") | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
    offset = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    counted = candidates.groupBy(*keys, "_v", "_k", offset.alias("_before")).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v"))
    return (counted.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
            .select(*keys, F.col("_v").alias(out)))


# -------------------------------------------------------------- user-defined deviations

def _partition_moments(group_col: str | None, value_col: str):
    def fold(acc: dict, g, x: np.ndarray) -> None:
        n_b, mean_b = len(x), float(x.mean())
        m2_b = float(((x - mean_b) ** 2).sum())
        if g in acc:
            n_a, mean_a, m2_a = acc[g]
            n = n_a + n_b
            delta = mean_b - mean_a
            acc[g] = (n, mean_a + delta * n_b / n, m2_a + m2_b + delta * delta * n_a * n_b / n)
        else:
            acc[g] = (n_b, mean_b, m2_b)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            pdf = pdf[pdf[value_col].notna()]
            if pdf.empty:
                continue
            if group_col is None:
                fold(acc, None, pdf[value_col].to_numpy(dtype="float64"))
                continue
            for g, part in pdf.groupby(group_col, sort=False, dropna=False):
                fold(acc, None if pd.isna(g) else g, part[value_col].to_numpy(dtype="float64"))
        if not acc:
            return
        yield pd.DataFrame({"_g": list(acc.keys()),
                            "n": [int(v[0]) for v in acc.values()],
                            "mean": [v[1] for v in acc.values()],
                            "m2": [v[2] for v in acc.values()]})
    return moments


def collected_moments(df: DataFrame, value: str, group: str | None = None) -> DataFrame:
    """Count, mean and squared deviation sum per group, computed in pandas.

    Each task folds its Arrow batches into running moments with numpy; the
    partial moments of all tasks are then merged with Chan's pairwise formula
    as ordinary Spark aggregates.  Nothing gathers a group's values in one
    place, however large the group.  The result has columns ``_g`` (the
    group value), ``n``, ``mean`` and ``m2``.
    """
    cols = [value] + ([group] if group else [])
    g_type = df.schema[group].dataType if group else T.StringType()
    schema = T.StructType([T.StructField("_g", g_type), T.StructField("n", T.LongType()),
                           T.StructField("mean", T.DoubleType()), T.StructField("m2", T.DoubleType())])
    parts = (df.select(*cols).withColumn(value, F.col(value).cast("double"))
             .mapInPandas(_partition_moments(group, value), schema))
    totals = parts.groupBy("_g").agg(F.sum("n").alias("_N"),
                                     (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_M"))
    merged = (parts.join(totals, parts["_g"].eqNullSafe(totals["_g"]))
              .drop(totals["_g"])
              .groupBy("_g").agg(
                  F.first("_N").alias("n"), F.first("_M").alias("mean"),
                  F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_M"), 2)).alias("m2")))
    return merged


def population_stddev_from_moments(m: DataFrame) -> Column:
    return F.when(F.col("n") > 0, F.sqrt(F.col("m2") / F.col("n")))


def column_deviations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, sample and population standard deviation of several columns, one scan.

    All aggregates run in a single pass; the one-row result is then turned
    into one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.stddev_samp(c).alias(f"{c}__s"),
                 F.stddev_pop(c).alias(f"{c}__p")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__s").alias("stddev_samp"), F.col(f"{c}__p").alias("stddev_pop"))
        for c in columns]))
    return wide.select(stacked.alias("_r")).select("_r.*")


def two_pass_population_stddev(df: DataFrame, value: str) -> DataFrame:
    """sqrt(sum((x - mean)^2) / n) in two passes over the data.

    The mean is an uncorrelated scalar subquery: Spark computes it in its own
    job and folds the single value into the second pass.
    """
    x = F.col(value).cast("double")
    mean = df.agg(F.avg(x)).scalar()
    return (df.where(F.col(value).isNotNull())
            .agg(F.sqrt(F.avg(F.pow(x - mean, 2))).alias("two_pass_pop")))
