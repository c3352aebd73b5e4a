"""A third of all archive rows on one ticker: results stay exact, work stays split."""

import math

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import bands
from ridgeline.operators.relational import join_small_side, salted_join
from ridgeline.operators.stats import lower_median
from ridgeline.plans import ticks

HOT = "HOTX"


@pytest.fixture(scope="module")
def skewed(spark, mid_dir):
    hist = ticks.archive(spark, mid_dir)
    hot = F.pmod(F.xxhash64("rowkey"), F.lit(3)) == 0
    return hist.withColumn("ticker", F.when(hot, F.lit(HOT)).otherwise(F.col("ticker")))


def test_hot_ticker_holds_a_third(skewed):
    total = skewed.count()
    hot = skewed.where(F.col("ticker") == HOT).count()
    assert 0.3 < hot / total < 0.37


def test_bucketed_band_exact_and_split(spark, skewed):
    once = ticks.earliest_copy(skewed).where("ticker IS NOT NULL").select(*ticks.TICK_COLUMNS)
    one = bands.rolling_band(once, bucket_seconds=None)
    split = bands.rolling_band(once, bucket_seconds=3600)
    cols = ["rowkey", "lower", "upper", "signal"]
    assert one.select(*cols).exceptAll(split.select(*cols)).count() == 0
    assert split.select(*cols).exceptAll(one.select(*cols)).count() == 0
    per_bucket = (once.where(F.col("ticker") == HOT)
                  .groupBy(F.floor(F.unix_seconds("timeissued") / 3600)).count())
    hot_rows = once.where(F.col("ticker") == HOT).count()
    assert per_bucket.agg(F.max("count")).first()[0] < 0.01 * hot_rows


def test_salted_join_equals_broadcast_join(spark, skewed, mid_dir):
    left = skewed.select(*ticks.TICK_COLUMNS)
    right = ticks.instruments(spark, mid_dir).select("ticker", "exchange").unionByName(
        spark.createDataFrame([(HOT, "XHOT")], "ticker string, exchange string"))
    plain = join_small_side(left, right, ["ticker"])
    salted = salted_join(left, right, ["ticker"], 16)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert plain.where(F.col("ticker") == HOT).count() > 0


def test_exact_median_on_the_hot_ticker(spark, skewed):
    d = skewed.select("ticker", (F.unix_micros("op_time") - F.unix_micros("timeissued"))
                      .alias("delay")).where("ticker IS NOT NULL AND delay IS NOT NULL")
    got = {r["ticker"]: r["p50"] for r in lower_median(d, ["ticker"], "delay").collect()}
    vals = sorted(r[0] for r in d.where(F.col("ticker") == HOT).select("delay").collect())
    assert got[HOT] == vals[math.ceil(len(vals) / 2) - 1]
