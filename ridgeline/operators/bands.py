"""Price bands: mean plus or minus k standard deviations of recent prices.

Two meanings are provided.  ``latest_band`` is a snapshot: per ticker, the
band of its newest N prices, used to judge new ticks as they arrive.
``rolling_band`` is the event-time form: every tick is judged against the N
valid prices of its ticker that came just before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.relational import join_small_side, top_n_per_key

BAND_ROWS = 14
BAND_WIDTH = 1.645
DEFAULT_BUCKET_SECONDS = 3600
#: Ticks of all tickers in a time bucket: few for one task, many beside the ``BAND_ROWS`` repeated for each ticker.
BUCKET_ROWS = 50_000


def valid_price(c: Column | str = "price") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def classify(price: Column, lower: Column, upper: Column) -> Column:
    """SELL at or above the upper bound, BUY at or below the lower; SELL wins ties."""
    p = price.cast("double")
    return (F.when(p >= upper, F.lit("SELL"))
            .when(p <= lower, F.lit("BUY")))


def newest_prices(ticks: DataFrame, n: int = BAND_ROWS) -> DataFrame:
    """Each ticker's newest ``n`` ticks with a valid price; ``ticks`` holds each tick once.

    Spark limits the rows of a ticker before the shuffle, so a ticker with a
    tenth of all rows ships only ``n`` rows per task.
    """
    valid = ticks.where(F.col("ticker").isNotNull() & valid_price("price"))
    return top_n_per_key(valid, ["ticker"], [F.desc("timeissued"), F.desc("rowkey")], n, "_r").drop("_r")


def latest_band(ticks: DataFrame, n: int = BAND_ROWS, width: float = BAND_WIDTH) -> DataFrame:
    """Band of each ticker's newest ``n`` valid prices; tickers with fewer get none.

    ``ticks`` must hold each tick once.
    """
    band = newest_prices(ticks, n).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("price").cast("double")).alias("mean"),
        F.stddev_samp(F.col("price").cast("double")).alias("stddev"),
        F.max("timeissued").alias("newest_time"))
    return (band.where(F.col("n") == n)
            .select("ticker", "n", "mean", "stddev",
                    (F.col("mean") - width * F.col("stddev")).alias("lower"),
                    (F.col("mean") + width * F.col("stddev")).alias("upper"),
                    "newest_time"))


def band_alerts(new_ticks: DataFrame, bands: DataFrame,
                made: list[str] | None = None) -> DataFrame:
    """New ticks whose valid price leaves their ticker's band, with the signal.

    The band table has one row per ticker, so Spark broadcasts it and the tick
    side is not shuffled.
    """
    joined = join_small_side(new_ticks.where(valid_price("price")),
                             bands.select("ticker", "lower", "upper"), ["ticker"], derived=True,
                             made=made)
    signal = classify(F.col("price"), F.col("lower"), F.col("upper"))
    return (joined.withColumn("signal", signal).where(F.col("signal").isNotNull())
            .drop("lower", "upper"))


def filled_bucket_seconds(rows: int, times: Sequence[int] | None, bucket_rows: int = BUCKET_ROWS) -> int:
    """How long a table of ``rows`` ticks takes for ``bucket_rows`` of them at its busiest pace.

    ``times`` are evenly spaced quantiles of the ticks' times in seconds (None without any);
    the closest two give the pace, so ticks with stray dates don't widen the buckets.
    """
    busiest = min((b - a for a, b in pairwise(times or ())), default=0)
    return busiest * (len(times or ()) - 1) * bucket_rows // max(rows, bucket_rows)


def _band_columns(n: int, width: float, order_key: str, partition: list[str]) -> list[Column]:
    frame = Window.partitionBy(*partition).orderBy(order_key).rangeBetween(-2 * n, -1)
    pv = F.col("_pv")
    mean = F.avg(pv).over(frame)
    sd = F.stddev_samp(pv).over(frame)
    full = F.col(order_key) > 2 * n  # with fewer than n valid rows before, the key is 2n at most
    return [F.when(full, mean - width * sd).alias("lower"),
            F.when(full, mean + width * sd).alias("upper")]


def _with_frame_key(df: DataFrame, partition: list[str]) -> DataFrame:
    """Order key that lets a RANGE frame see exactly the previous N valid rows.

    With c valid rows before a row, a valid row gets key 2c + 2 and any
    other row 2c + 1.  The frame [key - 2N, key - 1] then holds the valid
    rows numbered c - N + 1 .. c, whatever invalid rows lie between them.
    """
    order = Window.partitionBy(*partition).orderBy(
        F.asc_nulls_last("timeissued"), F.asc("rowkey")).rowsBetween(Window.unboundedPreceding, -1)
    ok = valid_price("price")
    before = F.coalesce(F.sum(ok.cast("long")).over(order), F.lit(0))
    return (df.withColumn("_pv", F.when(ok, F.col("price").cast("double")))
            .withColumn("_key", before * 2 + F.when(ok, 2).otherwise(1)))


def _judged(df: DataFrame) -> DataFrame:
    signal = F.when(valid_price("price") & F.col("lower").isNotNull(),
                    F.coalesce(classify(F.col("price"), F.col("lower"), F.col("upper")),
                               F.lit("NONE")))
    return df.withColumn("signal", signal)


def rolling_band(ticks: DataFrame, n: int = BAND_ROWS, width: float = BAND_WIDTH,
                 bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Judge every tick against the ``n`` valid prices of its ticker just before it.

    ``ticks`` holds each tick once (rowkey, ticker, timeissued, price), with
    non-NULL tickers.  Rows are ordered by (timeissued, rowkey); rows without a time come last.

    Each ticker's rows are cut into time buckets of ``bucket_seconds`` and every
    bucket receives, as a halo, the last ``n`` valid rows before it; the frames
    then run per (ticker, bucket).  A ticker holding a third of all rows is
    spread over as many tasks as it has buckets.  With None a ticker is one
    bucket, for tables known to be small; the answer is the same.

    The halos come from a small table: the last ``n`` valid rows of each
    bucket (limited before the shuffle), where one bounded window frame per
    ticker gathers those before each bucket.
    """
    base = ticks.select("rowkey", "ticker", "timeissued", "price")
    if bucket_seconds is None:
        keyed = _with_frame_key(base, ["ticker"])
        out = keyed.select("rowkey", "ticker", "timeissued", "price",
                           *_band_columns(n, width, "_key", ["ticker"]))
        return _judged(out)

    bucket = F.coalesce(F.floor(F.unix_seconds("timeissued") / F.lit(bucket_seconds)),
                        F.lit(2 ** 62)).cast("long")
    rows = base.withColumn("_b", bucket)
    halos = _halos(rows, n)
    combined = (rows.withColumn("_halo", F.lit(False))
                .unionByName(halos.withColumn("_halo", F.lit(True))))
    keyed = _with_frame_key(combined, ["ticker", "_b"])
    out = (keyed.select("rowkey", "ticker", "timeissued", "price", "_halo",
                        *_band_columns(n, width, "_key", ["ticker", "_b"]))
           .where(~F.col("_halo")).drop("_halo"))
    return _judged(out)


def _halos(rows: DataFrame, n: int) -> DataFrame:
    """For every ticker and bucket ``_b``, the last ``n`` valid rows of the ticker's earlier buckets.

    Each bucket keeps its last ``n`` valid rows, and others only where it has fewer, so
    that no bucket goes missing.  The frame before the first row kept of a bucket then
    holds its halo.  Per ticker these windows see at most n rows per bucket.
    """
    ok = valid_price("price")
    tails = top_n_per_key(rows, ["ticker", "_b"], [F.desc(ok), F.desc_nulls_first("timeissued"), F.desc("rowkey")], n, "_r")
    in_order = Window.partitionBy("ticker").orderBy(F.asc_nulls_last("timeissued"), F.asc("rowkey"))
    opens = ~F.lag("_b").over(in_order).eqNullSafe(F.col("_b"))
    keyed = _with_frame_key(tails.withColumn("_opens", opens), ["ticker"])
    frame = Window.partitionBy("ticker").orderBy("_key").rangeBetween(-2 * n, -1)
    before = F.collect_list(F.when(ok, F.struct("rowkey", "timeissued", "price"))).over(frame)
    return (keyed.select("ticker", "_b", "_opens", before.alias("_h")).where("_opens")
            .select("ticker", "_b", F.explode("_h").alias("_t"))
            .select("ticker", "_b", "_t.rowkey", "_t.timeissued", "_t.price"))
