"""Market jobs on what prices did later and together: signal back-test, band calibration, return correlations and exchange indices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parsing import utc_day
from ridgeline.operators.bands import BAND_WIDTH
from ridgeline.operators.stats import lower_quantile
from ridgeline.plans import ticks
from ridgeline.session import materialize

BUCKET_SECONDS = 3600
#: Tickers in a block of the correlation matrix.
BLOCK_TICKERS = 256


def finite(price: Column | str) -> Column:
    """Whether a price is a number, neither NaN nor infinite."""
    return F.coalesce(F.abs(price) < float("inf"), F.lit(False))


# ---------------------------------------------------------------- signals judged by later prices

def next_prices(asked: DataFrame, rows: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``asked`` (``ticker``, ``at``, ...) with ``next_price``: the ticker's first price at or after the time ``at``.

    ``rows`` has ticker, timeissued, rowkey and price, none of them NULL; rows of one time
    count in order of their rowkey.

    Tickers are cut into time buckets, so that no task holds a whole ticker.  A question
    that its own bucket can't answer takes the first price of the ticker's next bucket
    with rows.  One pass over the buckets finds their first prices together with the
    answers, and stores both.
    """
    def bucket(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / bucket_seconds)

    price = F.struct("timeissued", "rowkey", "price")
    offered = rows.select("ticker", bucket("timeissued").alias("_b"), F.col("timeissued").alias("_time"), price.alias("_row"))
    asked = asked.withColumn("_b", bucket("at"))
    both = (offered.unionByName(asked.withColumn("_time", F.col("at")).withColumn("_asked", F.struct(*asked.columns)).select("ticker", "_b", "_time", "_asked"),
                                allowMissingColumns=True))
    # Backwards in time, the next price is the last one passed: each row adds to the frame before instead of reading on to the end.
    back = Window.partitionBy("ticker", "_b").orderBy(F.desc("_time"), F.col("_row").isNull(), F.desc("_row.rowkey"))
    passed = F.last("_row", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.lead(F.lit(False), 1, True).over(back)
    found = materialize(both.select("ticker", "_b", "_asked", passed.alias("_next"), first.alias("_first")).where("_first or _asked is not null"), "next_prices")
    later = Window.partitionBy("ticker").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = found.where("_first").select("ticker", "_b", F.last("_next", ignorenulls=True).over(later).alias("_then"))
    return (found.where("_asked is not null").select("_asked.*", "_next").join(buckets, ["ticker", "_b"])
            .withColumn("next_price", F.coalesce("_next.price", "_then.price")).drop("_b", "_next", "_then"))


def backtest(signals: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Per ticker and signal: how many signals there were, and how prices moved by ``horizon`` later.

    ``signals`` are judged ticks, as from ``rolling_band``.  A signal wins when the price rose after
    BUY or fell after SELL.  Signals without a later price, and those whose own price is 0
    or infinite, are counted but not judged.
    """
    dated = signals.where("timeissued is not null")
    made = dated.where(F.col("signal").isin("BUY", "SELL")).select(
        "ticker", "signal", F.col("price").cast("double").alias("price"), (F.col("timeissued") + F.expr(f"interval {horizon}")).alias("at"))
    found = next_prices(made, dated.where(finite("price")).select("ticker", "timeissued", "rowkey", "price"))
    usable = finite("price") & (F.col("price") != 0)
    move = F.when(usable, 100 * (F.col("next_price").cast("double") - F.col("price")) / F.when(usable, F.col("price")))
    won = F.when(F.col("signal") == "BUY", F.col("move") > 0).otherwise(F.col("move") < 0)
    return (found.withColumn("move", move).groupBy("ticker", "signal")
            .agg(F.count(F.lit(1)).alias("signals"), F.count("move").alias("judged"), F.count_if(won).alias("wins"), F.avg("move").alias("mean_move_pct")))


def signal_backtest(spark: SparkSession, base: str, horizon: str = "1 hour") -> DataFrame:
    """Whether acting on the archive's band signals would have paid an hour later."""
    return backtest(ticks.rolling_signals(ticks.archive(spark, base)), horizon)


def calibration(signals: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Per ticker: how many judged prices left the band, and ``factor_90``, the width that nine in ten stay within.

    ``signals`` is a stored table of judged ticks, whose bands reach ``width`` standard
    deviations to both sides.  Bands without width and infinite prices don't count.
    """
    low, high, price = F.col("lower"), F.col("upper"), F.col("price").cast("double")
    outside = F.col("signal").isin("SELL", "BUY")
    distance = F.abs(price - (low + high) / 2) / ((high - low) / (2 * width))
    rows = signals.where(F.col("signal").isNotNull() & finite(low) & finite(high) & (high > low) & finite("price")).select(
        "ticker", outside.alias("outside"), F.when(outside, F.greatest(distance, F.lit(width))).otherwise(distance).alias("distance"))
    counts = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("judged"), F.count_if("outside").alias("outside"))
    return (counts.withColumn("outside_share", F.col("outside") / F.col("judged"))
            .join(lower_quantile(rows, ["ticker"], "distance", (9, 10), "factor_90"), "ticker"))


def band_calibration(spark: SparkSession, base: str) -> DataFrame:
    """How often archived prices leave their band, and how wide it must be for one in ten to leave it."""
    return calibration(materialize(ticks.rolling_signals(ticks.archive(spark, base)), "signals"))


# ---------------------------------------------------------------- daily returns and their correlation

def daily_closes(history: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and ``close``: each UTC day's last positive price by time, rowkey and price."""
    usable = F.col("ticker").isNotNull() & F.col("timeissued").isNotNull() & finite("price") & (F.col("price") > 0)
    last = F.max(F.struct("timeissued", "rowkey", "price"))
    return (history.where(usable).groupBy("ticker", utc_day("timeissued").alias("day")).agg(last.alias("_m"))
            .select("ticker", "day", F.col("_m.price").cast("double").alias("close")))


def daily_returns(closes: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and ``change``: the close over that of the calendar day before, less 1; gaps are not bridged."""
    before = Window.partitionBy("ticker").orderBy("day")
    follows = F.date_add(F.lag("day").over(before), 1) == F.col("day")
    return (closes.withColumn("change", F.when(follows, F.col("close") / F.lag("close").over(before) - 1))
            .where("change is not null").select("ticker", "day", "change"))


def _pearson(x: np.ndarray, y: np.ndarray) -> float | None:
    if (x == x[0]).all() or (y == y[0]).all():
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _correlated(left: np.ndarray, right: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[float | None]]:
    """Row pairs with enough common days, the number of these, and the correlation; NaN marks a day without a return."""
    has = ~np.isnan(left), ~np.isnan(right)
    # sums of differences from each row's own mean lose less to rounding
    x, y = (np.where(h, m - np.nansum(m, axis=1, keepdims=True) / np.maximum(h.sum(axis=1, keepdims=True), 1), 0) for h, m in zip(has, (left, right), strict=True))
    a, b = (h.astype(float) for h in has)
    n = a @ b.T
    i, j = np.nonzero(n >= least_days)
    days, sx, sy, sxy, sxx, syy = (m[i, j] for m in (n, x @ b.T, a @ y.T, x @ y.T, x ** 2 @ b.T, a @ (y ** 2).T))
    vx, vy = sxx - sx ** 2 / days, syy - sy ** 2 / days
    with np.errstate(all="ignore"):
        r = (sxy - sx * sy / days) / np.sqrt(vx * vy)
    out = np.clip(r, -1, 1).tolist()
    for k in np.flatnonzero(~((vx > 1e-6 * sxx) & (vy > 1e-6 * syy))):  # hardly any movement: from the returns themselves
        common = has[0][i[k]] & has[1][j[k]]
        out[k] = _pearson(left[i[k], common], right[j[k], common])
    return i, j, days.astype(np.int64), out


def return_correlations(returns: DataFrame, least_days: int = 14, block: int = BLOCK_TICKERS) -> DataFrame:
    """Pearson's correlation of each pair of tickers with returns on at least ``least_days`` common days.

    The matrix of tickers by days is cut into blocks of tickers, and each pair of blocks is
    multiplied in its own task.  ``ticker_a`` sorts before ``ticker_b``; the correlation is
    NULL when the returns of either don't vary on the common days.
    """
    rows = materialize(returns.groupBy("ticker").agg(F.collect_list(F.struct("day", "change")).alias("days")), "ticker_returns")
    blocks = max(1, -(-rows.count() // block))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    partners = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    paired = (rows.withColumn("other", partners)
              .select("ticker", "days", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def correlate(part: pa.Table) -> pa.Table:
        names, own = np.array(part["ticker"].to_pylist(), object), part["block"].to_numpy()
        days = part["days"].combine_chunks()
        of, at = np.unique(days.flatten().field("day").cast(pa.int32()).to_numpy(), return_inverse=True)
        matrix = np.full((len(names), len(of)), np.nan)
        matrix[np.repeat(np.arange(len(names)), days.value_lengths().to_numpy()), at] = days.flatten().field("change").to_numpy()
        left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        if part["low"][0] != part["high"][0] and own.min() == own.max():  # the other block is empty
            left = left[:0]
        i, j, n, r = _correlated(matrix[left], matrix[right], least_days)
        a, b = names[left[i]], names[right[j]]
        kept = np.flatnonzero(a < b if part["low"][0] == part["high"][0] else np.full(len(a), True))
        first, second = np.where(a < b, a, b)[kept], np.where(a < b, b, a)[kept]
        return pa.table({"ticker_a": pa.array(first, pa.string()), "ticker_b": pa.array(second, pa.string()), "days": n[kept],
                         "correlation": pa.array([r[k] for k in kept], pa.float64())})

    return paired.groupBy("low", "high").applyInArrow(correlate, "ticker_a string, ticker_b string, days long, correlation double")


def ticker_return_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Which tickers' prices move together from day to day."""
    return return_correlations(daily_returns(daily_closes(ticks.archive(spark, base))))


def indices(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily index per exchange: its tickers' mean return, all weighing the same, chained from 100."""
    daily = (returns.join(instruments.select("ticker", "exchange"), "ticker").groupBy("exchange", "day")
             .agg(F.count(F.lit(1)).alias("members"), (100 * F.avg("change")).alias("change_pct")))
    growth = F.product(1 + F.col("change_pct") / 100).over(Window.partitionBy("exchange").orderBy("day"))
    return daily.withColumn("level", 100 * growth)


def exchange_index(spark: SparkSession, base: str) -> DataFrame:
    """A price index for each exchange from the daily closes of the tickers listed there."""
    return indices(daily_returns(daily_closes(ticks.archive(spark, base))), ticks.instruments(spark, base))


# ================================================================ expected results as DuckDB SQL

SIGNAL_BACKTEST_SQL = f"""
WITH {ticks._ROLLING_BODY},
made AS (SELECT row_number() OVER () AS id, ticker, signal, CAST(price AS DOUBLE) AS price, timeissued + INTERVAL 1 HOUR AS at
         FROM sig WHERE signal IN ('BUY', 'SELL') AND timeissued IS NOT NULL),
later AS (SELECT m.id, arg_min(CAST(s.price AS DOUBLE), (s.timeissued, s.rowkey)) AS price
          FROM made m JOIN sig s ON s.ticker = m.ticker AND s.timeissued >= m.at AND isfinite(s.price) GROUP BY m.id),
moves AS (SELECT m.ticker, m.signal,
                 CASE WHEN isfinite(m.price) AND m.price <> 0 THEN 100 * (l.price - m.price) / m.price END AS move
          FROM made m LEFT JOIN later l USING (id))
SELECT ticker, signal, COUNT(*) AS signals, COUNT(move) AS judged,
       COUNT(*) FILTER (WHERE CASE signal WHEN 'BUY' THEN move > 0 ELSE move < 0 END) AS wins, AVG(move) AS mean_move_pct
FROM moves GROUP BY 1, 2
"""

BAND_CALIBRATION_SQL = f"""
WITH {ticks._ROLLING_BODY},
d AS (SELECT sig.ticker, signal, abs(CAST(price AS DOUBLE) - m) / s AS distance FROM sig JOIN w USING (rowkey)
      WHERE signal IS NOT NULL AND isfinite(price) AND isfinite(m) AND isfinite(s) AND s > 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY distance) AS rn, COUNT(*) OVER (PARTITION BY ticker) AS n FROM d)
SELECT ticker, COUNT(*) AS judged, COUNT(*) FILTER (WHERE signal <> 'NONE') AS outside,
       COUNT(*) FILTER (WHERE signal <> 'NONE') / COUNT(*) AS outside_share, MAX(distance) FILTER (WHERE rn = (9 * n + 9) // 10) AS factor_90
FROM r GROUP BY ticker
"""

_DAILY_RETURNS = """
closes AS (SELECT ticker, CAST(timezone('UTC', timeissued) AS DATE) AS day,
                       CAST(arg_max(price, (timeissued, rowkey, price)) AS DOUBLE) AS close
                FROM price_history WHERE ticker IS NOT NULL AND timeissued IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY 1, 2),
r AS (SELECT c.ticker, c.day, c.close / b.close - 1 AS change FROM closes c JOIN closes b ON b.ticker = c.ticker AND b.day = c.day - 1)
"""

TICKER_RETURN_CORRELATION_SQL = f"""
WITH {_DAILY_RETURNS}
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, COUNT(*) AS days,
       CASE WHEN MIN(a.change) < MAX(a.change) AND MIN(b.change) < MAX(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.ticker < b.ticker GROUP BY 1, 2 HAVING COUNT(*) >= 14
"""

EXCHANGE_INDEX_SQL = f"""
WITH {_DAILY_RETURNS},
d AS (SELECT exchange, day, COUNT(*) AS members, 100 * AVG(change) AS change_pct FROM r JOIN tickers USING (ticker) GROUP BY 1, 2)
SELECT *, 100 * product(1 + change_pct / 100) OVER (PARTITION BY exchange ORDER BY day) AS level FROM d
"""
