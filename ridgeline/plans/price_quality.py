"""Cleaning of the tick archive: one row per tick, with unusable ticks and price spikes set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.relational import join_small_side
from ridgeline.plans import ticks
from ridgeline.plans.market import finite
from ridgeline.session import fresh_path, materialize

#: Longest distance of a price from its neighbours for these to judge it.
NEIGHBOUR_SECONDS = 3600
#: Part of the neighbours' median by which a spike departs from it.
SPIKE_SHARE = 0.03
#: Length of the time pieces that tickers are cut into, in neighbour distances.
PIECE_SPANS = 8


def unusable(listed: Column) -> Column:
    """Why a tick can't be used, whatever its neighbours, or NULL."""
    return (F.when(F.col("ticker").isNull(), "no_ticker").when(listed.isNull(), "unlisted")
            .when(F.col("timeissued").isNull(), "no_time").when(~(finite("price") & (F.col("price") > 0)), "bad_price"))


def judged_prices(history: DataFrame, instruments: DataFrame, neighbour_seconds: int = NEIGHBOUR_SECONDS,
                  spike_share: float = SPIKE_SHARE) -> DataFrame:
    """Each rowkey once with ``reason``: why the tick is set aside, or NULL for a clean one.

    A spike departs from the median of itself, the two prices before it and the two after
    it by more than ``spike_share``, when all of these lie within ``neighbour_seconds``.
    Spikes remain neighbours of other prices.

    Tickers are cut into time pieces, so that no task holds a whole ticker.  Rows close to
    a border are copied into the next piece, where they only serve as neighbours.
    """
    listed = instruments.select("ticker", F.lit(True).alias("_listed")).distinct()
    once = join_small_side(ticks.earliest_copy(history), listed, ["ticker"], "left").withColumn("reason", unusable(F.col("_listed")))
    span = neighbour_seconds * 1_000_000
    at = F.unix_micros("timeissued")

    def piece(time: Column) -> Column:
        return time - F.pmod(time, F.lit(PIECE_SPANS * span))

    usable = F.col("reason").isNull()
    # the other ticks have no neighbours: each stands alone
    pieces = F.when(usable, F.array_distinct(F.array(piece(at - span), piece(at), piece(at + span)))).otherwise(F.array(F.xxhash64("rowkey")))
    cut = once.select(*ticks.TICK_COLUMNS, "reason", usable.alias("_usable"), F.explode(pieces).alias("_piece"))
    near = Window.partitionBy("ticker", "_usable", "_piece").orderBy("timeissued", "rowkey")
    five = F.array(*[F.lag("price", n).over(near) for n in (2, 1)], F.col("price"), *[F.lead("price", n).over(near) for n in (1, 2)])
    median = F.array_sort("_five")[2].cast("double")
    spike = (F.col("_usable") & (at - F.col("_first") <= span) & (F.col("_last") - at <= span)
             & (F.abs(F.col("price").cast("double") - median) > spike_share * median))
    return (cut.withColumn("_five", five).withColumn("_first", F.lag(at, 2).over(near)).withColumn("_last", F.lead(at, 2).over(near))
            .where(~F.col("_usable") | (F.col("_piece") == piece(at)))
            .select(*ticks.TICK_COLUMNS, F.when(spike, "spike").otherwise(F.col("reason")).alias("reason")))


def clean_price_history(spark: SparkSession, base: str, clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Write the archive's clean ticks to one table and all others, with their reason, to another; return both together."""
    judged = materialize(judged_prices(ticks.archive(spark, base), ticks.instruments(spark, base)), "judged_prices")
    judged.where("reason is null").drop("reason").write.mode("overwrite").parquet(clean_table or fresh_path(spark, "clean_prices"))
    judged.where("reason is not null").write.mode("overwrite").parquet(quarantine_table or fresh_path(spark, "quarantined_prices"))
    return judged


# ================================================================ expected results as DuckDB SQL

CLEAN_PRICE_HISTORY_SQL = """
WITH once AS (SELECT DISTINCT ON (rowkey) rowkey, ticker, timeissued, price FROM price_history
              ORDER BY rowkey, op_time, ticker NULLS LAST, timeissued NULLS LAST, price NULLS LAST),
r AS (SELECT o.*, CASE WHEN o.ticker IS NULL THEN 'no_ticker' WHEN i.ticker IS NULL THEN 'unlisted' WHEN timeissued IS NULL THEN 'no_time'
                       WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' END AS reason
      FROM once o LEFT JOIN (SELECT DISTINCT ticker FROM tickers) i ON i.ticker = o.ticker),
s AS (SELECT *, CAST(list_sort([LAG(price, 2) OVER w, LAG(price) OVER w, price, LEAD(price) OVER w, LEAD(price, 2) OVER w])[3] AS DOUBLE) AS m,
             LAG(timeissued, 2) OVER w AS first_time, LEAD(timeissued, 2) OVER w AS last_time
      FROM r WHERE reason IS NULL WINDOW w AS (PARTITION BY ticker ORDER BY timeissued, rowkey))
SELECT rowkey, ticker, timeissued, price,
       CASE WHEN timeissued - first_time <= INTERVAL 1 HOUR AND last_time - timeissued <= INTERVAL 1 HOUR
                 AND abs(CAST(price AS DOUBLE) - m) > 0.03 * m THEN 'spike' END AS reason FROM s
UNION ALL SELECT rowkey, ticker, timeissued, price, reason FROM r WHERE reason IS NOT NULL
"""
