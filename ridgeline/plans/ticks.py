"""Market tick jobs over the tick archive, the instrument list and the topic.

``price_history`` is the archive the tick archiver writes: replayed batches
leave the same tick (same ``rowkey``) several times.  Jobs that need each
tick once deduplicate by ``rowkey``, a uniformly spread key, before any
shuffle keyed by ticker, where one ticker may hold a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parsing import utc_day
from ridgeline.operators import bands as band_ops
from ridgeline.operators.relational import (first_rows, join_small_side, key_share_profile,
                                            repeatable_sample, salted_join,
                                            top_n_per_key, verify_written)
from ridgeline.operators.stats import lower_median
from ridgeline.session import fresh_path, materialize, read_table
from ridgeline.sources import keyed, topics

TICK_COLUMNS = ("rowkey", "ticker", "timeissued", "price")
ARCHIVE_COLUMNS = ("rowkey", "ticker", "timeissued", "price", "op_type", "op_time")
INSTRUMENT_COLUMNS = ("company_name", "currency", "exchange")


def archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_history")


def instruments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tickers")


# ---------------------------------------------------------------- building blocks

def earliest_copy(history: DataFrame) -> DataFrame:
    """Each rowkey once, from its row with the earliest ``op_time``.

    Copies of a tick normally agree.  Where they don't, ties go to the lowest ticker, then
    time, then price, with NaN after numbers and NULL last.  A struct minimum per rowkey
    is an algebraic aggregate that Spark combines on the map side.
    """
    order = [x for c in TICK_COLUMNS if c != "rowkey" for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return (history.groupBy("rowkey").agg(F.min(F.struct("op_time", *order)).alias("_m"))
            .select("rowkey", "_m.ticker", "_m.timeissued", "_m.price", "_m.op_time"))


def valid_ticks_once(history: DataFrame) -> DataFrame:
    """Ticks with a ticker and a valid price, each rowkey once."""
    return earliest_copy(history.where(F.col("ticker").isNotNull() & band_ops.valid_price("price")))


def topic_ticks(records: DataFrame) -> DataFrame:
    """Decoded ticks of distinct topic records, with the record's position."""
    return topics.decoded_ticks(topics.distinct_records(records),
                                keep=("partition", "offset", "timestamp"))


def first_record_per_rowkey(decoded: DataFrame) -> DataFrame:
    """Each non-NULL rowkey once, from its lowest (partition, offset) record."""
    best = F.min(F.struct("partition", "offset", "ticker", "timeissued", "price"))
    return (decoded.where(F.col("rowkey").isNotNull()).groupBy("rowkey").agg(best.alias("_m"))
            .select("rowkey", "_m.ticker", "_m.timeissued", "_m.price"))


def rolling_signals(history: DataFrame, bucket_seconds: int | None = band_ops.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every distinct archived tick judged against the 14 valid prices before it.

    The band's time buckets are ``bucket_seconds`` wide, or wider where that holds few ticks.
    """
    once = earliest_copy(history).where(F.col("ticker").isNotNull()).select("rowkey", "ticker", "timeissued", "price")
    seen = Observation()
    percentiles = F.percentile_approx(F.unix_seconds("timeissued"), [i / 100 for i in range(101)], 1000)
    ticks = materialize(once.observe(seen, F.count(F.lit(1)).alias("rows"), percentiles.alias("percentiles")), "distinct_ticks")
    if bucket_seconds is not None:
        bucket_seconds = max(bucket_seconds, band_ops.filled_bucket_seconds(seen.get["rows"], seen.get["percentiles"]))
    return band_ops.rolling_band(ticks, bucket_seconds=bucket_seconds)


def replay_audit(history: DataFrame) -> DataFrame:
    """Rowkeys archived more than once, and whether their copies agree.

    ``agree`` is computed from counts, minima and maxima only, so it needs
    no distinct aggregate: a column agrees when it is NULL in every copy, or
    non-NULL in every copy with one value (NaN equals NaN).
    """
    copies = F.count(F.lit(1))

    def same(c: str):
        return (F.count(c) == 0) | ((F.count(c) == copies) & (F.min(c) == F.max(c)))

    agree = same("ticker") & same("timeissued") & same("price")
    out = history.groupBy("rowkey").agg(copies.alias("copies"),
                                        F.countDistinct("op_time").alias("distinct_op_times"),
                                        agree.alias("agree"))
    return out.where(F.col("copies") > 1)


def delay_report(history: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per ticker: ticks, largest and lower-median archive delay, late ticks."""
    first = earliest_copy(history).where(F.col("ticker").isNotNull()
                                         & F.col("timeissued").isNotNull())
    delay = (F.unix_micros("op_time") - F.unix_micros("timeissued")) / F.lit(1e6)
    d = materialize(first.select("ticker", delay.alias("delay")), "tick_delays")
    stats = d.groupBy("ticker").agg(F.count(F.lit(1)).alias("ticks"),
                                    F.max("delay").alias("max_delay_s"),
                                    F.count_if(F.col("delay") > late_seconds).alias("late"))
    med = lower_median(d, ["ticker"], "delay", "p50_delay_s")
    return stats.join(med, "ticker", "left").select("ticker", "ticks", "max_delay_s", "late",
                                                    "p50_delay_s")


def daily_volatility(history: DataFrame) -> DataFrame:
    """Daily count, mean, sample deviation, minimum and maximum price per ticker."""
    ticks = valid_ticks_once(history)
    p = F.col("price").cast("double")
    return (ticks.groupBy("ticker", utc_day("timeissued").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean"),
                 F.stddev_samp(p).alias("stddev_samp"), F.min(p).alias("min_price"),
                 F.max(p).alias("max_price")))


def price_quartiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per ticker from a mergeable sketch."""
    valid = history.where(F.col("ticker").isNotNull() & band_ops.valid_price("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (valid.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ticker", "n", F.col("_q")[0].cast("float").alias("q25"),
                    F.col("_q")[1].cast("float").alias("q50"),
                    F.col("_q")[2].cast("float").alias("q75")))


def signal_summary(signals: DataFrame) -> DataFrame:
    """Daily ticks, judged ticks, sells and buys per ticker."""
    s = F.col("signal")
    return (signals.groupBy("ticker", utc_day("timeissued").alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.count(s).alias("judged"),
                 F.count_if(s == "SELL").alias("sells"), F.count_if(s == "BUY").alias("buys")))


def alerts_for(new_ticks: DataFrame, history: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Alerts for new ticks against the snapshot band of ``history``.

    ``made`` collects the paths of intermediate tables written on the way.
    """
    hits = band_ops.band_alerts(new_ticks, band_ops.latest_band(valid_ticks_once(history)), made)
    return hits.select(*TICK_COLUMNS, "signal", F.lit("GBP").alias("currency"),
                       F.lit("1").alias("op_type"), F.current_timestamp().alias("op_time"))


def feed_gaps(history: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between consecutive ticks of a ticker.

    Each tick's predecessor is found inside its (ticker, day); the first tick
    of a day takes the last tick time of the ticker's latest earlier day from
    a small table with one row per (ticker, day).  No task ever holds more
    than one ticker-day, however hot the ticker.
    """
    ticks = materialize(
        earliest_copy(history).where(F.col("ticker").isNotNull() & F.col("timeissued").isNotNull())
        .select("ticker", "timeissued", utc_day("timeissued").alias("_day")), "tick_times")
    in_day = Window.partitionBy("ticker", "_day").orderBy("timeissued")
    local = ticks.withColumn("_prev", F.lag("timeissued").over(in_day))
    days = ticks.groupBy("ticker", "_day").agg(F.max("timeissued").alias("_last"))
    days = days.withColumn("_carry", F.lag("_last").over(Window.partitionBy("ticker").orderBy("_day")))
    joined = join_small_side(local, days.select("ticker", "_day", "_carry"), ["ticker", "_day"],
                             derived=True)
    prev = F.coalesce("_prev", "_carry")
    gap = (F.unix_micros("timeissued") - F.unix_micros(prev)) / F.lit(1e6)
    return (joined.select("ticker", prev.alias("gap_start"), F.col("timeissued").alias("gap_end"),
                          gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > min_gap_seconds))


def hottest_ticker(history: DataFrame) -> str | None:
    row = (history.where(F.col("ticker").isNotNull()).groupBy("ticker").count()
           .orderBy(F.desc("count"), "ticker").limit(1).collect())
    return row[0][0] if row else None


# ================================================================ jobs over a table folder

def decode_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record decoded under the declared tick schema."""
    recs = topics.read_records(spark, base, "tick_messages")
    d = topics.decoded_ticks(recs, keep=("partition", "offset", "timestamp"))
    return d.select("partition", "offset", F.col("timestamp").alias("broker_ts"), *TICK_COLUMNS,
                    "corrupt")


def all_ticks_union(spark: SparkSession, base: str) -> DataFrame:
    """Archived ticks and distinct decoded topic ticks in one set, duplicates kept."""
    hist = archive(spark, base).select(*TICK_COLUMNS, F.lit("archive").alias("source"))
    topic = topic_ticks(topics.read_records(spark, base, "tick_messages"))
    return hist.unionByName(topic.select(*TICK_COLUMNS, F.lit("topic").alias("source")))


def unarchived_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct decoded topic ticks missing from the archive (NULL-safe)."""
    topic = topic_ticks(topics.read_records(spark, base, "tick_messages")).select(*TICK_COLUMNS)
    return topic.subtract(archive(spark, base).select(*TICK_COLUMNS))


def distinct_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The archive without exact duplicate rows."""
    return archive(spark, base).distinct()


def earliest_ticks(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The first k archive rows in event-time order, with their position."""
    order = [F.asc_nulls_last("timeissued"), F.asc_nulls_last("rowkey"), F.asc_nulls_last("op_time")]
    rows = archive(spark, base).select("rowkey", "ticker", "timeissued", "price", "op_time")
    return first_rows(rows, order, k)


def random_ticks_sample(spark: SparkSession, base: str, k: int = 100, seed: int = 7) -> DataFrame:
    """k archive rows chosen at random, the same rows for the same seed."""
    return repeatable_sample(archive(spark, base), k, seed)


def ticker_history(spark: SparkSession, base: str, ticker: str | None = None) -> DataFrame:
    """Every archived row of one ticker (by default the most traded one)."""
    hist = archive(spark, base)
    ticker = ticker if ticker is not None else hottest_ticker(hist)
    return hist.where(F.col("ticker") == F.lit(ticker))


def key_skew_profile(spark: SparkSession, base: str) -> DataFrame:
    """Archived rows per ticker, share of all rows and rank."""
    return key_share_profile(archive(spark, base), "ticker")


def _join_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    left = archive(spark, base).select(*TICK_COLUMNS)
    right = instruments(spark, base).select("ticker", *INSTRUMENT_COLUMNS)
    return left, right


def skewed_join(spark: SparkSession, base: str) -> DataFrame:
    """Archive joined to the instrument list; the small side is broadcast if its size allows."""
    left, right = _join_inputs(spark, base)
    return join_small_side(left, right, ["ticker"]).select(*TICK_COLUMNS, *INSTRUMENT_COLUMNS)


def salted_join_job(spark: SparkSession, base: str, salts: int | None = None) -> DataFrame:
    """The same join with a salted shuffle that splits the hot ticker."""
    left, right = _join_inputs(spark, base)
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(left, right, ["ticker"], salts).select(*TICK_COLUMNS, *INSTRUMENT_COLUMNS)


def self_join(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of instruments listed on the same exchange."""
    t = instruments(spark, base).where(F.col("exchange").isNotNull())
    left = t.select("exchange", F.col("ticker").alias("left_ticker"))
    right = t.select("exchange", F.col("ticker").alias("right_ticker"))
    return left.join(right, "exchange").select("exchange", "left_ticker", "right_ticker")


def archive_replay_audit(spark: SparkSession, base: str) -> DataFrame:
    """Ticks archived more than once, with copy counts and agreement."""
    return replay_audit(archive(spark, base))


def latest_n_per_key(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    """The n newest archived ticks of every ticker."""
    ticks = earliest_copy(archive(spark, base).where(F.col("ticker").isNotNull()))
    top = top_n_per_key(ticks, ["ticker"], [F.desc_nulls_last("timeissued"), F.desc("rowkey")], n)
    return top.select(*TICK_COLUMNS, "rank")


def latest_n_band(spark: SparkSession, base: str) -> DataFrame:
    """Current price band of every ticker from its newest 14 valid prices."""
    return band_ops.latest_band(valid_ticks_once(archive(spark, base)))


def rolling_band_signals(spark: SparkSession, base: str) -> DataFrame:
    """Every archived tick judged against the 14 valid prices before it."""
    return rolling_signals(archive(spark, base))


def alert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily sell and buy counts per ticker from the rolling band."""
    return signal_summary(rolling_signals(archive(spark, base)))


def archive_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """How long ticks took to reach the archive, per ticker."""
    return delay_report(archive(spark, base))


def daily_ticker_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Daily price statistics per ticker."""
    return daily_volatility(archive(spark, base))


def ticker_price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price quartiles per ticker."""
    return price_quartiles(archive(spark, base))


def distinct_ticks_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Records and approximate distinct tick keys per ticker and day on the topic."""
    d = topics.decoded_ticks(topics.read_records(spark, base, "tick_messages"))
    d = d.where(F.col("ticker").isNotNull() & F.col("rowkey").isNotNull()
                & F.col("timeissued").isNotNull())
    return (d.groupBy("ticker", utc_day("timeissued").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("rowkey", rsd).alias("distinct_keys")))


def verify_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the archive to a new table, read it back and report differing rows."""
    hist = archive(spark, base)
    target = target or fresh_path(spark, "verify_load")
    hist.write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    return verify_written(hist, stored, overwrite=True)


def keyed_tick_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Archive written into a store keyed by rowkey; the latest op_time wins."""
    store = store or fresh_path(spark, "tick_store")
    rows = archive(spark, base).select(*TICK_COLUMNS, "op_time")
    keyed.upsert(rows, store, key="rowkey", version="op_time")
    return keyed.read(spark, store, key="rowkey").select(*TICK_COLUMNS, "op_time")


def control_stop(spark: SparkSession, base: str) -> DataFrame:
    """For each data query, the first control message that stops it."""
    recs = topics.distinct_records(topics.read_records(spark, base, "control_messages"))
    c = topics.decoded_controls(recs, keep=("partition", "offset", "timestamp"))
    stops = c.where(F.col("queue").isin("md", "temperature") & (F.col("status") == "false"))
    first = F.min(F.struct("timestamp", "partition", "offset", "uuid", "timeissued"))
    return (stops.groupBy("queue").agg(first.alias("_m"))
            .select("queue", "_m.uuid", "_m.timeissued", F.col("_m.timestamp").alias("stop_ts")))


def tick_feed_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Feed outages: gaps of more than 15 minutes between a ticker's consecutive ticks."""
    return feed_gaps(archive(spark, base))


def price_band_alerts(spark: SparkSession, base: str) -> DataFrame:
    """New topic ticks outside their ticker's band of the archive (batch form)."""
    new = first_record_per_rowkey(topic_ticks(topics.read_records(spark, base, "tick_messages")))
    return alerts_for(new, archive(spark, base))


# ================================================================ expected results as DuckDB SQL

_DECODE_TICK = """
  SELECT partition, "offset", "timestamp",
         CASE WHEN json_valid(j) THEN json_extract_string(j, '$.rowkey') END AS rowkey,
         CASE WHEN json_valid(j) THEN json_extract_string(j, '$.ticker') END AS ticker,
         CASE WHEN json_valid(j) AND json_type(j, '$.timeissued') = 'VARCHAR'
              THEN TRY_STRPTIME(json_extract_string(j, '$.timeissued'), '%Y-%m-%dT%H:%M:%S') END AS timeissued,
         CASE WHEN json_valid(j) AND json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.price') AS FLOAT)
              WHEN json_valid(j) AND json_extract_string(j, '$.price') = '__nan__'
              THEN CAST('NaN' AS FLOAT) END AS price
  FROM (SELECT *, regexp_replace(decode(value), '"price"\\s*:\\s*NaN', '"price":"__nan__"') AS j
        FROM tick_messages)
"""

_DISTINCT_TOPIC_TICKS = _DECODE_TICK.replace(
    "FROM tick_messages", 'FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM tick_messages)')

ALL_TICKS_UNION_SQL = f"""
WITH t AS ({_DISTINCT_TOPIC_TICKS})
SELECT rowkey, ticker, timeissued, price, 'archive' AS source FROM price_history
UNION ALL
SELECT rowkey, ticker, timeissued, price, 'topic' FROM t
"""

UNARCHIVED_TICKS_SQL = f"""
WITH t AS ({_DISTINCT_TOPIC_TICKS})
SELECT DISTINCT rowkey, ticker, timeissued, price FROM t
EXCEPT
SELECT rowkey, ticker, timeissued, price FROM price_history
"""

DISTINCT_TICKS_SQL = "SELECT DISTINCT * FROM price_history"

KEY_SKEW_PROFILE_SQL = """
SELECT ticker, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       CAST(RANK() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
FROM price_history GROUP BY ticker
"""

_JOIN_SELECT = """
SELECT h.rowkey, h.ticker, h.timeissued, h.price, t.company_name, t.currency, t.exchange
FROM price_history h JOIN tickers t ON h.ticker = t.ticker
"""
SKEWED_JOIN_SQL = _JOIN_SELECT
SALTED_JOIN_SQL = _JOIN_SELECT

SELF_JOIN_SQL = """
SELECT a.exchange, a.ticker AS left_ticker, b.ticker AS right_ticker
FROM tickers a JOIN tickers b ON a.exchange = b.exchange
"""

ARCHIVE_REPLAY_AUDIT_SQL = """
SELECT rowkey, COUNT(*) AS copies, COUNT(DISTINCT op_time) AS distinct_op_times,
       COUNT(DISTINCT (ticker, timeissued, price)) = 1 AS agree
FROM price_history GROUP BY rowkey HAVING COUNT(*) > 1
"""

EARLIEST_TICKS_SQL = """
SELECT rowkey, ticker, timeissued, price, op_time,
       CAST(ROW_NUMBER() OVER (ORDER BY timeissued ASC NULLS LAST, rowkey ASC NULLS LAST,
                                    op_time ASC NULLS LAST) AS INTEGER) AS position
FROM price_history
ORDER BY timeissued ASC NULLS LAST, rowkey ASC NULLS LAST, op_time ASC NULLS LAST LIMIT 20
"""

_EARLIEST_COPY = """
e AS (SELECT rowkey, ticker, timeissued, price, op_time FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey ORDER BY op_time, ticker NULLS LAST,
                                    timeissued NULLS LAST, price NULLS LAST) AS _rn FROM price_history)
      WHERE _rn = 1)
"""
_EARLIEST_NAMED_COPY = _EARLIEST_COPY.replace("FROM price_history)", "FROM price_history WHERE ticker IS NOT NULL)")

LATEST_N_PER_KEY_SQL = f"""
WITH {_EARLIEST_NAMED_COPY},
r AS (SELECT rowkey, ticker, timeissued, price,
             ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS rank
      FROM e)
SELECT rowkey, ticker, timeissued, price, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 14
"""

_LATEST_BAND_BODY = """
v AS (SELECT DISTINCT ON (rowkey) rowkey, ticker, timeissued, price FROM {source}
      WHERE ticker IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      ORDER BY rowkey, op_time, ticker, timeissued NULLS LAST, price),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY timeissued DESC NULLS LAST, rowkey DESC) AS rn FROM v),
b AS (SELECT ticker, COUNT(*) AS n, AVG(CAST(price AS DOUBLE)) AS mean,
             STDDEV_SAMP(CAST(price AS DOUBLE)) AS stddev, MAX(timeissued) AS newest_time
      FROM r WHERE rn <= 14 GROUP BY ticker HAVING COUNT(*) = 14)
"""

LATEST_N_BAND_SQL = ("WITH " + _LATEST_BAND_BODY.format(source="price_history") + """
SELECT ticker, n, mean, stddev, mean - 1.645 * stddev AS lower, mean + 1.645 * stddev AS upper,
       newest_time FROM b
""")

_ROLLING_BODY = f"""
{_EARLIEST_COPY},
k AS (SELECT * FROM e WHERE ticker IS NOT NULL),
ok AS (SELECT * FROM k WHERE price IS NOT NULL AND NOT isnan(price)),
w AS (SELECT x.rowkey, COUNT(*) AS n, AVG(CAST(p.price AS DOUBLE)) AS m,
             STDDEV_SAMP(CAST(p.price AS DOUBLE)) AS s
      FROM k x, LATERAL (
        SELECT o.price FROM ok o
        WHERE o.ticker = x.ticker
          AND (o.timeissued < x.timeissued OR (x.timeissued IS NULL AND o.timeissued IS NOT NULL)
               OR (o.timeissued IS NOT DISTINCT FROM x.timeissued AND o.rowkey < x.rowkey))
        ORDER BY o.timeissued DESC NULLS FIRST, o.rowkey DESC LIMIT 14) p
      GROUP BY x.rowkey),
j AS (SELECT k.rowkey, k.ticker, k.timeissued, k.price,
             CASE WHEN w.n = 14 THEN w.m - 1.645 * w.s END AS lower,
             CASE WHEN w.n = 14 THEN w.m + 1.645 * w.s END AS upper
      FROM k LEFT JOIN w ON w.rowkey = k.rowkey),
sig AS (SELECT *, CASE WHEN lower IS NULL OR price IS NULL OR isnan(price) THEN NULL
                       WHEN CAST(price AS DOUBLE) >= upper THEN 'SELL'
                       WHEN CAST(price AS DOUBLE) <= lower THEN 'BUY' ELSE 'NONE' END AS signal FROM j)
"""

ROLLING_BAND_SIGNALS_SQL = f"WITH {_ROLLING_BODY} SELECT * FROM sig"

ALERT_SUMMARY_SQL = f"""
WITH {_ROLLING_BODY}
SELECT ticker, CAST(timezone('UTC', timeissued) AS DATE) AS day, COUNT(*) AS ticks, COUNT(signal) AS judged,
       COUNT(*) FILTER (WHERE signal = 'SELL') AS sells, COUNT(*) FILTER (WHERE signal = 'BUY') AS buys
FROM sig GROUP BY 1, 2
"""

ARCHIVE_LATENCY_REPORT_SQL = f"""
WITH {_EARLIEST_COPY},
d AS (SELECT ticker, (epoch_us(op_time) - epoch_us(timeissued)) / 1e6 AS delay FROM e
      WHERE ticker IS NOT NULL AND timeissued IS NOT NULL),
r AS (SELECT ticker, delay, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY delay) AS rn,
             COUNT(*) OVER (PARTITION BY ticker) AS n FROM d)
SELECT ticker, COUNT(*) AS ticks, MAX(delay) AS max_delay_s,
       COUNT(*) FILTER (WHERE delay > 3600) AS late,
       MAX(CASE WHEN rn = CAST(CEIL(n / 2.0) AS BIGINT) THEN delay END) AS p50_delay_s
FROM r GROUP BY ticker
"""

DAILY_TICKER_VOLATILITY_SQL = """
WITH v AS (SELECT DISTINCT ON (rowkey) rowkey, ticker, timeissued, CAST(price AS DOUBLE) AS p
           FROM price_history WHERE ticker IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
           ORDER BY rowkey, op_time, ticker, timeissued NULLS LAST, price)
SELECT ticker, CAST(timezone('UTC', timeissued) AS DATE) AS day, COUNT(*) AS n, AVG(p) AS mean,
       STDDEV_SAMP(p) AS stddev_samp, MIN(p) AS min_price, MAX(p) AS max_price
FROM v GROUP BY 1, 2
"""

DECODE_TICKS_SQL = """
SELECT partition, "offset", "timestamp" AS broker_ts,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.rowkey') END AS rowkey,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.ticker') END AS ticker,
       CASE WHEN json_valid(v) AND json_type(v, '$.timeissued') = 'VARCHAR'
            THEN TRY_STRPTIME(json_extract_string(v, '$.timeissued'), '%Y-%m-%dT%H:%M:%S') END AS timeissued,
       CASE WHEN json_valid(v) AND json_type(v, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(v, '$.price') AS FLOAT)
            WHEN regexp_matches(v, '"price"\\s*:\\s*NaN') THEN CAST('NaN' AS FLOAT) END AS price,
       CASE WHEN NOT json_valid(v) AND NOT regexp_matches(v, '^\\{.*"price"\\s*:\\s*NaN\\s*\\}$') THEN v END AS corrupt
FROM (SELECT *, decode(value) AS v FROM tick_messages)
"""

CONTROL_STOP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM control_messages),
d AS (SELECT partition, "offset", "timestamp", decode(value) AS v FROM r),
c AS (SELECT partition, "offset", "timestamp",
             json_extract_string(v, '$.uuid') AS uuid,
             TRY_STRPTIME(json_extract_string(v, '$.timeissued'), '%Y-%m-%dT%H:%M:%S') AS timeissued,
             json_extract_string(v, '$.queue') AS queue, json_extract_string(v, '$.status') AS status
      FROM d WHERE json_valid(v)),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY queue ORDER BY "timestamp", partition, "offset") AS rn
      FROM c WHERE queue IN ('md', 'temperature') AND status = 'false')
SELECT queue, uuid, timeissued, "timestamp" AS stop_ts FROM s WHERE rn = 1
"""

TICKER_HISTORY_SQL = """
SELECT * FROM price_history WHERE ticker = (
  SELECT ticker FROM price_history WHERE ticker IS NOT NULL GROUP BY ticker
  ORDER BY COUNT(*) DESC, ticker LIMIT 1)
"""

VERIFY_LOAD_SQL = """
SELECT *, CAST(0 AS BIGINT) AS expected, CAST(0 AS BIGINT) AS stored FROM price_history WHERE FALSE
"""

KEYED_TICK_UPSERT_SQL = """
SELECT rowkey, ticker, timeissued, price, op_time FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey ORDER BY op_time DESC, ticker DESC NULLS LAST,
                                    timeissued DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM price_history)
WHERE rn = 1
"""

TICK_FEED_GAPS_SQL = f"""
WITH {_EARLIEST_COPY},
t AS (SELECT ticker, timeissued, LAG(timeissued) OVER (PARTITION BY ticker ORDER BY timeissued) AS prev
      FROM e WHERE ticker IS NOT NULL AND timeissued IS NOT NULL)
SELECT ticker, prev AS gap_start, timeissued AS gap_end,
       (epoch_us(timeissued) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM t WHERE (epoch_us(timeissued) - epoch_us(prev)) / 1e6 > 900
"""
