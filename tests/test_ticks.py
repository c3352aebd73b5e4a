import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import bands
from ridgeline.plans import ticks
from ridgeline.session import fresh_path
from ridgeline.streaming.ticks import newest_price_reader
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (ticks.distinct_ticks, ticks.DISTINCT_TICKS_SQL),
    (ticks.key_skew_profile, ticks.KEY_SKEW_PROFILE_SQL),
    (ticks.skewed_join, ticks.SKEWED_JOIN_SQL),
    (ticks.salted_join_job, ticks.SALTED_JOIN_SQL),
    (ticks.self_join, ticks.SELF_JOIN_SQL),
    (ticks.archive_replay_audit, ticks.ARCHIVE_REPLAY_AUDIT_SQL),
    (ticks.earliest_ticks, ticks.EARLIEST_TICKS_SQL),
    (ticks.latest_n_per_key, ticks.LATEST_N_PER_KEY_SQL),
    (ticks.latest_n_band, ticks.LATEST_N_BAND_SQL),
    (ticks.rolling_band_signals, ticks.ROLLING_BAND_SIGNALS_SQL),
    (ticks.alert_summary, ticks.ALERT_SUMMARY_SQL),
    (ticks.archive_latency_report, ticks.ARCHIVE_LATENCY_REPORT_SQL),
    (ticks.daily_ticker_volatility, ticks.DAILY_TICKER_VOLATILITY_SQL),
    (ticks.decode_ticks, ticks.DECODE_TICKS_SQL),
    (ticks.control_stop, ticks.CONTROL_STOP_SQL),
    (ticks.ticker_history, ticks.TICKER_HISTORY_SQL),
    (ticks.verify_load, ticks.VERIFY_LOAD_SQL),
    (ticks.keyed_tick_upsert, ticks.KEYED_TICK_UPSERT_SQL),
    (ticks.tick_feed_gaps, ticks.TICK_FEED_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_tick_jobs_match_duckdb_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_tick_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _ticks(spark, prices, ticker="T"):
    rows = [(f"k{i:03d}", ticker, f"2024-03-01 00:{i // 60:02d}:{i % 60:02d}", p)
            for i, p in enumerate(prices)]
    return (spark.createDataFrame(rows, "rowkey string, ticker string, t string, price float")
            .select("rowkey", "ticker", F.to_timestamp("t").alias("timeissued"), "price"))


HIST = [float(i) for i in range(1, 15)]


@pytest.mark.parametrize("history,new,expected", [
    (HIST, 15.0, "SELL"),
    (HIST, 0.5, "BUY"),
    (HIST, 14.0, None),
    ([1000.0] + HIST, 15.0, "SELL"),
    (HIST[:13], 1000.0, None),
    ([5.0] * 14, 5.0, "SELL"),
    (HIST, None, None),
    (HIST, float("nan"), None),
])
def test_band_cases(spark, history, new, expected):
    hist = _ticks(spark, history)
    band = bands.latest_band(hist)
    tick = _ticks(spark, [new]).withColumn("rowkey", F.lit("new"))
    got = bands.band_alerts(tick, band).collect()
    assert [r["signal"] for r in got] == ([expected] if expected else [])
    # The rolling form judges the same tick the same way.
    rolled = bands.rolling_band(hist.unionByName(
        tick.withColumn("timeissued", F.to_timestamp(F.lit("2024-03-02 00:00:00")))))
    last = rolled.where("rowkey = 'new'").first()
    assert (last["signal"] if last["signal"] != "NONE" else None) == expected


def test_rolling_band_skips_invalid_prices_in_window(spark):
    prices = [float(i) for i in range(1, 8)] + [None, float("nan")] + [float(i) for i in range(8, 15)]
    hist = _ticks(spark, prices + [15.0])
    out = {r["rowkey"]: r for r in bands.rolling_band(hist, bucket_seconds=None).collect()}
    last = out[f"k{len(prices):03d}"]
    assert last["signal"] == "SELL"
    assert last["lower"] == pytest.approx(7.5 - 1.645 * 4.183300132670378)
    assert out["k007"]["signal"] is None           # NULL price: no signal
    assert out["k007"]["lower"] is None            # only 7 valid prices before it


def test_buckets_without_valid_prices_have_bands(spark):
    """Rows whose own price is missing are alone in their buckets, also the one without a time."""
    hist = _ticks(spark, HIST + [None] * 3).withColumn("timeissued", F.expr(
        "CASE rowkey WHEN 'k014' THEN timestamp'2024-03-02' WHEN 'k015' THEN timestamp'2024-03-03' WHEN 'k016' THEN NULL ELSE timeissued END"))
    out = {r["rowkey"]: r for r in bands.rolling_band(hist).collect()}
    assert len(out) == 17 and out["k013"]["lower"] is None
    for k in ("k014", "k015", "k016"):
        assert out[k]["lower"] == pytest.approx(7.5 - 1.645 * 4.183300132670378) and out[k]["signal"] is None


def test_bucket_width_follows_the_busiest_stretch():
    day = 86_400
    assert bands.filled_bucket_seconds(5000, [i * day for i in range(101)], 100) == 2 * day
    assert bands.filled_bucket_seconds(5000, [0, *(10 ** 9 + i * day for i in range(99)), 10 ** 10], 100) == 2 * day  # stray dates
    assert bands.filled_bucket_seconds(5000, [0, 0, day], 100) == 0  # half of the ticks at one moment
    assert bands.filled_bucket_seconds(0, None) == 0


def test_signals_of_an_archive_without_times_or_rows(spark, small_dir):
    hist = ticks.archive(spark, small_dir)
    undated = ticks.rolling_signals(hist.withColumn("timeissued", F.lit(None).cast("timestamp")))
    assert undated.count() == hist.where("ticker IS NOT NULL").select("rowkey").distinct().count()
    assert ticks.rolling_signals(hist.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [1, 60, 3600])
def test_bucketed_rolling_band_equals_single_window(spark, mid_dir, bucket):
    hist = ticks.earliest_copy(ticks.archive(spark, mid_dir)).where("ticker IS NOT NULL")
    one = bands.rolling_band(hist, bucket_seconds=None)
    many = bands.rolling_band(hist, bucket_seconds=bucket)
    cols = ["rowkey", "lower", "upper", "signal"]
    a = one.select(*cols).exceptAll(many.select(*cols))
    b = many.select(*cols).exceptAll(one.select(*cols))
    assert a.count() == 0 and b.count() == 0


def test_salted_join_equals_plain_join_for_any_salt_count(spark, small_dir):
    plain = ticks.skewed_join(spark, small_dir)
    for s in (1, 3, 17):
        salted = ticks.salted_join_job(spark, small_dir, salts=s)
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_random_sample_is_repeatable_and_a_submultiset(spark, small_dir):
    a = ticks.random_ticks_sample(spark, small_dir, k=25, seed=3)
    b = ticks.random_ticks_sample(spark, small_dir, k=25, seed=3)
    hist = ticks.archive(spark, small_dir)
    assert a.count() == 25
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(hist).count() == 0
    shuffled = hist.repartition(7)
    c = ticks.repeatable_sample(shuffled, 25, 3)
    assert a.exceptAll(c).count() == 0


def test_price_quartiles_within_rank_tolerance(spark, mid_dir):
    got = {r["ticker"]: r for r in ticks.ticker_price_quantiles_approx(spark, mid_dir).collect()}
    hist = ticks.archive(spark, mid_dir).where("ticker IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    values = {}
    for r in hist.select("ticker", "price").collect():
        values.setdefault(r[0], []).append(r[1])
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t]["n"] == n
        for p, col in ((25, "q25"), (50, "q50"), (75, "q75")):
            target = -(-p * n // 100)
            tol = max(1, n // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[t][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_distinct_key_estimates_within_five_percent(spark, mid_dir):
    est = ticks.distinct_ticks_approx(spark, mid_dir)
    d = ticks.topics.decoded_ticks(ticks.topics.read_records(spark, mid_dir, "tick_messages"))
    exact = (d.where("ticker IS NOT NULL AND rowkey IS NOT NULL AND timeissued IS NOT NULL")
             .groupBy("ticker", F.to_date("timeissued").alias("day"))
             .agg(F.count(F.lit(1)).alias("r"), F.countDistinct("rowkey").alias("k")))
    joined = est.join(exact, ["ticker", "day"]).collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        assert r["records"] == r["r"]
        assert abs(r["distinct_keys"] - r["k"]) <= 0.05 * r["k"]


def test_decoding_keeps_nan_and_nulls_quoted_or_broken_prices(spark):
    # Made-up payloads for the test, including broken ones.
    values = ['{"rowkey":"a","ticker":"T","timeissued":"2024-04-01T00:00:01","price":NaN}',
              '{"rowkey":"b","ticker":"T","timeissued":"2024-04-01T00:00:01","price":"NaN"}',
              '{"rowkey":"c","ticker":"T","timeissued":"2024-04-01T00:00:01","price":"24.65"}',
              '{"rowkey":"d","ticker":"T","timeissued":"2024-04-01T00:00:01"}',
              '{"rowkey":"e","ticker":"T","timeissued":"2024-04-01T00:00:01","price":1.5,"venue":"X"}',
              '{"rowkey":"f","ticker":"T","timei']
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    out = {r["rowkey"]: r for r in ticks.topics.decoded_ticks(df).collect() if r["rowkey"]}
    assert math.isnan(out["a"]["price"])
    assert out["b"]["price"] is None and out["c"]["price"] is None and out["d"]["price"] is None
    assert out["e"]["price"] == 1.5 and out["e"]["corrupt"] is None
    assert str(out["a"]["timeissued"]) == "2024-04-01 00:00:01"
    broken = ticks.topics.decoded_ticks(df).where("corrupt IS NOT NULL").collect()
    assert len(broken) == 1 and broken[0]["rowkey"] is None and broken[0]["ticker"] is None


def test_newest_prices_follow_a_growing_archive(spark, mid_dir):
    """Bands from the kept prices equal bands over the whole archive after every write."""
    path = fresh_path(spark, "archive")
    hist = ticks.archive(spark, mid_dir)
    newest = newest_price_reader(path)
    for part in range(3):
        hist.where(F.pmod(F.xxhash64("rowkey"), F.lit(3)) == part).write.mode("append").parquet(path)
        quick = bands.latest_band(newest(spark))
        full = bands.latest_band(ticks.valid_ticks_once(spark.read.parquet(path)))
        assert full.count() > 0
        assert quick.exceptAll(full).count() == 0 and full.exceptAll(quick).count() == 0


def test_archive_files_already_seen_are_not_read_again(spark, mid_dir):
    path = fresh_path(spark, "archive")
    ticks.archive(spark, mid_dir).write.parquet(path)
    newest = newest_price_reader(path, overlap=dt.timedelta(hours=-1))
    first = newest(spark).collect()
    ticks.archive(spark, mid_dir).withColumn("price", F.lit(1.0).cast("float")).write.mode("append").parquet(path)
    assert sorted(newest(spark).collect()) == sorted(first)
