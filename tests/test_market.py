"""Back-test and correlations against SQL and plain loops, also in small blocks and buckets."""

import datetime as dt
import random

import numpy as np
import pytest

from ridgeline.plans import market
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(("job", "sql"), [(market.signal_backtest, market.SIGNAL_BACKTEST_SQL),
                                          (market.ticker_return_correlation, market.TICKER_RETURN_CORRELATION_SQL)])
def test_jobs_equal_their_sql(spark, odd_dir, mid_dir, job, sql):
    for folder in (odd_dir, mid_dir):
        assert assert_same_rows(job(spark, folder), sql, folder) > 100


@pytest.mark.parametrize(("job", "sql"), [(market.exchange_index, market.EXCHANGE_INDEX_SQL), (market.band_calibration, market.BAND_CALIBRATION_SQL)])
def test_indices_and_calibration_equal_their_sql(spark, odd_dir, mid_dir, job, sql):
    for folder in (odd_dir, mid_dir):
        assert assert_same_rows(job(spark, folder), sql, folder, rtol=1e-8) > 50


def test_next_price_equals_a_loop(spark):
    pick, start = random.Random(2), dt.datetime(2024, 3, 1)
    time = lambda: start + dt.timedelta(minutes=pick.choice((1, 1, 60)) * pick.randrange(600))
    rows = [(pick.choice("AB"), time(), f"k{i:03}", float(i)) for i in range(150)]
    asked = [(pick.choice("ABC"), time(), i) for i in range(200)]
    found = market.next_prices(spark.createDataFrame(asked, "ticker string, at timestamp, id int"),
                               spark.createDataFrame(rows, "ticker string, timeissued timestamp, rowkey string, price double"))
    want = [min(((t, k, p) for x, t, k, p in rows if x == ticker and t >= at), default=(None,) * 3)[2] for ticker, at, _ in asked]
    assert [r.next_price for r in sorted(found.collect(), key=lambda r: r.id)] == want


def test_questions_without_ticker_or_time_get_no_answer(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    found = market.next_prices(spark.createDataFrame([("A", noon, 1), (None, noon, 2), ("A", None, 3), ("B", noon, 4)], "ticker string, at timestamp, id int"),
                               spark.createDataFrame([("A", noon, "k", 5.0), ("A", noon, "j", 6.0)], "ticker string, timeissued timestamp, rowkey string, price double"))
    assert {r.id: r.next_price for r in found.collect()} == {1: 6.0, 4: None}


def test_back_test_reads_prices_once_and_stores_the_answers(spark, mid_dir):
    folders = {f.split("/")[-2].rsplit("-", 1)[0] for f in market.signal_backtest(spark, mid_dir).inputFiles()}
    assert folders == {"next_prices"}


def test_correlations_do_not_depend_on_blocks(spark):
    random_ = np.random.default_rng(4)
    series = random_.normal(0, 0.01, (23, 40))
    series[3], series[4, :20] = 0.25, 0.001  # no movement at all, and none on half of the days
    present = random_.random((23, 40)) < 0.7
    present[4, 20:] = False
    rows = [(f"T{i:02}", dt.date(2024, 1, 1) + dt.timedelta(days=int(d)), float(series[i, d])) for i, d in zip(*np.nonzero(present), strict=True)]
    found = market.return_correlations(spark.createDataFrame(rows, "ticker string, day date, change double"), block=5).collect()
    assert len(found) == len({(r.ticker_a, r.ticker_b) for r in found})
    got = {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in found}
    for i in range(23):
        for j in range(i + 1, 23):
            both = present[i] & present[j]
            days, r = got.pop((f"T{i:02}", f"T{j:02}"), (None, None))
            assert days == (both.sum() if both.sum() >= 14 else None)
            if days and {i, j}.isdisjoint({3, 4}):
                assert r == pytest.approx(np.corrcoef(series[i, both], series[j, both])[0, 1], abs=1e-12)
            else:
                assert r is None
    assert not got
