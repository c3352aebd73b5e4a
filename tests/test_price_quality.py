"""Cleaning of the archive against SQL, and spikes near the borders of time pieces against a loop."""

import datetime as dt
import random
import statistics

from ridgeline.plans import price_quality
from tests.oracle import assert_same_rows


def test_clean_history_equals_its_sql(spark, odd_dir, mid_dir, tmp_path):
    for n, folder in enumerate((odd_dir, mid_dir)):
        clean, rest = str(tmp_path / f"clean{n}"), str(tmp_path / f"rest{n}")
        found = price_quality.clean_price_history(spark, folder, clean, rest)
        assert assert_same_rows(found, price_quality.CLEAN_PRICE_HISTORY_SQL, folder) > 1000
        assert spark.read.parquet(clean).count() == found.where("reason is null").count()
        assert spark.read.parquet(rest).where("reason is not null").count() == found.where("reason is not null").count()


def test_spikes_do_not_depend_on_pieces(spark):
    pick, start = random.Random(5), dt.datetime(2024, 3, 1)
    rows = [(f"k{i:04}", pick.choice("AAB"), start + dt.timedelta(seconds=pick.randrange(4000)), float(pick.choice((100, 101, 102, 110))), start)
            for i in range(600)]
    history = spark.createDataFrame(rows, "rowkey string, ticker string, timeissued timestamp, price float, op_time timestamp")
    instruments = spark.createDataFrame([("A",), ("B",)], "ticker string")
    found = {r.rowkey for r in price_quality.judged_prices(history, instruments, neighbour_seconds=20).where("reason = 'spike'").collect()}
    want = set()
    for ticker in "AB":
        of = sorted((t, k, p) for k, x, t, p, _ in rows if x == ticker)
        for i in range(2, len(of) - 2):
            near = of[i - 2:i + 3]
            middle = statistics.median(p for *_, p in near)
            if max(of[i][0] - near[0][0], near[4][0] - of[i][0]) <= dt.timedelta(seconds=20) and abs(of[i][2] - middle) > 0.03 * middle:
                want.add(of[i][1])
    assert found == want and len(want) > 20
