"""Release merges and price forecasts."""

import math
import random

import pytest

from ridgeline.plans import house, house_months
from ridgeline.session import fresh_path, read_table


def release(spark, rows):
    """A made-up release: all columns are NULL but the ones given."""
    columns = house.RAW_HOUSE_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))


def row(area, date, price, **more):
    return {"AreaCode": area, "Date": date, "AveragePrice": price, **more}


def test_merge_reports_changes_once_and_sets_conflicts_aside(spark):
    def merge(rows, stored):
        target, aside = fresh_path(spark, "merged"), fresh_path(spark, "aside")
        changes = house_months.merge_release(release(spark, rows), stored, target, aside)
        return sorted((r.AreaCode, str(r.Datetaken)[:7], r.change, r.revised_columns) for r in changes.collect()), spark.read.parquet(target), spark.read.parquet(aside)

    first = [row("A", "01/01/2020", "100"), row("A", "01/01/2020", "100"), row("A", "01/02/2020", "110"), row("B", "01/01/2020", "90", RegionName="b")]
    empty = house.typed_house_rows(release(spark, []), with_volumes=True)
    changes, stored, aside = merge(first, empty)
    assert changes == [("A", "2020-01", "new", None), ("A", "2020-02", "new", None), ("B", "2020-01", "new", None)]
    assert aside.count() == 0

    second = [row("A", "01/02/2020", " 110 "), row("B", "01/01/2020", "91", SalesVolume="5"), row("C", "01/01/2020", "7"),
              row("D", "01/01/2020", "1"), row("D", "01/01/2020", None, Index="1"), row("E", "2020-01-01", "1"), row("E", None, "1")]
    changes, merged, aside = merge(second, stored)
    assert changes == [("B", "2020-01", "revised", 3), ("C", "2020-01", "new", None)]
    assert sorted((r.AreaCode, r.AveragePrice, r.SalesVolume) for r in merged.collect()) == [
        ("A", 100, None), ("A", 110, None), ("B", 91, 5), ("C", 7, None)]
    assert sorted((r.AreaCode, r.reason) for r in aside.collect()) == [("D", "conflicting rows")] * 2 + [("E", "no date")] * 2

    changes, again, _ = merge(second, merged)
    assert changes == []
    assert again.exceptAll(merged).count() == merged.exceptAll(again).count() == 0


def test_forecasts_beat_the_last_price(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        rows = house_months.house_price_forecast(spark, folder).collect()
        assert rows and all(r.forecast > 0 for r in rows)
        assert sum(abs(r.forecast - r.actual) / r.actual for r in rows) / len(rows) < 0.1


def test_forecasts_use_no_later_row_and_follow_the_common_drift(spark):
    pick = random.Random(8)
    prices = [(f"A{a}", m, 1000 * (a + 1) * math.exp(0.01 * m + pick.gauss(0, 0.01))) for a in range(12) for m in range(60 + a) if pick.random() > 0.1]
    prices += [("short", m, 5.0) for m in range(23)]
    schema = "AreaCode string, month int, price double"
    cuts = spark.createDataFrame([(f"A{a}", 48 + a) for a in range(12)] + [("short", 23)], "AreaCode string, cut int")

    def run(rows):
        return {(r.AreaCode, r.month): r.forecast for r in house_months.forecasts(spark.createDataFrame(rows, schema), cuts).collect()}

    found = run(prices)
    assert len(found) == 12 * 12
    assert all(abs(f / (1000 * (int(a[1:]) + 1) * math.exp(0.01 * m)) - 1) < 0.05 for (a, m), f in found.items())
    changed = run([(a, m, p if m < 48 else p * 7) for a, m, p in prices])
    assert {k: v for k, v in changed.items() if k[0] == "A0"} == pytest.approx({k: v for k, v in found.items() if k[0] == "A0"})


def test_settled_months_ignore_equal_rows_only(spark, odd_dir):
    raw = read_table(spark, odd_dir, "house_index_csv")
    keys = house_months.settled_months(raw).select("AreaCode", "Date")
    assert keys.count() == keys.distinct().count() > 0
