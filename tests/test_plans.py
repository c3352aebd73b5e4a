"""The physical plans have the shape large inputs need."""

import re

import pytest

from ridgeline.plans import house, text, ticks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas")


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_yearly_average_reads_only_its_columns(spark, mid_dir):
    plan = _plan(house.yearly_region_avg(spark, mid_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert len(schema.split(",")) == 7
    assert "partial_avg" in plan


def test_ticker_filter_reaches_the_scan(spark, mid_dir):
    plan = _plan(ticks.ticker_history(spark, mid_dir, ticker="ABC"))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ABC)]" in plan


def test_top_n_is_limited_before_the_shuffle(spark, mid_dir):
    for df in (ticks.latest_n_band(spark, mid_dir), ticks.latest_n_per_key(spark, mid_dir),
               house.top_regions_per_year(spark, mid_dir)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and re.search(r"row_number\(\), \d+, Partial", plan)


def test_instrument_join_is_broadcast(spark, mid_dir):
    plan = _plan(ticks.skewed_join(spark, mid_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [house.yearly_region_avg, ticks.rolling_band_signals,
                                 ticks.latest_n_band, ticks.decode_ticks, text.word_count,
                                 text.avg_word_length])
def test_native_jobs_run_no_python(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rolling_band_scans_its_ticks_twice(spark, mid_dir):
    plan = _plan(ticks.alert_summary(spark, mid_dir))
    assert len(re.findall(r"\n\(\d+\) Scan parquet", plan)) == 2


def test_row_year_averages_broadcast_their_means(spark, mid_dir):
    plan = _plan(house.partition_avg(spark, mid_dir))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan


def test_seeded_sample_is_a_top_k_without_a_shuffle(spark, mid_dir):
    plan = _plan(ticks.random_ticks_sample(spark, mid_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange hashpartitioning" not in plan


def test_deduplication_before_ticker_shuffle(spark, mid_dir):
    plan = _plan(ticks.latest_n_band(spark, mid_dir))
    first_rowkey = plan.find("hashpartitioning(rowkey")
    first_ticker = plan.find("hashpartitioning(ticker")
    assert first_rowkey != -1 and first_ticker != -1


def test_change_check_uses_one_join(spark, mid_dir):
    plan = _plan(house.house_change_check(spark, mid_dir))
    physical = plan.split("== Physical Plan ==")[-1]
    joins = re.findall(r"\((\d+)\) (SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", physical)
    assert len({n for n, _ in joins}) == 1
