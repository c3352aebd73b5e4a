import pytest
from pyspark.sql import functions as F

from ridgeline.plans import house
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (house.yearly_region_avg, house.YEARLY_REGION_AVG_SQL),
    (house.yearly_pct_change, house.YEARLY_PCT_CHANGE_SQL),
    (house.top_regions_per_year, house.TOP_REGIONS_PER_YEAR_SQL),
    (house.partition_avg, house.PARTITION_AVG_SQL),
    (house.house_csv_load, house.HOUSE_CSV_LOAD_SQL),
    (house.region_summary_table, house.REGION_SUMMARY_TABLE_SQL),
    (house.quota_sample, house.QUOTA_SAMPLE_SQL),
    (house.house_change_check, house.HOUSE_CHANGE_CHECK_SQL),
    (house.house_index_chain, house.HOUSE_INDEX_CHAIN_SQL),
    (house.house_price_trend_fit, house.HOUSE_PRICE_TREND_FIT_SQL),
    (house.house_parse_errors, house.HOUSE_PARSE_ERRORS_SQL),
    (house.yearly_region_avg_publish, house.YEARLY_REGION_AVG_SQL),
    (house.region_volume_trend, house.REGION_VOLUME_TREND_SQL),
    (house.region_group_volume_trend, house.REGION_GROUP_VOLUME_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_house_jobs_match_duckdb_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_house_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _raw_rows(spark, rows):
    cols = house.RAW_HOUSE_COLUMNS
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def test_two_regions_of_100_months_give_18_rows(spark):
    rows = []
    for region in ("North", "South"):
        for i in range(100):
            y, m = 2001 + i // 12, i % 12 + 1
            rows.append({"Date": f"01/{m:02d}/{y}", "RegionName": region, "AreaCode": "E1",
                         "AveragePrice": str(100 + i)})
    out = house.yearly_region_averages(house.typed_house_rows(_raw_rows(spark, rows)))
    assert out.count() == 18


def test_nulls_skipped_per_column_and_half_up_rounding(spark):
    # Made-up rows for the test, with deliberately unparsable prices.
    rows = [{"Date": "01/01/2020", "RegionName": "R", "AreaCode": "A", "AveragePrice": p,
             "FlatPrice": f}
            for p, f in (("2", None), ("3", "n/a"), (None, " - "))]
    out = house.yearly_region_averages(house.typed_house_rows(_raw_rows(spark, rows))).collect()
    assert len(out) == 1
    assert out[0]["AVGPricePerYear"] == 3.0          # mean 2.5 rounds half-up
    assert out[0]["AVGFlatPricePerYear"] is None     # no value: NULL, row kept


def test_lenient_parsing(spark):
    # Made-up rows for the test, with deliberately malformed numbers and dates.
    rows = [{"Date": " 01/02/2003 ", "RegionName": " Padded ", "AreaCode": "A",
             "AveragePrice": " 12.5 ", "Index": "1,5", "IndexSA": "n/a"},
            {"Date": "2003-02-01", "RegionName": None, "AreaCode": "B", "AveragePrice": ""}]
    typed = house.typed_house_rows(_raw_rows(spark, rows)).orderBy("AreaCode").collect()
    assert str(typed[0]["Datetaken"]) == "2003-02-01"
    assert typed[0]["RegionName"] == " Padded "
    assert typed[0]["AveragePrice"] == 12.5
    assert typed[0]["Index"] is None and typed[0]["IndexSA"] is None
    assert typed[1]["Datetaken"] is None and typed[1]["AveragePrice"] is None


def test_empty_input_is_refused(spark, tmp_path):
    empty = _raw_rows(spark, [])
    with pytest.raises(ValueError):
        house.load_typed_table(empty, str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_typed_table_keeps_comments(spark, small_dir):
    stored = house.house_csv_load(spark, small_dir)
    assert len(stored.columns) == 50
    assert stored.schema["FlatPrice"].metadata.get("comment")


def test_chain_restarts(spark):
    rows = [
        {"Date": "01/01/2020", "RegionName": "R", "AreaCode": "A", "Index": "100", "Change1m": "5"},
        {"Date": "01/02/2020", "RegionName": "R", "AreaCode": "A", "Index": "999", "Change1m": "10"},
        {"Date": "01/03/2020", "RegionName": "R", "AreaCode": "A", "Index": "50", "Change1m": None},
        {"Date": "01/05/2020", "RegionName": "R", "AreaCode": "A", "Index": None, "Change1m": "1"},
        {"Date": "01/06/2020", "RegionName": "R", "AreaCode": "A", "Index": "80", "Change1m": "1"},
        {"Date": "01/07/2020", "RegionName": "R", "AreaCode": "A", "Index": "1", "Change1m": "-50"},
    ]
    got = {str(r["Datetaken"]): r["chained"]
           for r in house.chained_index(_raw_rows(spark, rows)).collect()}
    assert got["2020-01-01"] == 100.0
    assert got["2020-02-01"] == pytest.approx(110.0)
    assert got["2020-03-01"] == 50.0            # missing change: restart at the index
    assert got["2020-05-01"] is None            # gap, and no index to restart from
    assert got["2020-06-01"] == 80.0            # previous chained value NULL: restart
    assert got["2020-07-01"] == pytest.approx(40.0)


def test_trend_fit_r2_null_for_flat_prices(spark):
    rows = [{"Date": f"01/{m:02d}/{2000 + y}", "RegionName": "Flatland", "AreaCode": "A",
             "AveragePrice": "100"} for y in range(2) for m in range(1, 13)]
    out = house.price_trend_fit(_raw_rows(spark, rows)).collect()
    assert out[0]["n"] == 24 and out[0]["r2"] is None
    assert out[0]["annual_growth"] == pytest.approx(0.0)


def test_region_clusters_cover_every_region(spark, mid_dir):
    clusters = house.region_price_clusters(spark, mid_dir)
    yearly = house.yearly_region_avg(spark, mid_dir)
    regions = yearly.where("regionname IS NOT NULL AND year IS NOT NULL AND AVGPricePerYear > 0")
    assert clusters.count() == regions.select("regionname").distinct().count()
    assert clusters.select(F.max("cluster")).first()[0] < 4


def test_region_clusters_are_repeatable(spark, mid_dir):
    a = house.region_price_clusters(spark, mid_dir).select("regionname", "cluster")
    b = house.region_price_clusters(spark, mid_dir).select("regionname", "cluster")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
