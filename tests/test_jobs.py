from ridgeline import jobs
from ridgeline.plans import house


def test_house_load_from_csv_with_header(spark, small_dir, tmp_path):
    csv = str(tmp_path / "csv")
    raw = house._raw(spark, small_dir)
    (raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(csv))
    target = str(tmp_path / "typed")
    assert jobs.main(["house-load", "--source", csv, "--target", target]) == 0
    stored = spark.read.parquet(target)
    assert stored.count() == raw.count() and len(stored.columns) == 50
    expected = house.typed_house_rows(raw)
    assert stored.exceptAll(expected).count() == 0
    errors = spark.read.parquet(f"{target}_parse_errors")
    assert errors.count() == house.parse_failures(raw).count()


def test_band_alerts_job_matches_the_batch_form(spark, small_dir, tmp_path):
    from ridgeline.plans import ticks
    target = str(tmp_path / "alerts")
    assert jobs.main(["band-alerts", "--source", small_dir, "--target", target,
                      "--param", f"history={small_dir}/price_history.parquet",
                      "--param", f"checkpoint={tmp_path}/ck"]) == 0
    got = spark.read.parquet(target).drop("batch_id", "op_time")
    want = ticks.price_band_alerts(spark, small_dir).drop("op_time")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_band_alerts_job_requires_history(tmp_path):
    import pytest
    with pytest.raises(SystemExit):
        jobs.main(["band-alerts", "--source", str(tmp_path), "--target", str(tmp_path / "a")])
