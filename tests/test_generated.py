import pytest
from pyspark.sql import functions as F

from ridgeline.functions import udfs
from ridgeline.functions.generated import synthetic_rows
from ridgeline.operators.sequence import id_gaps_and_repeats
from ridgeline.operators.stats import collected_moments, column_deviations


def test_known_deviations(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 6)], "x double")
    row = column_deviations(df, ["x"]).first()
    assert row["stddev_samp"] == pytest.approx(1.5811388300841898, rel=1e-12)
    assert row["stddev_pop"] == pytest.approx(1.4142135623730951, rel=1e-12)
    one = column_deviations(spark.createDataFrame([(3.0,)], "x double"), ["x"]).first()
    assert one["stddev_samp"] is None and one["stddev_pop"] == 0.0


def test_collected_moments_match_builtin_over_many_partitions(spark):
    df = spark.range(1, 10_001).select(F.col("id").cast("double").alias("x"),
                                       (F.col("id") % 7).alias("g")).repartition(13)
    m = collected_moments(df, "x", "g").select("_g", F.sqrt(F.col("m2") / F.col("n")).alias("s"))
    ref = df.groupBy(F.col("g").alias("_g")).agg(F.stddev_pop("x").alias("r"))
    for r in m.join(ref, "_g").collect():
        assert r["s"] == pytest.approx(r["r"], rel=1e-9)
    whole = collected_moments(df, "x").first()
    assert (whole["m2"] / whole["n"]) ** 0.5 == pytest.approx(2886.751331514372, rel=1e-12)


def test_scalar_udf_two_plus_three(spark):
    df = spark.createDataFrame([(2, 3), (None, 1)], "a int, b int")
    out = df.select(udfs.add_ints("a", "b").alias("r")).collect()
    assert [r["r"] for r in out] == [5, None]


def test_synthetic_rows_shape_and_partitioning(spark):
    a = synthetic_rows(spark, 11, 40, seed=5)
    b = synthetic_rows(spark, 11, 40, seed=5).repartition(3)
    assert a.exceptAll(b).count() == 0
    rows = a.orderBy("ID").collect()
    assert rows[0]["ID"] == 11 and rows[-1]["ID"] == 50
    assert rows[0]["CLUSTERED"] == pytest.approx(10 / 40) and rows[0]["SCATTERED"] == 10.0
    assert all(0 <= r["RANDOMISED"] < 40 and r["RANDOMISED"] == int(r["RANDOMISED"]) for r in rows)
    assert all(len(r["RANDOM_STRING"]) == 50 and r["RANDOM_STRING"].isalpha() for r in rows)
    assert rows[0]["SMALL_VC"] == " " * 48 + "11" and len(rows[0]["PADDING"]) == 50


def test_gaps_and_repeats_across_range_boundaries(spark):
    ids = [1, 2, 3, 7, 8, 9, 9, 10, 10, 10, 11, 11, 30, 31, 31, 32, 32]
    df = spark.createDataFrame([(i,) for i in ids], "ID long")
    for width in (2, 4, 1 << 20):
        got = sorted(tuple(r) for r in id_gaps_and_repeats(df, "ID", width).collect())
        assert got == [("gap", 4, 6, 0), ("gap", 12, 29, 0),
                       ("repeat", 9, 11, 3), ("repeat", 31, 32, 2)]
