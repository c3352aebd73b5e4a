"""New partitioned tables on a local disk hold what Spark's own writer would store."""

import os

import pytest
from pyspark.sql import functions as F
from ridgeline.sources import partitions

# Made up for the test: keys that name folders as they are, that need escaping, and none.
KEYS = ["A", "b-1", "Two  words", "a/b", "x=%41", " edge ", "..", "", None]


def by_spark(rows, folder):
    rows.write.mode("append").partitionBy("k", "l").parquet(folder)


def test_new_table_equals_sparks(spark, tmp_path):
    rows = (spark.range(3000).select("id", F.get(F.array(*map(F.lit, KEYS)), (F.col("id") % 9).cast("int")).alias("k"),
                                     F.when(F.col("id") % 2 == 0, "even").alias("l"), F.current_date().alias("day")).repartition(3))
    ours, theirs = str(tmp_path / "made" / "ours"), str(tmp_path / "theirs")
    assert partitions.write_new(rows, ours, ["k", "l"], by_spark) == 3000
    by_spark(rows, theirs)
    found, expected = (spark.read.schema("id long, day date, k string, l string").parquet(p) for p in (ours, theirs))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and found.count() == 3000
    assert {d for d, _, _ in os.walk(ours)} == {d.replace(theirs, ours) for d, _, _ in os.walk(theirs)}
    assert os.listdir(tmp_path / "made") == ["ours"]
    assert not partitions.write_new(rows, ours, ["k", "l"], by_spark) and found.count() == 3000


def test_new_table_without_rows(spark, tmp_path):
    assert partitions.write_new(spark.createDataFrame([], "k string, l string, n int"), str(tmp_path / "t"), ["k", "l"], by_spark) == 0


def test_failed_write_leaves_nothing(spark, tmp_path):
    def fail(rows, folder):
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        partitions.write_new(spark.createDataFrame([("A", "B", 1)], "k string, l string, n int"), str(tmp_path / "t"), ["k", "l"], fail)
    assert os.listdir(tmp_path) == []
