import math

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.relational import join_small_side, salted_join


def test_ten_million_rows_on_one_key(spark):
    uniform = spark.range(0, 1000).select(F.col("id").alias("value"))
    skewed = spark.range(0, 10_000_000).select(
        F.when(F.col("id") == 1, 1).when(F.col("id") == 2, 2).otherwise(0).alias("value"),
        F.col("id").alias("row_id"))
    assert join_small_side(skewed, uniform, ["value"]).count() == 10_000_000
    salted = salted_join(skewed, uniform, ["value"], 16, salt_of=F.col("row_id"))
    assert salted.count() == 10_000_000
    assert uniform.alias("l").join(uniform.alias("r"), "value").count() == 1000
