"""Repaired and invented broadcasts: written as XML files, read back whole."""

import collections

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import sms_files

# Made up for the test.
NUMBERS = {"07700 900001": "7700900001", "+44 7700 900001": "7700900001", "0044 0770 0900 001": "7700900001", "+447700900001\n": "7700900001",
           "7700900001": "7700900001", "00447700900001": "7700900001", "007700900001": None, "0770090000": None, "770090000x": None,
           "+44+447700900001": None, "77009000011": None, "٧700900001": None, "": None, None: None}


def test_evident_numbers_are_repaired(spark):
    rows = spark.createDataFrame([(n,) for n in NUMBERS], "phone string")
    assert {r.phone: r.fixed for r in rows.withColumn("fixed", sms_files.repaired_number(F.col("phone"))).collect()} == NUMBERS
