"""Reading the payloads of several topics as JSON of differing shapes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import parsing
from ridgeline.sources import topics

TOPIC_TABLES = ("tick_messages", "control_messages", "temperature_messages")
TEXT_FIELDS = ("rowkey", "ticker", "timeissued", "price", "uuid", "queue", "status", "timestamp")
MERGED_FIELDS = (*TEXT_FIELDS, "temperature", "venue")


def as_written(payload: Column, name: str, parsed: Column) -> Column:
    """Text of a field as the payload spells it.

    The JSON parser prints numbers anew (43.30 as 43.3) and quotes NaN and
    Infinity; a number is therefore taken from the payload itself.
    """
    number = F.regexp_extract(payload, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return (F.when(number.try_cast("double") == parsed.try_cast("double"), number)
            .otherwise(F.regexp_replace(parsed, '^"(NaN|-?Infinity)"$', "$1")))


def merged_json(payloads: DataFrame, fields: Sequence[str] = MERGED_FIELDS,
                numbers: Sequence[str] = ("temperature",)) -> DataFrame:
    """One row per payload (column ``value``) with the ``fields`` of all its shapes.

    A field that a payload lacks is NULL.  Fields are text as written, those in
    ``numbers`` double.  The columns do not depend on the data.  A payload that
    is not valid JSON keeps its text in ``_corrupt_record``.
    """
    text = F.col("value").cast("string")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    parsed = payloads.select(text.alias("_text"), parsing.decode_json(text, schema).alias("_m"))
    columns = [(F.col(f"_m.{name}").try_cast("double") if name in numbers
                else as_written(F.col("_text"), name, F.col(f"_m.{name}"))).alias(name) for name in fields]
    # The parser takes an empty text for a missing one.
    corrupt = F.when(F.trim("_text") == "", F.col("_text")).otherwise(F.col("_m.corrupt"))
    return parsed.select(*columns, corrupt.alias(parsing.CORRUPT))


def mixed_topic_json(spark: SparkSession, base: str) -> DataFrame:
    """All three topics' payloads, each record once, in one merged table."""
    records = [topics.distinct_records(topics.read_records(spark, base, table)).select("value") for table in TOPIC_TABLES]
    return merged_json(reduce(DataFrame.unionByName, records))
