"""Synthetic rows for load and append tests, computed from the row ID alone.

Every value is a native expression of the ID and a seed, so a generated
table is the same whatever its partitioning, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
STRING_LENGTH = 50
PAD_WIDTH = 50


def clustered(x: Column, n: int) -> Column:
    """(x - 1) / n: rows of one run cluster in [0, 1)."""
    return (x - 1).cast("double") / F.lit(float(n))


def scattered(x: Column) -> Column:
    """x - 1 as a double."""
    return (x - 1).cast("double")


def randomised(x: Column, n: int, seed: int) -> Column:
    """A whole number in [0, n), fixed by the seed and the ID."""
    return F.pmod(F.xxhash64(F.lit(seed), x), F.lit(n)).cast("double")


def random_string(x: Column, seed: int, length: int = STRING_LENGTH) -> Column:
    """``length`` ASCII letters, each picked by a hash of (seed, ID, position)."""
    picks = F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda i: F.substring(F.lit(ALPHABET),
                              (F.pmod(F.xxhash64(F.lit(seed), x, i), F.lit(len(ALPHABET))) + 1)
                              .cast("int"), 1))
    return F.array_join(picks, "")


def padded_id(x: Column, width: int = PAD_WIDTH) -> Column:
    """The ID left-padded with spaces to ``width``; never truncated."""
    text = x.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def synthetic_rows(spark: SparkSession, start: int, n: int, seed: int = 0,
                   padding: int = 50) -> DataFrame:
    """``n`` rows with IDs ``start .. start + n - 1`` and six derived columns."""
    ids = spark.range(start, start + n).select(F.col("id").alias("ID"))
    x = F.col("ID")
    return ids.select(
        x, clustered(x, n).alias("CLUSTERED"), scattered(x).alias("SCATTERED"),
        randomised(x, n, seed).alias("RANDOMISED"), random_string(x, seed).alias("RANDOM_STRING"),
        padded_id(x).alias("SMALL_VC"), F.lit("x" * padding).alias("PADDING"))


#: Invented values of SMS requests, none of them in use.  Of the numbers, seven are valid,
#: two start wrongly and one is too short.
REQUEST_VALUES = {
    "sms_campaign_code": [f"TEST-CAMPAIGN-{i}" for i in range(10)],
    "target_mobile_no": [f"770090000{i}" for i in range(7)] + ["1632960000", "1632960001", "77009000"],
    "sms_template_code": [f"TEST-TEMPLATE-{i}" for i in range(10)],
    "sms_request_external_ref": [990_000_000_000 + i for i in range(10)],
    "sms_request_external_txn_ref": [880_000_000_000 + i for i in range(10)],
    "brand_code": [f"TEST-{c}" for c in "ABCD"],
    "party_id": [f"TEST-PARTY-{i}" for i in range(10)],
}
#: Requests that one task numbers at a time.
REQUEST_BLOCK = 10_000


def synthetic_requests(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``requests`` invented SMS requests for each ``broadcast_id`` of ``sizes``.

    Each field is picked from its own pool by a hash of (seed, broadcast, request number,
    field), so the rows do not depend on partitioning.
    """
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("requests") - 1) / REQUEST_BLOCK)))
    blocks = sizes.where("requests > 0").withColumn("_block", block).repartition("broadcast_id", "_block")
    start = F.col("_block") * REQUEST_BLOCK
    rows = blocks.select("broadcast_id", F.explode(F.sequence(start, F.least(start + REQUEST_BLOCK, F.col("requests")) - 1)).alias("_n"))

    def pick(field: str) -> Column:
        values = REQUEST_VALUES[field]
        at = F.pmod(F.xxhash64(F.lit(seed), "broadcast_id", "_n", F.lit(field)), F.lit(len(values)))
        return F.element_at(F.array(*map(F.lit, values)), at.cast("int") + 1).alias(field)

    variables = ("brand_code", "party_id")
    return rows.select("broadcast_id", *[pick(f) for f in REQUEST_VALUES if f not in variables],
                       F.struct(*map(pick, variables)).alias("sms_template_variables"))
