"""A table keyed by one column, where a later write of a key replaces it.

With a key-value connector on the class path (for example the Redis data
source, format ``org.apache.spark.sql.redis``) ``upsert`` and ``read`` pass
straight through to it, with the key column named in ``key.column``.

Without one the store is a Parquet table partitioned by write: every write adds
its rows under a sequence number, and a read keeps each key's row from the
highest one, in one grouped aggregate.  A write repeated under its number
replaces its own rows only.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQ = "_seq"


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Each key's row with the largest ``version`` (ties: any one of them)."""
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("_ver"), *others))
    return (df.groupBy(key).agg(best.alias("_m"))
            .select(key, *[F.col(f"_m.{c}").alias(c) for c in others],
                    F.col("_m._ver").alias(version))
            .select(*df.columns))


def upsert(df: DataFrame, path: str, key: str, version: str | None = None,
           seq: int | None = None, fmt: str = "parquet",
           options: dict[str, str] | None = None) -> None:
    """Store every row under its key; within this write the largest ``version`` wins."""
    rows = latest_per_key(df, key, version) if version else df.dropDuplicates([key])
    if fmt != "parquet":
        (rows.write.format(fmt).options(**(options or {}))
         .option("table", path).option("key.column", key).mode("append").save())
        return
    seq = seq if seq is not None else time.time_ns() // 1000
    # Written as a partition of its own, which an empty write has too.
    rows.write.mode("overwrite").parquet(f"{path}/{SEQ}={seq}")


def read(spark: SparkSession, path: str, key: str, fmt: str = "parquet",
         options: dict[str, str] | None = None) -> DataFrame:
    """The stored rows, one per key, with the key restored as a column."""
    if fmt != "parquet":
        return (spark.read.format(fmt).options(**(options or {}))
                .option("table", path).option("key.column", key).option("infer.schema", "true")
                .load())
    return latest_per_key(spark.read.parquet(path), key, SEQ).drop(SEQ)


def read_where(spark: SparkSession, path: str, key: str, column: str, value) -> DataFrame:
    """Stored rows whose current ``column`` equals ``value``.

    Only keys that ever held the value are resolved: a semi-join on the
    (pushed-down) filtered versions restricts the grouped read to them.
    """
    versions = spark.read.parquet(path)
    keys = versions.where(F.col(column) == F.lit(value)).select(key).distinct()
    current = latest_per_key(versions.join(keys, key, "left_semi"), key, SEQ).drop(SEQ)
    return current.where(F.col(column) == F.lit(value))
