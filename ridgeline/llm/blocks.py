"""Bring the rows of one key together in blocks of bounded size, however many rows the key has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a block (about so many).
MOST = 1 << 14


def meeting_blocks(rows: DataFrame, most: int = MOST) -> DataFrame:
    """Deal ``rows`` to ``block`` numbers such that each asking row meets each offered row of its ``key`` once.

    ``rows`` is a stored table with a numeric ``key`` and the flags ``asks`` and ``offered``.
    Small keys share blocks.  A key of more than ``most`` rows is cut into n parts; every
    part of its asking rows meets every part of its offered rows under a new key, so such
    rows are copied n times and no block outgrows a task.  A row can therefore arrive with
    one flag only, or twice with one flag each.  Rows of a block belong together only if
    their new ``key`` is the same.
    """
    # at most one row of 16 bytes for ``most`` rows of the table
    cut = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
           .select("key", F.ceil(F.col("n") / most).alias("parts")))
    blocks = max(1, -(-rows.count() // most))
    parts, own = F.col("parts"), F.pmod(F.xxhash64(*rows.columns), F.col("parts"))
    each = F.sequence(F.lit(0).cast("long"), parts - 1)

    def cell(number, asks, offered):
        return F.struct(number.alias("cell"), asks.alias("asks"), offered.alias("offered"))

    none = F.array().cast("array<struct<cell:bigint,asks:boolean,offered:boolean>>")
    asking = F.transform(each, lambda i: cell(own * parts + i, F.lit(True), F.lit(False)))
    offering = F.transform(each, lambda i: cell(i * parts + own, F.lit(False), F.lit(True)))
    cells = (F.when(parts.isNull(), F.array(cell(F.lit(0).cast("long"), F.col("asks"), F.col("offered"))))
             .otherwise(F.concat(F.when(F.col("asks"), asking).otherwise(none), F.when(F.col("offered"), offering).otherwise(none))))
    others = [c for c in rows.columns if c not in ("key", "asks", "offered")]
    return (rows.join(F.broadcast(cut), "key", "left").select("key", *others, F.explode(cells).alias("_c"))
            .select(*others, "_c.asks", "_c.offered", F.xxhash64("key", "_c.cell").alias("key"))
            .withColumn("block", F.pmod("key", F.lit(blocks))))
