"""Allow and block lists of URLs behind a blocked Bloom filter.

A listed entry is a host and the beginning of a path; it holds for the host, its
subdomains and all longer paths.  A URL is looked up under every host suffix and path
beginning of a length that occurs in the list.  The filter throws out nearly all of
these keys where they are made; an exact join with the list removes the false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per listed entry, and the most blocks of 512 bits; the size bound of what is broadcast (64 MB).
BITS_PER_ENTRY, MOST_BLOCKS = 16, 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host with port, if any; empty for a null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for a null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _places(host: Column, path: Column, blocks: int) -> tuple[Column, Column]:
    """A key's block, and the number whose 6-bit digits are its bits in the block's 8 words."""
    return F.pmod(F.xxhash64(host, path), F.lit(blocks)), F.xxhash64(path, host, F.lit(1))


def blocked_filter(listed: DataFrame, entries: int) -> np.ndarray:
    """Blocked Bloom filter of the listed (``on_host``, ``on_path``): one row of eight 64-bit words per block."""
    blocks = min(MOST_BLOCKS, 1 + entries * BITS_PER_ENTRY // 512)
    block, digits = _places(F.col("on_host"), F.col("on_path"), blocks)
    words = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(digits, {6 * i}) & 63 as int))")) for i in range(8)]
    found = listed.select(block.alias("block"), digits.alias("digits")).groupBy("block").agg(*words).toPandas().to_numpy(np.int64)
    table = np.zeros((blocks, 8), np.int64)
    table[found[:, 0]] = found[:, 1:]
    return table.view(np.uint64)


def judge(pages: DataFrame, listed: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest listed entry that fits) and its ``verdict``.

    ``listed`` has ``on_host``, ``on_path`` and ``verdict``; entries without a host are
    ignored, a null path is an empty one, and of repeated entries ``block`` wins over
    ``allow``.  Pages that no entry fits have a null rule and the verdict ``otherwise``.
    Columns of ``pages`` with one of the four names are replaced.
    """
    listed = listed.select("on_host", F.coalesce("on_path", F.lit("")).alias("on_path"), "verdict").where("on_host is not null")
    size = listed.agg(F.count("*"), F.collect_set(F.struct(
        F.size(F.split("on_host", r"\.")).alias("labels"), F.length("on_path").alias("length")))).first()
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    if not size[0]:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    filter_ = pages.sparkSession.sparkContext.broadcast(blocked_filter(listed, size[0]))

    @F.pandas_udf("boolean")
    def may_be_listed(block: pd.Series, digits: pd.Series) -> pd.Series:
        words, digits = filter_.value[block], digits.to_numpy(np.int64)[:, None]
        bits = (digits >> np.arange(0, 48, 6) & 63).astype(np.uint64)
        return pd.Series((words >> bits & np.uint64(1)).all(axis=1))

    keys = F.array(*[F.struct(F.substring_index("host", ".", -labels).alias("on_host"),
                              F.substring("path", 1, length).alias("on_path"),
                              (F.length("path") >= length).alias("fits")) for labels, length in size[1]])
    possible = (pages.select("host", "path").distinct().select("host", "path", F.explode(F.array_distinct(keys)).alias("k"))
                .where("k.fits").select("host", "path", "k.on_host", "k.on_path"))
    possible = possible.where(may_be_listed(*_places(F.col("on_host"), F.col("on_path"), len(filter_.value))))
    longest = F.max(F.struct(F.length("on_host") + F.length("on_path"), F.length("on_host"), "verdict",
                             F.concat("on_host", "on_path").alias("rule"))).alias("best")
    verdicts = (possible.join(listed, ["on_host", "on_path"]).groupBy("host", "path").agg(longest)
                .select("host", "path", "best.rule", "best.verdict"))
    kept = [c for c in pages.columns if c not in ("rule", "verdict")]
    return pages.select(kept).join(verdicts, ["host", "path"], "left").select(
        *kept, "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
