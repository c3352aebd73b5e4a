"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every one of the 64 bits is given a nonzero vector of radius + 1 bits.  Each nonzero
mask vector then selects the bits whose vectors have an odd overlap with it.  For any
``radius`` differing bits some mask vector has an even overlap with all of them, so two
fingerprints within the radius agree on all bits of at least one mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.session import materialize

#: Fingerprints in a bucket that are compared directly; in larger buckets near ones are looked up.
SMALL = 64
#: Shingles whose bits are counted at once.
STEP = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(parts)) - 1
    starts, ends = starts[:len(parts) - last].tolist(), ends[last:].tolist()
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), STEP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i:i + STEP], ends[i:i + STEP], strict=True)], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(x.as_py(), words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(hashed, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits or fewer are all left out by at least one."""
    vectors = [1 + i % ((2 << radius) - 1) for i in range(64)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, 2 << radius)]


def _near(found: np.ndarray, free: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the sorted fingerprints that differ in up to ``radius`` of the ``free`` bits."""
    if len(found) <= SMALL:
        a, b = np.triu_indices(len(found), 1)
        close = np.bitwise_count(found[a] ^ found[b]) <= radius
        return a[close], b[close]
    pairs = []
    bits = [1 << i for i in range(64) if free >> i & 1]
    for n in range(1, radius + 1):
        for flipped in combinations(bits, n):
            other = found ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(found, other), len(found) - 1)
            a = np.flatnonzero((found[at] == other) & (found < other))
            pairs.append((a, at[a]))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of n members is joined with through the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_links(bits: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``radius`` of each other.

    Within a bucket of equal masked bits each fingerprint gets one link, to the smallest
    one that it is joined with there, so a large group makes no more links than members.
    """
    masks = covering_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(signed)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            columns = [np.zeros(0, np.int64)] * 3 if batch is None else [c.to_numpy().astype(np.int64) for c in batch.columns]
            mask, key, found = columns if rest is None else map(np.concatenate, zip(rest, columns, strict=True))
            first = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))[:len(mask)])
            ends = np.append(first[1:], len(mask))
            if batch is not None and len(first):  # the last bucket may go on
                rest = mask[first[-1]:], key[first[-1]:], found[first[-1]:]
                first, ends = first[:-1], ends[:-1]
            froms, tos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(ends - first > 1):
                group = np.sort(found[first[i]:ends[i]].view(np.uint64))
                root = _spanning(len(group), *_near(group, ~masks[mask[first[i]]], radius))
                linked = np.flatnonzero(root != np.arange(len(group)))
                froms.append(group[linked].view(np.int64))
                tos.append(group[root[linked]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(froms)), pa.array(np.concatenate(tos))], names=["a", "b"])

    return (bits.select("bits").distinct().select(F.explode(tables).alias("t"), "bits").select("t.mask", "t.key", "bits")
            .repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(link, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``: the smallest id of all documents reachable through near fingerprints.

    Texts without words share the fingerprint 0 and are one group.  A document without
    an id takes part like others; a group that has no id at all has a null component.
    Rows that repeat an id are kept.
    """
    marked = materialize(fingerprints(docs, words, id_col, text_col), "fingerprints")
    least = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(marked, radius)).toDF("bits", "root")
    groups = materialize(least.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")), "groups")
    ids = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(groups.join(ids, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")
