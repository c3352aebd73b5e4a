"""Token ids of a corpus as ORC files, in document order, and their way back.

The documents are cut into ranges of ids, so each task encodes and writes one
stretch of the order.  ORC run-length codes the ids; its row indexes and Bloom
filters on the document id let a reader skip stripes, and every stripe can be read
by a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import row_slices, text_buffer
from ridgeline.llm.tokenize import encoder, read_tokenizer

#: Text that is encoded at once.
STEP_BYTES = 2 << 20

STORED = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"


def encoded_slices(definition: str, texts: pa.Array, end_id: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their ids with ``end_id`` after each text, and the ids' counts, a few MB of text at a time."""
    data, offsets = text_buffer(texts)
    for rows in row_slices(np.diff(offsets), STEP_BYTES):
        at = offsets[rows.start:rows.stop + 1]
        ids, counts = encoder(definition).encode(data[at[0]:at[-1]], at - at[0])
        yield rows, np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, ``end_id`` after each, to ORC files at ``path`` in ascending id order.

    A null text counts as empty.  Rows that repeat an id are all written, side by
    side; rows without an id come first.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, ids, counts in encoded_slices(definition.value, batch.column(1), end_id):
                n = len(counts)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part, np.int32)), batch.column(0)[rows.start:rows.stop],
                     pa.array(written + ends - counts), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)),
                                              pa.array(ids.view(np.int32)))],
                    names=["part", "doc_id", "part_start", "n_tokens", "ids"])
                written += int(ends[-1])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, STORED)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "zstd")
     .orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``part`` and ``part_start`` (place in the order), ``doc_id``, ``n_tokens``, ``ids``."""
    return spark.read.schema(STORED).orc(path)


def with_starts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` of ``stored`` with ``start``, the number of ids of all documents before, for ``part`` and ``part_start``.

    Where each part begins follows from the parts' totals, one row per written file.
    """
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "part").withColumn("start", F.col("base") + F.col("part_start")).drop("part", "part_start", "base")


def with_checksums(stored: DataFrame) -> DataFrame:
    """``stored`` with the CRC-32 of each row's ids, as little-endian 32-bit numbers, in place of the ids."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            flat = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"))
            ends = np.cumsum(ids.value_lengths().to_numpy())
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)] if len(ends) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())],
                                             names=["part", "doc_id", "part_start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(checksums, "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long")
