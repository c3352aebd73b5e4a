"""Packing of documents into fixed windows of tokens that keep to a mixture of sources.

Texts are encoded once and stored as shards: a few MB of documents with their ids.
Documents come to the shards in the order of a hash, so that each shard holds all larger
sources even where the table is stored by source.
In a shard every source is a queue.  Deficit round-robin fills window after window:
each source earns credit in proportion to its target share, the source with the most
credit is served next, and what it is owed or owes is carried to the next window.  A
shard begins with the credit that all shards before it leave, which follows from
token counts alone, so that all shards can be packed side by side.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import row_slices
from ridgeline.llm.tokenize import read_tokenizer
from ridgeline.llm.tokens import encoded_slices
from ridgeline.session import materialize

#: Bytes of ids in a shard, about.
SHARD_BYTES = 4 << 20

ENCODED = "doc_id long, source string, count long, wide boolean, ids binary"
SHARDS = "shard long, doc_ids array<long>, sources array<string>, counts array<long>, wide boolean, ids binary"
PIECES = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def token_shards(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str,
                 source_col: str) -> DataFrame:
    """One row for each few MB of ids: documents, sources, token counts and all ids."""
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, counts in encoded_slices(definition.value, batch.column(1), end_id):
                wide = bool(ids.max(initial=0) >> 16)
                ids = ids.astype("<u4" if wide else "<u2")
                ends = np.concatenate(([0], np.cumsum(counts))) * ids.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], batch.column(2)[rows.start:rows.stop], pa.array(counts, pa.int64()),
                     pa.array(np.full(len(counts), wide)),
                     pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])],
                    names=["doc_id", "source", "count", "wide", "ids"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 16
        for batch in batches:
            for rows in row_slices(pc.binary_length(batch.column(4)).to_numpy(), SHARD_BYTES):
                doc_ids, sources, counts, wides, ids = (c[rows.start:rows.stop] for c in batch.columns)
                wide = pc.any(wides).as_py()
                if wide:
                    ids = [np.frombuffer(i.as_buffer(), "<u4" if w.as_py() else "<u2").astype("<u4") for i, w in zip(ids, wides, strict=True)]
                else:
                    ids = [i.as_buffer() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
                     pa.array([sources.to_pylist()], pa.list_(pa.string())), pa.array([counts.to_pylist()], pa.list_(pa.int64())),
                     pa.array([wide]), pa.array([b"".join(ids)], pa.binary())],
                    names=["shard", "doc_ids", "sources", "counts", "wide", "ids"])
                shard += 1

    encoded = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"),
                          F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")).mapInArrow(encode, ENCODED)
    # the ids count too, as many rows may lack a document id
    return (encoded.withColumn("place", F.xxhash64("doc_id", "ids")).repartition("place").sortWithinPartitions("place")
            .drop("place").mapInArrow(gather, SHARDS))


def opening_credit(shards: DataFrame, mixture: Mapping[str, float] | None) -> DataFrame:
    """For each shard: every source's target share, and the credit that earlier shards leave it.

    Credit is the target share of all tokens in earlier shards less the source's own.
    """
    spark = shards.sparkSession
    counted = (shards.select("shard", F.explode(F.arrays_zip("sources", "counts")).alias("d"))
               .groupBy("shard", F.col("d.sources").alias("source")).agg(F.sum("d.counts").alias("tokens")))
    if mixture is None:
        weights = counted.groupBy("source").agg(F.sum("tokens").cast("double").alias("weight"))
    else:
        weights = spark.createDataFrame([(k, float(v)) for k, v in mixture.items()], "source string, weight double")
    shares = weights.crossJoin(F.broadcast(weights.agg(F.sum("weight").alias("all")))).select(
        "source", (F.col("weight") / F.col("all")).alias("share"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("shard").agg(F.sum("tokens").alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    own = F.coalesce(F.sum("tokens").over(earlier.partitionBy("source")), F.lit(0))
    return (counted.withColumn("own", own).join(totals, "shard").join(shares, "source", "left")
            .groupBy("shard").agg(F.collect_list(F.struct(
                "source", F.coalesce("share", F.lit(0.0)).alias("share"),
                (F.coalesce("share", F.lit(0.0)) * F.col("before") - F.col("own")).alias("credit"))).alias("credit")))


def fill_windows(sources: list[str], counts: list[int], share: Mapping[str, float], credit: dict[str, float],
                 window: int, least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard.

    The source with the most credit gives its credit's worth of tokens, ``least`` at
    least, of one document.  When less than a window is left, it goes into sequences
    whose lengths are powers of two, so that none needs padding.
    """
    queues: dict[str, list[int]] = defaultdict(list)
    for i in range(len(sources) - 1, -1, -1):
        queues[sources[i]].append(i)
    left, done, sequence = sum(counts), [0] * len(counts), 0
    while left:
        size = room = window if left >= window else 1 << (left.bit_length() - 1)
        for s in queues:
            credit[s] += share[s] * size
        while room:
            s = max(queues, key=credit.__getitem__)
            i = queues[s][-1]
            take = min(room, counts[i] - done[i], max(least, int(credit[s])))
            yield i, done[i], take, sequence, size - room
            done[i] += take
            room -= take
            credit[s] -= take
            if done[i] == counts[i]:
                queues[s].pop()
                if not queues[s]:
                    del queues[s]
        left -= size
        sequence += 1


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
         mixture: Mapping[str, float] | None = None, least: int = 256, ids: bool = True,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``window`` tokens.

    ``mixture`` gives sources their target weights; by default a source's weight is
    its number of tokens.  Sources missing from it come last in each shard.  Every id
    lies in exactly one piece.  A null text is empty and still gives its ``end_id``;
    a null source is a source of its own; rows that repeat an id are packed
    separately.  With ``ids`` a piece also holds its token ids.
    """
    stored = materialize(token_shards(docs, tokenizer_path, end_id, id_col, text_col, source_col), "token_shards")
    credit = opening_credit(stored, mixture)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, doc_ids, sources, counts, wide, raw, opening = (c[row] for c in batch.columns)
                counts, sources = counts.values.to_pylist(), sources.values.to_pylist()
                all_ids = np.frombuffer(raw.as_buffer(), "<u4" if wide.as_py() else "<u2").astype("<u4")
                first = np.cumsum([0, *counts])
                opening = opening.as_py()
                doc, start, length, sequence, offset = np.array(list(fill_windows(
                    sources, counts, {x["source"]: x["share"] for x in opening},
                    {x["source"]: x["credit"] for x in opening}, window, least)), np.int64).T
                at = first[doc] + start
                columns = {
                    "doc_id": doc_ids.values.take(pa.array(doc)), "source": pa.array(sources).take(pa.array(doc)),
                    "start": start, "length": length,
                    "ids_crc32": np.array([zlib.crc32(all_ids[a:b]) for a, b in zip(at, at + length, strict=True)], np.int64),
                    "doc_tokens": np.array(counts)[doc], "sequence_id": (shard.as_py() << 24) + sequence, "offset": offset}
                if ids:
                    columns["ids"] = pa.array([all_ids[a:b].view("<i4") for a, b in zip(at, at + length, strict=True)],
                                              pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return stored.join(credit, "shard").select(*stored.columns, "credit").mapInArrow(
        pieces, PIECES + ", ids array<int>" * ids)
