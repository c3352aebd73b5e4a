"""Exact top-k inner-product search that reads sorted lists and never a single vector first.

Every block of vectors keeps, for each component, its values in order.  A query reads
all lists from the end that suits the sign of its own component.  After each stretch a
vector's score is bounded: components read so far are known, and the others lie between
the list's worst value and the last one read.  Vectors whose upper bound is below the
k-th best lower bound are out.  Reading stops when few are left; their final scores are
then resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and queries in a block (about so many).
CANDIDATES, QUERIES = 8192, 4096
#: Queries bounded at once, and the parts of the lists after which bounds are compared.
AT_ONCE, DEPTHS = 256, (0.25, 0.5, 0.75, 0.9, 1.0)
#: Components beyond this size, and scores beyond a long, count as that.
LARGEST, LONG = 1 << 62, (1 << 63) - 1


def _padded(flat: np.ndarray, dims: int) -> np.ndarray:
    return np.pad(flat, ((0, 0), (0, dims - flat.shape[1])))


def best_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query number, and numbers and scores of the vectors that can be among its k best; integer input."""
    n, dims = vectors.shape
    bound = int(abs(queries).max(initial=0)) * int(abs(vectors).max(initial=0)) * max(dims, 1)
    kind = np.float32 if bound < 1 << 24 else np.float64
    # how far rounding may move the bounds of large vectors
    rounding = (abs(queries).sum(axis=1, dtype=float), abs(vectors).max(axis=1, initial=0) * dims * 2.0 ** -50) if bound >= 1 << 53 else None
    if bound >= 1 << 63:
        queries_exact, vectors_exact = queries.astype(object), vectors.astype(object)
    else:
        queries_exact, vectors_exact = queries, vectors
    lists, exact = np.sort(vectors, axis=0).astype(kind), vectors.astype(kind)
    plus, minus = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        read = max(1, int(n * depth))
        high, low = lists[n - read], lists[read - 1]
        upper_of = np.maximum(exact, high).T, np.minimum(exact, low).T
        lower_of = np.where(exact >= high, exact, lists[0]).T, np.where(exact <= low, exact, lists[-1]).T
        later = []
        for i in range(0, len(waiting), AT_ONCE):
            part = waiting[i:i + AT_ONCE]
            own = query_ids[part, None] == ids
            lower = plus[part] @ lower_of[0] + minus[part] @ lower_of[1]
            upper = plus[part] @ upper_of[0] + minus[part] @ upper_of[1]
            if rounding:
                slack = np.outer(rounding[0][part], rounding[1])
                lower, upper = lower - slack, upper + slack
            lower[own] = upper[own] = -np.inf
            worst = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(part), -np.inf)
            able = (upper >= worst[:, None]) & ~own
            few = able.sum(axis=1) <= 8 * k
            for q in np.flatnonzero(few | (read == n)):
                left = np.flatnonzero(able[q])
                yield int(part[q]), left, np.clip(vectors_exact[left] @ queries_exact[part[q]], -LONG, LONG).astype(np.int64)
            later.append(part[~(few | (read == n))])
        waiting = np.concatenate(later) if later else waiting[:0]
        if not len(waiting):
            return


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows of about ``most`` vectors: ``ids``, ``dims``, and ``flat``, all components in a row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = table.column(1).combine_chunks()
            lengths = vectors.value_lengths().to_numpy()
            flat = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
            flat[np.arange(flat.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
            return pa.RecordBatch.from_arrays(
                [pa.array([table.column(0).to_numpy()], pa.list_(pa.int64())), pa.array([flat.shape[1]], pa.int32()),
                 pa.array([flat.tobytes()], pa.binary())], names=["ids", "dims", "flat"])

        for batch in batches:
            for i in range(0, batch.num_rows, most):
                held.append(batch[i:i + most])
                if sum(b.num_rows for b in held) >= most:
                    yield block()
                    held.clear()
        if held:
            yield block()

    return rows.mapInArrow(gather, "ids array<long>, dims int, flat binary")


def quantized(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if a component is null or not finite."""
    ints = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fits, ints.cast("array<long>"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each query its k vectors of highest integer inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query doesn't find itself; ties go to the smaller id.  Vectors that are null or
    hold a null or non-finite component, and rows without an id, take no part.  A shorter vector counts as if filled up with zeros.  Of rows that repeat an
    id the one with the smallest vector counts.

    Queries and candidates meet in blocks: each candidate block is sent once for every
    few thousand queries.  A block of queries is copied to its share of the tasks only.
    """
    rows = (vectors.withColumn("_query", is_query)
            .select(F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("vector"), "_query")
            .where("id is not null and vector is not null"))
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", "_query")).alias("r")).select("id", "r.vector", "r._query")
    queries = rows.where("_query").select("id", "vector")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, -(-vectors.where(is_query).count() // QUERIES))
    lanes = -(-parts // n_blocks)
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
             .groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    offered = (_blocks(rows.select("id", "vector"), CANDIDATES)
               .withColumn("lane", F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(lanes)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, width, flat, asking = (c[row] for c in batch.columns)
                ids = ids.values.to_numpy()
                asking = asking.values
                query_ids, wanted = asking.field("id").to_numpy(), asking.field("vector")
                lengths = wanted.value_lengths().to_numpy()
                dims = max(width.as_py(), int(lengths.max(initial=0)))
                queries = np.zeros((len(lengths), dims), np.int64)
                queries[np.arange(dims) < lengths[:, None]] = wanted.flatten().to_numpy()
                vectors = np.frombuffer(flat.as_buffer(), np.int64).reshape(len(ids), -1)
                out = [(np.full(min(k, len(left)), query_ids[q]), ids[left[best]], scores[best])
                       for q, left, scores in best_scores(queries, query_ids, _padded(vectors, dims), ids, k)
                       for best in [np.lexsort((ids[left], -scores))[:k]]]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                                     names=["query_id", "vec_id", "score"])

    # Spark would judge the queries by their size before they are copied, and broadcast all copies
    found = (offered.join(asked.hint("merge"), ["block", "lane"]).select("ids", "dims", "flat", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
