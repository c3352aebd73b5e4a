"""Resampling of a corpus towards the distribution of target texts.

Word runs are hashed into buckets.  A bucket's gain is the logarithm of how much more
often its runs occur in the target than in the corpus, and a document weighs the sum of
its gains.  Adding Gumbel noise to the weights turns "the highest scores" into a draw
without replacement in proportion to the importance of each document.

The draw needs exact ranks over all documents.  They come from parallel sorting by
regular sampling: sorted runs give regular samples, these give evenly spaced splitters,
the stretches between splitters are exchanged and sorted, and the number of rows in
earlier stretches is added to each row's place in its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import materialize

#: Text that is cut into words at once, and words whose buckets a worker remembers.
STEP_BYTES, REMEMBERED = 1 << 20, 1 << 19
#: Of every sorted run the first row and then each so-many-th one is a sample.
STRIDE = 1024

#: Words are runs of ASCII letters and digits and of all other characters; A-Z count as a-z.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


class Buckets(dict):
    """Bucket of each word run; common ones are remembered."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, run: bytes) -> int:
        bucket = crc32(run) % self.size
        if len(run) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[run] = bucket
        return bucket


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """All words in order, in lists from about a MB of text each."""
    clean, at = (text or b"").translate(_PLAIN), 0
    while at < len(clean):
        end = clean.find(b" ", at + STEP_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def feature_buckets(text: bytes | None, longest: int, buckets: Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all runs of up to ``longest`` words that end in them, stretch by stretch."""
    before: list[bytes] = []
    for words in word_lists(text):
        runs = list(words)
        joined = before + words
        for n in range(2, longest + 1):
            first = max(len(before) - n + 1, 0)
            runs += [b" ".join(joined[i:i + n]) for i in range(first, len(joined) - n + 1)]
        yield len(words), np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))
        before = joined[1 - longest:] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), Buckets(buckets)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), longest, known):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = (texts.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log-ratio of smoothed shares in target and source, in thousandths, rounded down."""
    n, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(seed: int, doc_id: int) -> int:
    """Gumbel noise in thousandths, fixed by seed and document."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / (1 << 32))))


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1, seed: int = 2024, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (null without an id) of each document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(gain))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_words = n_features = weight = 0
                for n, found in feature_buckets(text.as_py(), longest, known):
                    n_words, n_features, weight = n_words + n, n_features + len(found), weight + int(gain[found].sum())
                rows.append((doc_id, n_words, n_features, weight, None if doc_id is None else weight + noise(seed, doc_id)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long"))


def _placed(scores: np.ndarray, ids: np.ndarray, splitters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many splitters come no later than each row, from high to low scores and, in ties, from small to large ids."""
    n = len(splitters[0])
    order = np.lexsort((np.arange(n + len(scores)) >= n, np.concatenate((splitters[1], ids)), -np.concatenate((splitters[0], scores))))
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(order < n)
    return out[n:]


def with_ranks(rows: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Add ``rank`` from 1 by descending ``score``, ties by ascending ``doc_id``; neither may be null.

    ``rows`` is read several times and should be a stored table.  N rows make about
    N / ``stride`` samples and the square root of that many stretches, so samples,
    splitters and stretches all stay small beside the table.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-seen % stride, batch.num_rows, stride)))
            seen += batch.num_rows

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = pa.Table.from_batches(batches, pa.schema([("score", pa.int64()), ("doc_id", pa.int64())]))
        every = max(1, math.isqrt(samples.num_rows))
        yield from samples.take(pa.array(np.arange(every, samples.num_rows, every))).to_batches()

    order = [F.desc("score"), F.asc("doc_id")]
    keys = "score long, doc_id long"
    splitters = (rows.select("score", "doc_id").sortWithinPartitions(*order).mapInArrow(sample, keys)
                 .coalesce(1).sortWithinPartitions(*order).mapInArrow(split, keys).toPandas())
    cuts = splitters["score"].to_numpy(np.int64), splitters["doc_id"].to_numpy(np.int64)

    @F.arrow_udf("long")
    def stretch(scores: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(_placed(scores.to_numpy(), ids.to_numpy(), cuts))

    placed = rows.withColumn("_stretch", stretch("score", "doc_id"))
    sizes = placed.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_stretch", (F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_stretch").orderBy(*order))
    # one row for each of the few stretches
    return (placed.withColumn("_own", own).join(F.broadcast(before), "_stretch")
            .withColumn("rank", F.col("_own") + F.col("_before")).drop("_stretch", "_own", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1,
             least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with enough words so that together they resemble ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row;
    documents that are not drawn have a null rank.  A null or empty text has no words and
    weighs 0.  A row without an id counts in the statistics and is never drawn: its score is
    null.  Rows that repeat an id have the same noise and are drawn separately.  An empty
    ``target`` gives weights as if every bucket were equally likely in it.
    """
    gain = gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_col, buckets, longest))
    rows = materialize(weighted(docs, gain, longest, seed, id_col, text_col), "importance")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = rows.where(able).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (with_ranks(rows.where(able)).withColumn("rank", rank)
            .unionByName(rows.where(~able).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
