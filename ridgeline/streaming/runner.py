"""Running Structured Streaming queries: drains, sinks and graceful stops."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridgeline.session import path_exists

log = logging.getLogger(__name__)


def start(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
          trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; by default it drains what is available."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def drain(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
          timeout: float | None = None) -> StreamingQuery:
    """Run a query until everything available has been processed, then return it."""
    q = start(writer, checkpoint, name)
    q.awaitTermination(timeout)
    if q.isActive:
        stop_gracefully(q, timeout or 60.0)
    if q.exception() is not None:
        raise q.exception()
    return q


def stop_gracefully(q: StreamingQuery, limit_seconds: float = 60.0) -> None:
    """Stop a query after its running batch finishes, waiting at most the limit."""
    deadline = time.monotonic() + limit_seconds
    while q.isActive and q.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(0.2)
    q.stop()


def complete_mode_table(agg: DataFrame, target: str,
                        transform: Callable[[DataFrame], DataFrame] | None = None) -> DataStreamWriter:
    """Writer keeping a complete-mode result in a Parquet table.

    Complete mode hands every batch the whole result, so each batch simply
    replaces the table's contents.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(target)

    return agg.writeStream.outputMode("complete").foreachBatch(write)


def read_output(spark, path: str, schema) -> DataFrame:
    """A query's output table, or an empty one of ``schema`` if no batch wrote it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch_partition(out: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing that partition only.

    A batch replayed after a failure therefore replaces its earlier copy.
    """
    (out.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(target))


def batch_partitioned_append(target: str, prepare: Callable[[DataFrame, int], DataFrame],
                             label: str = "batch") -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each non-empty batch under its batch ID.

    Each batch lands in its own ``batch_id=<n>`` partition written with
    dynamic overwrite, so a batch replayed after a failure replaces its
    earlier copy instead of duplicating it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            log.info("%s %d: empty, nothing written", label, batch_id)
            return
        out = prepare(batch, batch_id)
        write_batch_partition(out, target, batch_id)
        log.info("%s %d: wrote %d rows", label, batch_id,
                 out.sparkSession.read.parquet(f"{target}/batch_id={batch_id}").count())

    return write
