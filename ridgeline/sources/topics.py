"""Topic records in the Kafka source layout.

A topic record has ``key`` and ``value`` (binary), ``topic``, ``partition``,
``offset``, ``timestamp`` (broker time) and ``timestampType``.  The same
columns come from ``spark.readStream.format("kafka")`` and from a Parquet
export of a topic, so every job here takes either.  ``(topic, partition,
offset)`` names a record; a record delivered twice is dropped by that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import parsing
from ridgeline.session import is_folder, read_table, table_path

RECORD_ID = ("topic", "partition", "offset")


def read_records(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A topic export as a batch DataFrame."""
    return read_table(spark, base, table)


def stream_records(spark: SparkSession, base: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic export under ``base`` as a stream of records, oldest file first.

    The export is a folder of part files, as Spark writes it, or a single file;
    a glob filter then keeps the other tables of the folder ``base`` out.
    """
    path = table_path(base, table)
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Subscribe to a live topic; needs the Kafka connector on the class path."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "false")
              .option("includeHeaders", "true"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once: copies share (topic, partition, offset)."""
    return records.dropDuplicates(list(RECORD_ID))


def unique_records(records: DataFrame, exported: bool = True) -> DataFrame:
    """Drop copies of a record (same topic, partition, offset), batch or stream.

    Exports can hold a record twice, any distance apart, so a stream of one keeps
    an entry per record.  A live subscription (``exported=False``) hands out every
    offset once and needs no state.
    """
    return distinct_records(records) if exported else records


def decoded_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick payloads: rowkey, ticker, timeissued (UTC), price, corrupt."""
    return parsing.decode_records(records, parsing.TICK_SCHEMA, keep=keep)


def decoded_controls(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Control payloads: uuid, timeissued, queue, status, corrupt."""
    return parsing.decode_records(records, parsing.CONTROL_SCHEMA, keep=keep)


def decoded_temperatures(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Temperature payloads: rowkey, timestamp (event time), temperature, corrupt."""
    return parsing.decode_records(records, parsing.TEMPERATURE_SCHEMA, keep=keep)


def to_topic_messages(df: DataFrame, key_col: str) -> DataFrame:
    """Rows as (key, value) messages: the key as text, the row as JSON."""
    cols = [c for c in df.columns]
    return df.select(F.col(key_col).cast("string").alias("key"),
                     parsing.encode_json(*cols).alias("value"))
