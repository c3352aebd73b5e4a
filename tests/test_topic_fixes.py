"""Topics in several files, late copies, repeated keys, and reruns into one table."""

import json
import os

from pyspark.sql import functions as F

from ridgeline.plans import messages
from ridgeline.session import fresh_path
from ridgeline.sources import files, topics
from ridgeline.streaming import runner, ticks

RECORD = "key string, value string, topic string, partition int, offset long, timestamp string, timestampType int"


def records(spark, rows, table="tick_messages"):
    """A made-up topic: (partition, offset, broker time, payload)."""
    base = fresh_path(spark, "topic")
    df = spark.createDataFrame([(None, json.dumps(v), "md", p, o, t, 0) for p, o, t, v in rows], RECORD)
    df = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", "partition", "offset",
                   F.to_timestamp("timestamp").alias("timestamp"), "timestampType")
    df.repartition(3, "partition").write.parquet(f"{base}/{table}.parquet")
    return base


def tick(key, price, ticker="AAA"):
    return {"rowkey": key, "ticker": ticker, "timeissued": "2024-04-02T10:00:00", "price": price}


def test_every_record_of_a_topic_in_many_files_is_archived_once(spark):
    rows = [(i % 3, i, f"2024-04-0{1 + i % 7} 0{i % 9}:00:00", tick(f"k{i}", i)) for i in range(60)]
    base = records(spark, rows + rows[:20])
    archive, checkpoint = fresh_path(spark, "archive"), fresh_path(spark, "ckpt")
    controls = records(spark, [(0, 0, "2024-04-01 00:00:00", {"queue": "other", "status": "false"})], "control_messages")
    stopped = ticks.run_archive(topics.stream_records(spark, base, "tick_messages", max_files_per_trigger=1),
                                topics.stream_records(spark, controls, "control_messages"), archive, checkpoint)
    assert not stopped
    assert sorted(r.rowkey for r in spark.read.parquet(archive).collect()) == sorted(f"k{i}" for i in range(60))


def test_live_archiver_runs_until_a_message_stops_it(spark):
    base = records(spark, [(0, i, "2024-04-01 00:00:00", tick(f"k{i}", i)) for i in range(5)])
    controls = records(spark, [(0, 0, "2024-04-01 00:00:00", {"queue": "md", "status": "false"})], "control_messages")
    archive = fresh_path(spark, "archive")
    assert ticks.run_archive(topics.stream_records(spark, base, "tick_messages"),
                             topics.stream_records(spark, controls, "control_messages"), archive, fresh_path(spark, "ckpt"), live=True)


def test_lowest_record_of_a_repeated_key_is_judged_in_any_order(spark):
    rows = [[(0, 5, "2024-04-02 10:00:01", tick("k", 500.0)), (0, 6, "2024-04-02 10:00:01", tick("m", 500.0))],
            [(0, 1, "2024-04-02 10:00:00", tick("k", None)), (0, 7, "2024-04-02 10:00:00", tick("m", None))]]
    history = spark.range(20).select(
        F.concat(F.lit("h"), "id").alias("rowkey"), F.lit("AAA").alias("ticker"),
        (F.to_timestamp(F.lit("2024-04-01")) + F.make_dt_interval(mins=F.col("id"))).alias("timeissued"),
        (F.lit(10.0) + F.col("id") % 3).cast("float").alias("price"), F.lit("1").alias("op_type"),
        F.to_timestamp(F.lit("2024-04-01")).alias("op_time"))
    path = fresh_path(spark, "history")
    history.write.parquet(path)
    topic, alerts, checkpoint = (fresh_path(spark, x) for x in ("topic", "alerts", "ckpt"))
    held = []
    for batch in rows:  # a batch with each restart
        topics.read_records(spark, records(spark, batch), "tick_messages").write.mode("append").parquet(f"{topic}/tick_messages.parquet")
        new = ticks.ticks_to_judge(topics.stream_records(spark, topic, "tick_messages"))
        runner.drain(new.writeStream.outputMode("update").foreachBatch(ticks.alert_batch_writer(path, alerts)), checkpoint)
        held.append(sorted(r.rowkey for r in ticks.current_alerts(spark, alerts).collect()))
    assert held == [["k", "m"], ["m"]]


def test_lines_keep_their_numbers_when_splits_change(spark):
    folder = fresh_path(spark, "text")
    path = folder.removeprefix("file:")
    os.makedirs(path)
    with open(f"{path}/a.txt", "w", encoding="utf-8") as file:
        file.writelines(f"line {i}\n" for i in range(1, 5001))
    lines = files.read_text_lines(spark, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in found) == list(range(1, 5001))
    assert all(r.line == f"line {r.line_no}" for r in found)


def test_payloads_with_line_breaks_and_clean_payloads_keep_their_columns(spark):
    df = spark.createDataFrame([('{"price": 43.30,\n "venue": "X"}',), ('{"price": "1.50"}',), ('{"price": NaN}',), ("",), (None,)], "value string")
    out = messages.merged_json(df)
    assert out.columns == [*messages.MERGED_FIELDS, "_corrupt_record"]
    assert [(r.price, r.venue, r._corrupt_record) for r in out.collect()] == [
        ("43.30", "X", None), ("1.50", None, None), ("NaN", None, None), (None, None, ""), (None, None, None)]
    clean = messages.merged_json(df.where("value LIKE '%1.50%'"))
    assert clean.schema == out.schema
