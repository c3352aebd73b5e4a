import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import udfs
from ridgeline.plans import messages
from ridgeline.sources import files, keyed
from ridgeline.streaming import runner
from ridgeline.streaming import ticks as tick_streams

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def _write_batches(spark, folder, topic, batches, first_offset=0):
    """One Parquet file per batch, oldest first, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    now = time.time() - 1000
    for i, payloads in enumerate(batches):
        rows = []
        for payload, broker in payloads:
            rows.append((None, payload.encode("utf-8"), topic, 0, offset, broker, 0))
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), os.path.join(folder, f"b{i:03d}.parquet"))
                os.utime(os.path.join(folder, f"b{i:03d}.parquet"), (now + i, now + i))


def _stream(spark, folder):
    return (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("pathGlobFilter", "*.parquet").parquet(folder))


def _reading(ts, temp):
    # Made-up sensor readings for the test.
    t = dt.datetime.fromisoformat(f"2024-04-01T{ts}")
    payload = json.dumps({"rowkey": f"r-{ts}", "timestamp": f"2024-04-01T{ts}", "temperature": temp})
    return payload, t + dt.timedelta(seconds=1)


LATE_CASE = [
    [_reading("10:00:00", 10), _reading("10:04:59", 20), _reading("10:05:00", 30)],
    [_reading("10:30:00", 40)],
    [_reading("10:31:00", 50)],
    [_reading("10:01:00", 60)],
]


def _by_start(rows):
    return {r["startOfWindow"].strftime("%H:%M"): r["AVGTemperature"] for r in rows}


def _tick(i, ticker="AAA", price=10.0):
    # Made-up ticks for the test.
    t = dt.datetime(2024, 4, 1, 9, 0, 0) + dt.timedelta(seconds=i)
    payload = json.dumps({"rowkey": f"k{i:04d}", "ticker": ticker,
                          "timeissued": t.strftime("%Y-%m-%dT%H:%M:%S"), "price": price})
    return payload, t + dt.timedelta(seconds=2)


def _control(status, queue="md", second=0):
    payload = json.dumps({"uuid": f"u-{status}-{second}", "timeissued": "2024-04-01T09:00:00",
                          "queue": queue, "status": status})
    return payload, dt.datetime(2024, 4, 1, 9, 0, second)


def test_archive_stops_on_control_and_resumes_without_loss(spark, tmp_path):
    data, ctrl = str(tmp_path / "data"), str(tmp_path / "ctrl")
    batches = [[_tick(i) for i in range(b * 10, b * 10 + 10)] for b in range(4)]
    batches[1].append(batches[1][0])           # a producer retry at a new offset
    _write_batches(spark, data, "md", batches)
    _write_batches(spark, ctrl, "control", [[_control("true"), _control("False", second=1),
                                             _control("false", "temperature", 2),
                                             _control("false", second=3)]])
    archive, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    stopped = tick_streams.run_archive(_stream(spark, data), _stream(spark, ctrl), archive, ck)
    assert stopped
    second = tick_streams.run_archive(_stream(spark, data), _stream(spark, ctrl), archive, ck)
    assert not second
    rows = spark.read.parquet(archive)
    assert rows.count() == 41
    assert rows.select("rowkey").distinct().count() == 40
    assert rows.where("op_type = '1' AND op_time IS NOT NULL").count() == 41


def test_replayed_batch_overwrites_its_partition(spark, tmp_path):
    target = str(tmp_path / "archive")
    write = runner.batch_partitioned_append(target, tick_streams.archive_batch)
    batch = spark.createDataFrame([("a", "T", None, 1.0)],
                                  "rowkey string, ticker string, timeissued timestamp, price float")
    write(batch, 7)
    write(batch, 7)
    write(batch.limit(0), 8)
    assert spark.read.parquet(target).count() == 1


def test_file_ingest_runs_are_idempotent(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "f1.json").write_text("\n".join(_tick(i)[0] for i in range(5)) + "\n")
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    assert tick_streams.ingest_json_lines(spark, str(src), target, ck).count() == 5
    assert tick_streams.ingest_json_lines(spark, str(src), target, ck).count() == 5
    # A made-up truncated record, as a broken producer would leave it.
    (src / "f2.json").write_text(_tick(9)[0] + "\n{\"rowkey\": \"broken\n")
    out = tick_streams.ingest_json_lines(spark, str(src), target, ck)
    assert out.count() == 7
    assert out.where("rowkey IS NULL AND ticker IS NULL").count() == 1


def test_keyed_store_later_write_wins(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([("a", "X", 1.0), ("b", "X", 2.0)], "k string, t string, v double")
    keyed.upsert(first, store, key="k", seq=1)
    keyed.upsert(spark.createDataFrame([("a", "Y", 3.0)], "k string, t string, v double"),
                 store, key="k", seq=2)
    got = {r["k"]: (r["t"], r["v"]) for r in keyed.read(spark, store, "k").collect()}
    assert got == {"a": ("Y", 3.0), "b": ("X", 2.0)}
    assert [r["k"] for r in keyed.read_where(spark, store, "k", "t", "X").collect()] == ["b"]


def test_text_lines_numbered_across_file_splits(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)] + ["", "\tlast"]
    (folder / "big.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "small.txt").write_text("one\ntwo\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = files.read_text_lines(spark, str(folder))
        assert got.rdd.getNumPartitions() > 5
        rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == len(lines) + 2
    assert all(rows[("big.txt", i + 1)] == line for i, line in enumerate(lines))
    assert rows[("small.txt", 2)] == "two"


def test_merged_json_of_differing_shapes(spark):
    # Made-up payloads with no shared field.
    values = ['{"name": "a", "size": 1}', '{"flag": true, "code": {"hex": "#fff", "rgba": [1, 2, 3, 4]}}',
              '{"when": "2024-01-01T00:00:00", "n": 2.5, "m": 1, "p": "x", "q": null, "r": [1]}',
              '{"broken": ']
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    out = messages.merged_json(df, ("name", "size", "flag", "code", "when", "n", "m", "p", "q", "r"), numbers=("n",))
    assert out.count() == 4
    assert len(out.columns) == 11                       # 10 fields and the corrupt-record column
    assert out.where("_corrupt_record IS NOT NULL").count() == 1
    assert dict(out.dtypes)["when"] == "string"


def test_url_fetch_records_errors_per_row(spark, tmp_path):
    page = tmp_path / "p.html"
    page.write_text("<html>hi</html>", encoding="utf-8")
    big = tmp_path / "big.html"
    big.write_text("x" * 5000, encoding="utf-8")
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{tmp_path}/missing.html",),
                                  ("ftp://example.invalid/x",), (None,), (f"file://{big}",)], "url string")
    out = {r["url"]: r for r in udfs.fetch_urls(urls, max_bytes=1000).collect()}
    assert out[f"file://{page}"]["content"] == "<html>hi</html>"
    assert out[f"file://{page}"]["error"] is None
    assert out[f"file://{tmp_path}/missing.html"]["error"]
    assert "scheme" in out["ftp://example.invalid/x"]["error"]
    assert out[None]["error"] == "missing url"
    assert "larger" in out[f"file://{big}"]["error"]


def test_archived_topic_equals_decoded_records(spark, small_dir):
    from tests.oracle import assert_same_rows
    archived = tick_streams.archive_topic(spark, small_dir).drop("op_time")
    assert_same_rows(archived, tick_streams.TICK_ARCHIVE_SQL, small_dir)


def test_streamed_alerts_equal_batch_alerts(spark, mid_dir):
    from ridgeline.plans import ticks
    streamed = tick_streams.alert_stream(spark, mid_dir).drop("op_time")
    batch = ticks.price_band_alerts(spark, mid_dir).drop("op_time")
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_repeated_write_changes_nothing_in_the_keyed_store(spark, tmp_path):
    store = str(tmp_path / "store")
    schema = "k string, t string, v double"
    writes = [[("a", "X", 1.0), ("b", "X", 2.0)], [("a", "Y", 3.0)], [("b", "Y", 4.0), ("c", "X", 5.0)]]
    for seq in (0, 1, 1, 2, 1, 2):
        keyed.upsert(spark.createDataFrame(writes[seq], schema), store, "k", seq=seq)
    assert sorted(tuple(r) for r in keyed.read(spark, store, "k").collect()) == [("a", "Y", 3.0), ("b", "Y", 4.0), ("c", "X", 5.0)]
    assert sorted(r["k"] for r in keyed.read_where(spark, store, "k", "t", "Y").collect()) == ["a", "b"]
    assert spark.read.parquet(store).count() == 5


def test_watched_band_follows_replaced_prices_and_replays(spark, tmp_path):
    """After every batch, also one run again, the band equals the one over the whole store."""
    from ridgeline.operators import bands
    store, kept = str(tmp_path / "store"), str(tmp_path / "bands")
    schema = "rowkey string, ticker string, timeissued timestamp, price float, partition int, offset long"

    def batch(rows):
        return spark.createDataFrame([(k, t, dt.datetime(2024, 4, 1, 9, m), p, 0, i)
                                      for i, (k, t, m, p) in enumerate(rows)], schema)

    first = batch([(f"k{i}", "W", i, float(i)) for i in range(20)]).drop("partition", "offset")
    keyed.upsert(first, store, "rowkey", seq=0)
    tick_streams.keep_prices(bands.newest_prices(first), kept, -1)
    write = tick_streams.keyed_band_writer(store, "W", kept)
    batches = [batch([("k30", "W", 30, 7.0), ("other", "V", 31, 1.0)]),
               batch([("k19", "V", 19, 1.0), ("k18", "W", 18, None), ("k17", "W", 0, 3.0)]),
               batch([("k2", "W", 45, 9.0)]),
               batch([(f"k{i}", "V", i, 1.0) for i in range(31)])]
    for batch_id in (0, 1, 1, 2, 3):
        write(batches[batch_id], batch_id)
        want = bands.newest_prices(keyed.read_where(spark, store, "rowkey", "ticker", "W"))
        assert sorted(r.rowkey for r in tick_streams.watched_prices(spark, kept).collect()) == sorted(
            r.rowkey for r in want.collect())


def test_keyed_band_stream_equals_batch_upsert(spark, mid_dir):
    from ridgeline.operators import bands
    from ridgeline.plans import ticks
    streamed = tick_streams.keyed_band_stream(spark, mid_dir)
    hist = ticks.archive(spark, mid_dir)
    watched = ticks.hottest_ticker(hist)
    seed = keyed.latest_per_key(hist.select(*ticks.TICK_COLUMNS, "op_time"), "rowkey", "op_time")
    topic = ticks.topic_ticks(ticks.topics.read_records(spark, mid_dir, "tick_messages"))
    newest = keyed.latest_per_key(
        topic.where("rowkey IS NOT NULL").select(*ticks.TICK_COLUMNS,
                                                 F.struct("offset", "partition").alias("_p")),
        "rowkey", "_p")
    versions = (seed.drop("op_time").withColumn("_v", F.lit(0))
                .unionByName(newest.drop("_p").withColumn("_v", F.lit(1))))
    store = keyed.latest_per_key(versions, "rowkey", "_v").drop("_v")
    expected = bands.latest_band(store.where(F.col("ticker") == watched)).drop("newest_time")
    assert streamed.count() == 1
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def new_ticks(spark, folder):
    """A topic's ticks as the alert stream hands them out, in one batch."""
    from ridgeline.plans import ticks
    topic = ticks.topic_ticks(ticks.topics.read_records(spark, folder, "tick_messages"))
    return ticks.first_record_per_rowkey(topic).withColumn("again", F.lit(False))


def test_alert_batch_replay_writes_once(spark, small_dir, tmp_path):
    alerts = str(tmp_path / "alerts")
    write = tick_streams.alert_batch_writer(f"{small_dir}/price_history.parquet", alerts)
    batch = new_ticks(spark, small_dir)
    write(batch, 3)
    first = spark.read.parquet(alerts).count()
    write(batch, 3)
    assert first > 0 and spark.read.parquet(alerts).count() == first


def test_alert_batches_remove_their_intermediate_tables(spark, small_dir, tmp_path):
    from ridgeline.session import work_root
    root = work_root(spark).replace("file:", "")
    before = set(os.listdir(root))
    write = tick_streams.alert_batch_writer(f"{small_dir}/price_history.parquet",
                                            str(tmp_path / "alerts"))
    write(new_ticks(spark, small_dir), 5)
    left = [n for n in set(os.listdir(root)) - before
            if n.startswith("alert_batch_") or n.startswith("small_side")]
    assert left == []
    assert spark.read.parquet(str(tmp_path / "alerts")).count() > 0


def shuffled_topic(spark, folder, base, files=4):
    """The topic of ``folder`` in several files and another order."""
    records = spark.read.parquet(f"{folder}/tick_messages.parquet")
    records.orderBy(F.xxhash64("offset", "partition")).repartition(files, F.xxhash64("offset") % 97).write.parquet(f"{base}/tick_messages.parquet")
    for table in ("price_history", "tickers"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    return base


def expected_sessions(alerts, gap=900):
    """Sessions by a plain loop over the alerts in time order."""
    found = {}
    for a in sorted((a for a in alerts if a.timeissued), key=lambda a: a.timeissued):
        own = found.setdefault((a.ticker, a.signal), [])
        if not own or (a.timeissued - own[-1][-1].timeissued).total_seconds() >= gap:
            own.append([])
        own[-1].append(a)
    return sorted((ticker, signal, s[0].timeissued, s[-1].timeissued, len(s), (max if signal == "SELL" else min)(a.price for a in s))
                  for (ticker, signal), all_ in found.items() for s in all_)


def test_alert_sessions_equal_a_loop_in_any_order_of_arrival(spark, odd_dir, tmp_path):
    from ridgeline.plans import ticks
    want = expected_sessions(ticks.price_band_alerts(spark, odd_dir).collect())
    assert len(want) > 50
    for folder in (odd_dir, shuffled_topic(spark, odd_dir, str(tmp_path))):
        assert sorted(map(tuple, tick_streams.alert_sessions(spark, folder).collect())) == want


def test_sessions_end_after_exactly_the_gap(spark):
    # made-up alerts
    at = [dt.datetime(2024, 4, 1, 9, m) for m in (0, 15, 29, 44)]
    alerts = spark.createDataFrame([("A", "BUY", t, float(i)) for i, t in enumerate(at)], "ticker string, signal string, timeissued timestamp, price float")
    assert sorted(map(tuple, tick_streams.sessions(alerts).collect())) == [
        ("A", "BUY", at[0], at[0], 1, 0.0), ("A", "BUY", at[1], at[2], 2, 1.0), ("A", "BUY", at[3], at[3], 1, 3.0)]


def test_price_board_equals_sql_in_any_order_and_after_restarts(spark, odd_dir, tmp_path):
    from tests.oracle import assert_same_rows
    assert_same_rows(tick_streams.live_price_board(spark, odd_dir), tick_streams.LIVE_PRICE_BOARD_SQL, odd_dir)
    base, late = shuffled_topic(spark, odd_dir, str(tmp_path / "all")), tmp_path / "topic"
    names = sorted(n for n in os.listdir(f"{base}/tick_messages.parquet") if n.endswith(".parquet"))
    for n in names:
        os.makedirs(late / "tick_messages.parquet", exist_ok=True)
        os.link(f"{base}/tick_messages.parquet/{n}", late / "tick_messages.parquet" / n)
        for table in ("price_history", "tickers"):
            if not (late / f"{table}.parquet").exists():
                os.symlink(f"{base}/{table}.parquet", late / f"{table}.parquet")
        board = tick_streams.live_price_board(spark, str(late), str(tmp_path / "board"), str(tmp_path / "ck"))
    assert len(names) > 1
    assert_same_rows(board, tick_streams.LIVE_PRICE_BOARD_SQL, odd_dir)
