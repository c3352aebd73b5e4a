"""Market-data topic streams: archiving, alerts, keyed store, windowed averages.

Each job reads topic records (Kafka layout) as a stream, so the same code
runs on a live Kafka subscription or on exported topic files.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parsing import utc_day
from ridgeline.operators import bands as band_ops
from ridgeline.plans import ticks as tick_plans
from ridgeline.session import fresh_path, materialize, path_exists, read_table, remove_made
from ridgeline.sources import keyed, topics
from ridgeline.sources.rows import CommittedRows, read_committed
from ridgeline.streaming import runner

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = ("rowkey", "ticker", "timeissued", "price", "op_type", "op_time")
ARCHIVE_SCHEMA = ("rowkey string, ticker string, timeissued timestamp, price float, "
                  "op_type string, op_time timestamp, batch_id long")
ALERT_SCHEMA = ("rowkey string, ticker string, timeissued timestamp, price float, signal string, "
                "currency string, op_type string, op_time timestamp, batch_id long")


def decoded_stream(records: DataFrame, exported: bool = True) -> DataFrame:
    """Distinct topic records decoded as ticks, keeping their position."""
    return topics.decoded_ticks(topics.unique_records(records, exported),
                                keep=("partition", "offset", "timestamp"))


# ---------------------------------------------------------------- archiving with a stop signal

def stop_requested(controls: DataFrame, query_name: str) -> DataFrame:
    """Control rows that stop ``query_name``: queue equal to it, status exactly 'false'."""
    return controls.where((F.col("queue") == F.lit(query_name)) & (F.col("status") == "false"))


def archive_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """A batch of decoded ticks stamped with audit columns for the archive."""
    return batch.select("rowkey", "ticker", "timeissued", "price", F.lit("1").alias("op_type"),
                        F.current_timestamp().alias("op_time"))


def run_archive(data_records: DataFrame, control_records: DataFrame, archive: str,
                checkpoint: str, query_name: str = "md", stop_wait_seconds: float = 60.0,
                live: bool = False) -> bool:
    """One run of the archiver: returns True when a control message stopped it.

    The data query appends each non-empty batch to the archive under its
    batch ID (a replayed batch overwrites its own partition).  A second
    query watches the control topic; any row naming this query with status
    'false' makes the driver stop the data query once its running batch
    finishes (waiting at most ``stop_wait_seconds``).  A later run resumes
    from the checkpoints.  With ``live`` both queries run side by side until a
    message stops them; otherwise the control topic is read to its end first.
    """
    stop = threading.Event()

    def watch(batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decoded_controls(batch)
        if not stop_requested(decoded, query_name).isEmpty():
            log.info("control batch %d asks %s to stop", batch_id, query_name)
            stop.set()

    trigger = {"processingTime": "30 seconds"} if live else {"availableNow": True}
    control_q = runner.start(control_records.writeStream.foreachBatch(watch),
                             f"{checkpoint}/control", name=None, trigger=trigger)
    if not live:
        control_q.awaitTermination()
    data = decoded_stream(data_records, exported=not live).select("rowkey", "ticker", "timeissued", "price")
    writer = data.writeStream.foreachBatch(
        runner.batch_partitioned_append(archive, archive_batch, label=f"{query_name} batch"))
    data_q = runner.start(writer, f"{checkpoint}/data", name=None, trigger=trigger)
    stopped = False
    while data_q.isActive:
        if stop.is_set():
            runner.stop_gracefully(data_q, stop_wait_seconds)
            last = data_q.lastProgress
            log.info("%s stopped by a control message after batch %s", query_name,
                     last.get("batchId") if last else "none")
            stopped = True
            break
        data_q.awaitTermination(0.5)
    if data_q.exception() is not None:
        raise data_q.exception()
    if control_q.isActive:
        control_q.stop()
    return stopped


def archive_topic(spark: SparkSession, base: str, archive: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Archive the whole tick topic, restarting after each control stop.

    A control message stops one run only, so the restarts come to an end.
    """
    archive = archive or fresh_path(spark, "tick_archive")
    checkpoint = checkpoint or fresh_path(spark, "ckpt-archive")
    while run_archive(topics.stream_records(spark, base, "tick_messages"),
                      topics.stream_records(spark, base, "control_messages"), archive, checkpoint):
        log.info("archive run stopped by a control message; going on from its checkpoint")
    return runner.read_output(spark, archive, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


# ---------------------------------------------------------------- alerts per batch

def newest_price_reader(history_path: str, overlap: dt.timedelta = dt.timedelta(hours=1)) -> Callable[[SparkSession], DataFrame]:
    """Function that returns each ticker's newest 14 valid prices as the archive grows.

    Its first call reads the whole archive and writes those few rows to a table
    of its own.  Each later call reads only archive files that appeared since
    and brings the table up to date.  ``overlap`` must exceed the time that a
    write to the archive takes, since a file is dated before it becomes visible;
    rows read twice count once.
    """
    made: list[str] = []
    since: dt.datetime | None = None

    def read(spark: SparkSession) -> DataFrame:
        nonlocal since
        started = dt.datetime.now(dt.timezone.utc)
        archive = spark.read.parquet(history_path).select(*tick_plans.TICK_COLUMNS, "op_time")
        old = list(made)
        if since is not None:
            recent = (spark.read.schema(archive.schema).option("timeZone", "UTC")
                      .option("modifiedAfter", (since - overlap).strftime("%Y-%m-%dT%H:%M:%S")).parquet(history_path))
            archive = recent.unionByName(spark.read.parquet(made[-1]))
        newest = materialize(band_ops.newest_prices(tick_plans.valid_ticks_once(archive)), "newest_prices", made)
        since = started
        del made[:len(old)]
        remove_made(spark, old)
        return newest
    return read


def ticks_to_judge(records: DataFrame) -> DataFrame:
    """Update-mode stream of new ticks: each rowkey when its lowest (partition, offset) record arrives.

    Spark's keyed state holds one entry per rowkey, so copies and retries are not judged
    again, and a batch costs the same however long the stream has run.  ``again`` marks a
    rowkey of which a higher record was judged in an earlier batch.
    """
    now = F.current_timestamp()  # the same throughout a batch, also when it is run again
    arrived = topics.decoded_ticks(records, keep=("partition", "offset")).where("rowkey IS NOT NULL").withColumn("_now", now)
    lowest = F.min(F.struct("partition", "offset", "_now", "ticker", "timeissued", "price"))
    return (arrived.groupBy("rowkey").agg(lowest.alias("_m"), F.min("_now").alias("_seen")).where(F.col("_m._now") == now)
            .select("rowkey", "_m.ticker", "_m.timeissued", "_m.price", (F.col("_seen") < now).alias("again")))


def alert_batch_writer(history_path: str, alerts: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: judge a batch of ``ticks_to_judge`` against the archive.

    The bands are computed once per batch, from the newest prices of each
    ticker in the archive as it stands when the batch runs.

    A rowkey judged again gets a new row even if it is no alert any more; its
    signal is then NULL.  ``current_alerts`` reads what holds.
    """
    newest_prices = newest_price_reader(history_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        made: list[str] = []
        try:
            new = materialize(batch, f"alert_batch_{batch_id}", made)
            if new.isEmpty():
                return
            found = materialize(tick_plans.alerts_for(new, newest_prices(batch.sparkSession), made), f"alert_batch_{batch_id}", made)
            withdrawn = new.where("again").drop("again").join(found, "rowkey", "left_anti")
            runner.write_batch_partition(found.unionByName(withdrawn, allowMissingColumns=True), alerts, batch_id)
        finally:
            # The batch's own intermediate tables are no longer read once its
            # alerts are written.
            remove_made(batch.sparkSession, made)
    return write


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that hold: of each rowkey the last judgement, if it gave a signal."""
    written = runner.read_output(spark, alerts, ALERT_SCHEMA)
    columns = [c for c in written.columns if c not in ("rowkey", "batch_id")]
    return (written.groupBy("rowkey").agg(F.max_by(F.struct(*columns), "batch_id").alias("_m"))
            .select("rowkey", "_m.*").where("signal IS NOT NULL"))


def alert_stream(spark: SparkSession, base: str, alerts: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the topic's ticks, appending alerts for prices outside their band."""
    alerts = alerts or fresh_path(spark, "price_alerts")
    new = ticks_to_judge(topics.stream_records(spark, base, "tick_messages"))
    writer = new.writeStream.outputMode("update").foreachBatch(alert_batch_writer(f"{base}/price_history.parquet", alerts))
    runner.drain(writer, checkpoint or fresh_path(spark, "ckpt-alerts"))
    return current_alerts(spark, alerts)


def sessions(alerts: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """Alerts of a ticker and signal that each come less than ``gap`` after the one before, as one session.

    Each task merges the sessions of its own rows before they are shuffled, so a ticker
    with most of the alerts sends few rows.
    """
    price = F.when(F.col("signal") == "SELL", F.max("price")).otherwise(F.min("price"))
    within = F.session_window("timeissued", f"{gap} -1 microsecond")  # which also joins rows exactly a gap apart
    return (alerts.where("timeissued IS NOT NULL").groupBy("ticker", "signal", within)
            .agg(F.min("timeissued").alias("started"), F.max("timeissued").alias("ended"), F.count(F.lit(1)).alias("alerts"), price.alias("peak_price"))
            .drop("session_window"))


# ---------------------------------------------------------------- keyed store with a band

BAND_COLUMNS = ("ticker", "n", "mean", "stddev", "lower", "upper")


def newest_after(newest: DataFrame, batch: DataFrame, stored: Callable[[], DataFrame], watched: str | None) -> DataFrame:
    """The watched ticker's newest prices once ``batch`` has replaced rows of the store.

    Rows that keep their key stay, rows of the batch join them.  Only when the
    batch took a price away from the newest ones (its key now has another
    ticker, time or no valid price) may an older stored price move up; then the
    ticker's rows are read from the store again.
    """
    kept = newest.join(batch.select("rowkey"), "rowkey", "left_anti")
    after = band_ops.newest_prices(kept.unionByName(
        batch.where(F.col("ticker") == F.lit(watched)).select(*newest.columns)))
    order = F.struct("timeissued", "rowkey")
    last = newest.agg(F.min(order)).scalar()
    complete = (newest.count() < band_ops.BAND_ROWS
                or after.where(order >= last).count() == band_ops.BAND_ROWS)
    return after if complete else band_ops.newest_prices(stored())


def keyed_band_writer(store: str, watched: str | None, bands: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: upsert the batch into the store, then recompute one band.

    ``bands`` holds, per batch, the prices that the watched ticker's band rests
    on.  A batch run again replaces its own rows in both tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("rowkey").isNotNull())
        made: list[str] = []
        try:
            latest = materialize(keyed.latest_per_key(
                rows.select("rowkey", "ticker", "timeissued", "price",
                            F.struct("offset", "partition").alias("_pos")), "rowkey", "_pos").drop("_pos"),
                f"keyed_batch_{batch_id}", made)
            if latest.isEmpty():
                return
            keyed.upsert(latest, store, key="rowkey", seq=batch_id + 1)
            newest = newest_after(
                watched_prices(spark, bands, batch_id), latest,
                lambda: keyed.read_where(spark, store, "rowkey", "ticker", watched), watched)
            keep_prices(materialize(newest, "watched_prices", made), bands, batch_id)
        finally:
            remove_made(spark, made)
    return write


def keep_prices(newest: DataFrame, bands: str, batch_id: int) -> None:
    """Store the prices a batch left, with one row without a key, so that a batch that left none shows too."""
    mark = newest.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in newest.schema])
    runner.write_batch_partition(newest.unionByName(mark), bands, batch_id)


def watched_prices(spark: SparkSession, bands: str, before: int | None = None) -> DataFrame:
    """The newest prices that the last batch left (with ``before``: the last one before that batch)."""
    kept = spark.read.schema("rowkey string, ticker string, timeissued timestamp, price float, batch_id long").parquet(bands)
    if before is not None:
        kept = kept.where(F.col("batch_id") < before)
    last = kept.agg(F.max("batch_id")).first()[0]
    return kept.where((F.col("batch_id") == F.lit(last)) & F.col("rowkey").isNotNull()).drop("batch_id")


def keyed_band_stream(spark: SparkSession, base: str, watched: str | None = None) -> DataFrame:
    """Seed the keyed store from the archive, stream the topic into it, band one ticker."""
    history = read_table(spark, base, "price_history")
    watched = watched if watched is not None else tick_plans.hottest_ticker(history)
    store = fresh_path(spark, "tick_store")
    seeded = keyed.latest_per_key(
        history.select("rowkey", "ticker", "timeissued", "price", "op_time"), "rowkey", "op_time")
    keyed.upsert(seeded.drop("op_time"), store, key="rowkey", seq=0)
    bands = fresh_path(spark, "watched_band")
    seed = band_ops.newest_prices(keyed.read_where(spark, store, "rowkey", "ticker", watched))
    keep_prices(seed, bands, -1)
    recs = topics.stream_records(spark, base, "tick_messages")
    runner.drain(decoded_stream(recs).writeStream.foreachBatch(keyed_band_writer(store, watched, bands)),
                 fresh_path(spark, "ckpt-keyed"))
    return band_ops.latest_band(watched_prices(spark, bands)).select(*BAND_COLUMNS)


# ---------------------------------------------------------------- price board

def last_of_days(ticks: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and ``last``: time, rowkey and price of each UTC day's newest finite price, batch or stream."""
    usable = F.col("ticker").isNotNull() & F.col("timeissued").isNotNull() & (F.abs("price") < float("inf"))
    return (ticks.where(usable).groupBy("ticker", utc_day("timeissued").alias("day"))
            .agg(F.max(F.struct("timeissued", "rowkey", "price")).alias("last")))


def price_board(instruments: DataFrame, days: DataFrame) -> DataFrame:
    """Every instrument with its latest price and the change on the close of the day before that had one.

    ``days`` as from ``last_of_days``, also several tables of them together.
    """
    closes = days.groupBy("ticker", "day").agg(F.max("last").alias("last"))
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("day"))
    latest = (closes.withColumn("prev_close", F.lead("last.price").over(newest_first)).withColumn("_r", F.row_number().over(newest_first))
              .where("_r = 1").select("ticker", F.col("last.price").alias("last_price"), F.col("last.timeissued").alias("last_time"), "prev_close"))
    price, before = F.col("last_price").cast("double"), F.col("prev_close").cast("double")
    return (instruments.select("ticker", "company_name", "currency").join(latest, "ticker", "left")
            .withColumn("change_pct", F.try_divide(100 * (price - before), before)))


def live_price_board(spark: SparkSession, base: str, board: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep a board of all instruments' latest prices, refreshed after every batch of the topic.

    The stream's state is one tick per ticker and day.  The newest one counts, so copies,
    late records and the order of arrival make no difference.
    """
    board = board or fresh_path(spark, "price_board")
    listed = tick_plans.instruments(spark, base)
    archived = materialize(last_of_days(tick_plans.archive(spark, base)), "last_prices")
    if not path_exists(spark, board):
        price_board(listed, archived).write.parquet(board)
    streamed = last_of_days(topics.decoded_ticks(topics.stream_records(spark, base, "tick_messages")))
    runner.drain(runner.complete_mode_table(streamed, board, lambda days: price_board(listed, archived.unionByName(days))),
                 checkpoint or fresh_path(spark, "ckpt-board"))
    return spark.read.parquet(board)


# ---------------------------------------------------------------- windowed averages

def tick_windows(ticks_stream: DataFrame, size: str = "5 minutes",
                 watermark: str = "5 minutes") -> DataFrame:
    """Ticks and mean valid price per (ticker, event-time window)."""
    t = (ticks_stream.where(F.col("ticker").isNotNull() & F.col("timeissued").isNotNull())
         .withWatermark("timeissued", watermark))
    p = F.when(band_ops.valid_price("price"), F.col("price").cast("double"))
    return (t.groupBy("ticker", F.window("timeissued", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg(p).alias("avg_price"))
            .select("ticker", F.col("w.start").alias("startOfWindow"),
                    F.col("w.end").alias("endOfWindow"), "ticks", "avg_price"))


def tick_window_avg(spark: SparkSession, base: str) -> DataFrame:
    """5-minute window averages per ticker, complete mode, late ticks included."""
    target = fresh_path(spark, "tick_windows")
    agg = tick_windows(decoded_stream(topics.stream_records(spark, base, "tick_messages")))
    runner.drain(runner.complete_mode_table(agg, target), fresh_path(spark, "ckpt-tick-windows"))
    return runner.read_output(spark, target, agg.schema)


# ---------------------------------------------------------------- file ingest

def ingest_json_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_trigger: int = 1000) -> DataFrame:
    """Append newly arrived JSON-lines tick files, oldest first, then stop.

    The file sink and checkpoint remember which files were taken, so a
    second run over the same folder adds nothing and a run after new files
    arrive adds exactly their lines.
    """
    lines = (spark.readStream.option("maxFilesPerTrigger", str(files_per_trigger))
             .option("latestFirst", "false").option("lineSep", "\n").text(source))
    ticks_stream = topics.decoded_ticks(lines.withColumnRenamed("value", "value"))
    out = ticks_stream.select("rowkey", "ticker", "timeissued", "price", F.lit("1").alias("op_type"),
                              F.current_timestamp().alias("op_time"))
    runner.drain(out.writeStream.format("parquet").option("path", target).outputMode("append"),
                 checkpoint)
    return runner.read_output(spark, target, out.schema)


def stream_row_sink(spark: SparkSession, base: str) -> DataFrame:
    """Hand each streamed tick to a per-row writer on the executors; read what it wrote."""
    folder = fresh_path(spark, "row_sink")
    recs = topics.stream_records(spark, base, "tick_messages")
    ticks_stream = topics.decoded_ticks(topics.unique_records(recs),
                                        keep=("partition", "offset"))
    spark.dataSource.register(CommittedRows)
    runner.drain(ticks_stream.writeStream.format("committed_rows").option("path", folder), fresh_path(spark, "ckpt-row-sink"))
    schema = "partition int, offset long, rowkey string, ticker string, timeissued string, price double, corrupt string"
    return read_committed(spark, folder, schema)


def stream_keyed_band(spark: SparkSession, base: str) -> DataFrame:
    return keyed_band_stream(spark, base)


def price_band_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alert_stream(spark, base)


def alert_sessions(spark: SparkSession, base: str, gap: str = "15 minutes", alerts: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """The topic's price alerts grouped into sessions.

    Sessions are worked out from the alert table that the stream keeps, so late alerts
    join them in whatever order they arrive.
    """
    return sessions(alert_stream(spark, base, alerts, checkpoint), gap)


def tick_archive(spark: SparkSession, base: str) -> DataFrame:
    return archive_topic(spark, base)


# ================================================================ expected results as DuckDB SQL

TICK_WINDOW_AVG_SQL = f"""
WITH t AS ({tick_plans._DECODE_TICK.replace('FROM tick_messages', '''FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM tick_messages)''')})
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, timeissued) AS startOfWindow,
       time_bucket(INTERVAL 5 MINUTE, timeissued) + INTERVAL 5 MINUTE AS endOfWindow,
       COUNT(*) AS ticks,
       AVG(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN CAST(price AS DOUBLE) END) AS avg_price
FROM t WHERE ticker IS NOT NULL AND timeissued IS NOT NULL GROUP BY 1, 2, 3
"""

TICK_ARCHIVE_SQL = f"""
WITH t AS ({tick_plans._DECODE_TICK.replace('FROM tick_messages', '''FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM tick_messages)''')})
SELECT rowkey, ticker, timeissued, price, '1' AS op_type FROM t
"""

LIVE_PRICE_BOARD_SQL = f"""
WITH t AS ({tick_plans._DECODE_TICK}),
v AS (SELECT *, CAST(timezone('UTC', timeissued) AS DATE) AS day
      FROM (SELECT rowkey, ticker, timeissued, price FROM price_history
            UNION ALL SELECT rowkey, ticker, timezone('UTC', timeissued), price FROM t)
      WHERE ticker IS NOT NULL AND timeissued IS NOT NULL AND isfinite(price)),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, day ORDER BY timeissued DESC, rowkey DESC NULLS LAST, price DESC) AS rn FROM v),
d AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY day DESC) AS r FROM o WHERE rn = 1)
SELECT i.ticker, i.company_name, i.currency, a.price AS last_price, a.timeissued AS last_time, b.price AS prev_close,
       CASE WHEN b.price <> 0 THEN 100 * (CAST(a.price AS DOUBLE) - CAST(b.price AS DOUBLE)) / CAST(b.price AS DOUBLE) END AS change_pct
FROM tickers i LEFT JOIN d a ON a.ticker = i.ticker AND a.r = 1 LEFT JOIN d b ON b.ticker = i.ticker AND b.r = 2
"""
