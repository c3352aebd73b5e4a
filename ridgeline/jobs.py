"""Command-line entry points for the production jobs.

    python -m ridgeline.jobs house-load    --source prices.csv --target /warehouse/house_prices
    python -m ridgeline.jobs yearly-publish --source /warehouse/house_prices_csv --target /warehouse/yearly
    python -m ridgeline.jobs append-generated --target /warehouse/generated --param rows=100 --param seed=7
    python -m ridgeline.jobs sms-stage     --source /landing/sms --target /warehouse/sms
    python -m ridgeline.jobs tick-archive  --source kafka:broker:9092 --target /warehouse/price_history
    python -m ridgeline.jobs tick-archive  --source /exports/topics --target /warehouse/price_history
    python -m ridgeline.jobs band-alerts   --source kafka:broker:9092 --target /warehouse/alerts \\
                                           --param history=/warehouse/price_history

``--source`` and ``--target`` name where a job reads and writes; every
``--param key=value`` is a job setting.  Each job logs its start and end
time and its row counts.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.relational import verify_written
from ridgeline.plans import generated, house, sms
from ridgeline.session import build_session, fresh_path, path_exists
from ridgeline.sources import files, topics, warehouse
from ridgeline.streaming import runner
from ridgeline.streaming import ticks as tick_streams

log = logging.getLogger("ridgeline.jobs")


def _params(pairs: list[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        key, _, value = p.partition("=")
        out[key.strip()] = value.strip()
    return out


def _read_source(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return files.read_csv_text(spark, source)
    return spark.read.format(fmt).load(source)


def _topic(spark: SparkSession, source: str, topic: str, table: str) -> DataFrame:
    """``kafka:servers`` subscribes to ``topic``; a folder streams the exported ``table``."""
    if source.startswith("kafka:"):
        return topics.kafka_stream(spark, source[len("kafka:"):], topic)
    return topics.stream_records(spark, source, table)


def house_load(spark: SparkSession, source: str, target: str, p: dict[str, str]) -> int:
    raw = _read_source(spark, source, p.get("format", "csv"))
    _, rows = house.load_typed_table(raw, target, errors_target=f"{target}_parse_errors")
    return rows


def yearly_publish(spark: SparkSession, source: str, target: str, p: dict[str, str]) -> int:
    raw = _read_source(spark, source, p.get("format", "csv"))
    computed = house.yearly_region_averages(house.typed_house_rows(raw))
    fmt = p.get("target_format", "parquet")
    warehouse.write(computed, target, mode="overwrite", fmt=fmt)
    stored = warehouse.read(spark, target, fmt=fmt)
    verify_written(computed, stored, overwrite=True)
    return stored.count()


def append_generated(spark: SparkSession, source: str | None, target: str, p: dict[str, str]) -> int:
    added = generated.append_run(spark, target, n=int(p.get("rows", "100")),
                                 seed=int(p.get("seed", "0")))
    return added.count()


def sms_stage(spark: SparkSession, source: str, target: str, p: dict[str, str]) -> int:
    received = spark.read.format(p.get("format", "parquet")).load(source)
    if "xml" not in received.columns:
        received = (spark.read.option("wholetext", "true").text(source)
                    .select(F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)", 1)
                            .alias("broadcast_id"), F.col("value").alias("xml")))
    staged = sms.stage(received, f"{target}/accepted", f"{target}/rejected",
                       fresh_path(spark, "sms_staging"))
    return staged.count()


def tick_archive(spark: SparkSession, source: str, target: str, p: dict[str, str]) -> int:
    checkpoint = p.get("checkpoint", f"{target}_checkpoint")
    live = source.startswith("kafka:")
    tick_streams.run_archive(
        _topic(spark, source, p.get("topic", "md"), p.get("table", "tick_messages")),
        _topic(spark, source, p.get("control_topic", "control"),
               p.get("control_table", "control_messages")),
        target, checkpoint, query_name=p.get("queue", "md"), live=live)
    return spark.read.parquet(target).count() if path_exists(spark, target) else 0


def band_alerts(spark: SparkSession, source: str, target: str, p: dict[str, str]) -> int:
    if "history" not in p:
        raise SystemExit("band-alerts needs --param history=<price history table>")
    checkpoint = p.get("checkpoint", f"{target}_checkpoint")
    recs = _topic(spark, source, p.get("topic", "md"), p.get("table", "tick_messages"))
    writer = (tick_streams.ticks_to_judge(recs).writeStream.outputMode("update")
              .foreachBatch(tick_streams.alert_batch_writer(p["history"], target)))
    if source.startswith("kafka:"):
        q = runner.start(writer, checkpoint, trigger={"processingTime": p.get("trigger", "2 seconds")})
        q.awaitTermination()
    else:
        runner.drain(writer, checkpoint)
    return tick_streams.current_alerts(spark, target).count()


JOBS = {"house-load": house_load, "yearly-publish": yearly_publish,
        "append-generated": append_generated, "sms-stage": sms_stage,
        "tick-archive": tick_archive, "band-alerts": band_alerts}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline.jobs")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source")
    parser.add_argument("--target", required=True)
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"ridgeline-{args.job}", master=args.master)
    started = time.strftime("%d/%m/%Y %H:%M:%S", time.gmtime())
    log.info("%s started at %s", args.job, started)
    rows = JOBS[args.job](spark, args.source, args.target, _params(args.param))
    log.info("%s ended at %s with %d rows in %s", args.job,
             time.strftime("%d/%m/%Y %H:%M:%S", time.gmtime()), rows, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
