"""Queries without DuckDB SQL, checked against plain-Python computations."""

import json
import math
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import messages
from ridgeline.streaming import ticks as tick_streams


def _python_requests(xml_text):
    try:
        root = ET.fromstring(xml_text)
    except ET.ParseError:
        return []
    out = []
    for req in root.findall("sms_request"):
        def text(tag, parent=req):
            el = parent.find(tag)
            return el.text if el is not None and el.text not in (None, "") else None

        def ref(tag):
            t = text(tag)
            try:
                return int(t.strip()) if t is not None else None
            except ValueError:
                return None
        variables = req.find("sms_template_variables")
        out.append((text("sms_campaign_code"), text("target_mobile_no"), text("sms_template_code"),
                    ref("sms_request_external_ref"), ref("sms_request_external_txn_ref"),
                    None if variables is None else
                    (text("brand_code", variables), text("party_id", variables))))
    return out


def test_merged_topic_json_matches_python_parser(spark, mid_dir):
    out = messages.mixed_topic_json(spark, mid_dir)
    rows = out.collect()
    payloads = []
    for table in messages.TOPIC_TABLES:
        recs = messages.topics.distinct_records(messages.topics.read_records(spark, mid_dir, table))
        payloads += [r[0] for r in recs.select(F.col("value").cast("string")).collect()]
    assert len(rows) == len(payloads)
    parsed = []
    for p in payloads:
        try:
            obj = json.loads(p) if p is not None else None
            parsed.append(obj if isinstance(obj, dict) else None)
        except ValueError:
            parsed.append(None)
    assert sum(r["_corrupt_record"] is not None for r in rows) == sum(
        p is None and raw is not None for p, raw in zip(parsed, payloads))
    good = [p for p in parsed if p is not None]
    for field in ("rowkey", "ticker", "queue", "status", "uuid", "timeissued", "timestamp"):
        want = sorted(str(p[field]) for p in good if p.get(field) is not None)
        have = sorted(r[field] for r in rows if r[field] is not None)
        assert have == want, field
    want_t = sorted(float(p["temperature"]) for p in good if p.get("temperature") is not None)
    have_t = sorted(r["temperature"] for r in rows if r["temperature"] is not None)
    assert have_t == want_t


def test_row_sink_writes_every_decoded_tick(spark, small_dir):
    written = tick_streams.stream_row_sink(spark, small_dir)
    expected = tick_streams.topics.decoded_ticks(
        tick_streams.topics.distinct_records(tick_streams.topics.read_records(spark, small_dir,
                                                                            "tick_messages")),
        keep=("partition", "offset"))
    assert written.count() == expected.count()
    keys_w = {(r["partition"], r["offset"], r["rowkey"]) for r in written.collect()}
    keys_e = {(r["partition"], r["offset"], r["rowkey"]) for r in expected.collect()}
    assert keys_w == keys_e
