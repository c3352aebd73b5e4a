import math
import random

from pyspark.sql import functions as F

from ridgeline.operators.stats import lower_median
from ridgeline.plans import house, ticks
from tests.test_house import _raw_rows


def test_lower_median_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [("one", 3.0), ("two", 2.0), ("two", 1.0), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0)]
    rows += [("big", float(rng.randint(0, 500))) for _ in range(20_000)]
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(9)
    got = {r["k"]: r["p50"] for r in lower_median(df, ["k"], "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    for k, vals in groups.items():
        vals.sort()
        assert got[k] == vals[math.ceil(len(vals) / 2) - 1], k


def _controls(spark, payloads):
    # Made-up control messages for the test.
    rows = [(None, p.encode(), "control", 0, i, f"2024-04-01 00:00:{i:02d}", 0)
            for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                        "offset long, ts string, timestampType int")
            .withColumn("timestamp", F.to_timestamp("ts")).drop("ts"))


def test_control_stop_rules(spark, tmp_path):
    msg = '{{"uuid":"{u}","timeissued":"2024-04-01T00:00:00","queue":"{q}","status":"{s}"}}'
    payloads = [msg.format(u="a", q="md", s="true"), msg.format(u="b", q="md", s="False"),
                msg.format(u="c", q="md ", s="false"), msg.format(u="d", q="other", s="false"),
                msg.format(u="e", q="md", s="false"), msg.format(u="f", q="md", s="false"),
                '{"uuid":"g","queue":"temperature"', msg.format(u="h", q="temperature", s=" false")]
    folder = tmp_path / "t"
    _controls(spark, payloads).write.parquet(str(folder / "control_messages.parquet"))
    got = {r["queue"]: r["uuid"] for r in ticks.control_stop(spark, str(folder)).collect()}
    assert got == {"md": "e"}


def test_stated_change_check_flags_only_real_mismatches(spark):
    base = {"RegionName": "R", "AreaCode": "A"}
    rows = [dict(base, Date="01/01/2020", AveragePrice="100"),
            dict(base, Date="01/02/2020", AveragePrice="110", Change1m="10"),
            dict(base, Date="01/03/2020", AveragePrice="121", Change1m="5"),
            dict(base, Date="01/05/2020", AveragePrice="130", Change1m="1"),
            dict(base, Date="01/01/2021", AveragePrice="150", Change12m="50.005"),
            dict(base, Date="01/02/2021", AveragePrice="160", Change12m="40")]
    out = sorted((str(r["Datetaken"]), r["which"], r["stated"], round(r["computed"], 6))
                 for r in house.stated_change_mismatches(_raw_rows(spark, rows)).collect())
    assert out == [("2020-03-01", "1m", 5.0, 10.0), ("2021-02-01", "12m", 40.0, 45.454545)]
