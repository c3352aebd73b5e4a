"""Randomised checks of operators against plain-Python versions."""

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridgeline.operators import bands
from ridgeline.operators.relational import multiset_difference
from ridgeline.operators.sequence import id_gaps_and_repeats

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _gaps_and_repeats(ids):
    counts = {}
    for i in ids:
        counts[i] = counts.get(i, 0) + 1
    keys = sorted(counts)
    out = [("gap", a + 1, b - 1, 0) for a, b in zip(keys, keys[1:]) if b - a > 1]
    run = []
    for k in keys + [None]:
        if k is not None and counts[k] > 1 and (not run or run[-1] == k - 1):
            run.append(k)
            continue
        if run:
            out.append(("repeat", run[0], run[-1], max(counts[x] for x in run)))
        run = [k] if k is not None and counts[k] > 1 else []
    return sorted(out)


@SETTINGS
@given(ids=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=80),
       width=st.sampled_from([1, 2, 3, 7, 64]))
def test_gap_report_matches_brute_force(spark, ids, width):
    df = spark.createDataFrame([(i,) for i in ids], "ID long")
    got = sorted(tuple(r) for r in id_gaps_and_repeats(df, "ID", width).collect())
    assert got == _gaps_and_repeats(ids)


def _rolling(prices, n=14, k=1.645):
    out, valid = [], []
    for p in prices:
        lower = upper = signal = None
        if len(valid) >= n:
            window = valid[-n:]
            m, s = statistics.fmean(window), statistics.stdev(window)
            lower, upper = m - k * s, m + k * s
            if p is not None and not math.isnan(p):
                signal = "SELL" if p >= upper else "BUY" if p <= lower else "NONE"
        out.append((lower, upper, signal))
        if p is not None and not math.isnan(p):
            valid.append(p)
    return out


price = st.one_of(st.none(), st.just(float("nan")),
                  st.integers(min_value=90, max_value=110).map(float))


@SETTINGS
@given(prices=st.lists(price, min_size=1, max_size=60),
       gaps=st.lists(st.sampled_from([0, 1, 30, 600, 4000]), min_size=60, max_size=60),
       bucket=st.sampled_from([None, 60, 3600]))
def test_rolling_band_matches_brute_force(spark, prices, gaps, bucket):
    t = dt.datetime(2024, 3, 1)
    rows = []
    for i, p in enumerate(prices):
        t += dt.timedelta(seconds=gaps[i])
        rows.append((f"k{i:03d}", "T", t, p))
    df = spark.createDataFrame(rows, "rowkey string, ticker string, timeissued timestamp, price float")
    got = {r["rowkey"]: r for r in bands.rolling_band(df, bucket_seconds=bucket).collect()}
    want = _rolling([None if p is None else float(p) for p in prices])
    for i, (lower, upper, signal) in enumerate(want):
        r = got[f"k{i:03d}"]
        assert r["signal"] == signal
        if lower is None:
            assert r["lower"] is None
        else:
            assert math.isclose(r["lower"], lower, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["upper"], upper, rel_tol=1e-9, abs_tol=1e-9)


row = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.0, float("nan"), None]))


@SETTINGS
@given(left=st.lists(row, max_size=12), right=st.lists(row, max_size=12))
def test_multiset_difference_matches_counter(spark, left, right):
    def key(r):
        return (r[0], "nan" if r[1] is not None and math.isnan(r[1]) else r[1])

    schema = "s string, x double"
    diff = multiset_difference(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema))
    got = {key((r["s"], r["x"])): (r["expected"], r["stored"]) for r in diff.collect()}
    want = {}
    for rows, idx in ((left, 0), (right, 1)):
        for r in rows:
            c = want.setdefault(key(r), [0, 0])
            c[idx] += 1
    want = {k: tuple(v) for k, v in want.items() if v[0] != v[1]}
    assert got == want


@SETTINGS
@given(groups=st.dictionaries(
    st.sampled_from(["a", "b", "c", "d"]),
    st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5).map(float)),
             min_size=1, max_size=40),
    min_size=1, max_size=4))
def test_lower_median_matches_brute_force(spark, groups):
    from ridgeline.operators.stats import lower_median
    rows = [(k, v) for k, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["p50"] for r in lower_median(df, ["k"], "v").collect()}
    want = {}
    for k, vals in groups.items():
        present = sorted(v for v in vals if v is not None)
        if present:
            want[k] = present[math.ceil(len(present) / 2) - 1]
    assert got == want


line_text = st.text(alphabet=st.sampled_from(list("ab é\t\r'x") + ["“", "中"]), max_size=30)


@SETTINGS
@given(files=st.lists(st.lists(line_text, min_size=1, max_size=200), min_size=1, max_size=3),
       split=st.sampled_from([64, 256, 1 << 20]))
def test_text_lines_match_python_reading(spark, tmp_path_factory, files, split):
    from ridgeline.sources.files import read_text_lines
    folder = tmp_path_factory.mktemp("texts")
    for i, lines in enumerate(files):
        (folder / f"f{i}.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"]
               for r in read_text_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    want = {(f"f{i}.txt", n + 1): line for i, lines in enumerate(files)
            for n, line in enumerate(lines)}
    assert got == want
