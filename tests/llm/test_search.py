"""Decontamination, top-k search and URL rules against brute-force versions."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm import decontamination, topk, urls

DOCS = "doc_id long, text string, hits int, items string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_a_scan_of_all_windows(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("a b c dé É9 x-y The".split()) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate((4, 9, 1, 6, 5))] + [(9, None), (10, "?!"), (None, "zebra crossing ahead")]
    docs = [(i, text(rng.randrange(60))) for i in range(40)] + [(40, None), (41, ""), (41, items[1][1]), (42, "Zebra, crossing ahead")]
    docs.append((43, " ".join([text(3000), items[1][1]])))
    docs = [(i, t, 1, "x") for i, t in docs]  # extra columns with clashing names
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS),
                                          spark.createDataFrame(items, "item_id long, text string"), words=5)
    got = sorted((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"]), r.contaminated) for r in found.collect())
    expected = []
    for i, t, *_ in docs:
        own, hits, names = words(t), set(), set()
        for item, passage in items:
            phrase = words(passage)
            n = min(5, len(phrase))
            for k in range(len(phrase) - n + 1) if n else ():
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == phrase[k:k + n]:
                        hits.update(range(p, p + n))
                        names |= {str(item)} if item is not None else set()
        expected.append((i, len(own), tuple(sorted(hits)), tuple(sorted(names)), bool(hits) and 20 * len(hits) >= len(own)))
    assert got == sorted(expected)


def test_proximity_and_blocks_of_queries(spark):
    docs = spark.createDataFrame([(1, "red one two green three blue"), (2, "red " + "x " * 30 + "green blue"), (3, "green blue")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue red green"), (2, "three blue"), (3, "red x")], "item_id long, text string")
    index = decontamination.build_index(docs)
    near = decontamination.search_index(index, items, words=3, within=6, block_chars=5)
    assert {r.doc_id: r["items"] for r in near.collect()} == {1: ["1", "2"], 2: ["3"], 3: []}
    exact = decontamination.search_index(index, items, words=3, block_chars=5)
    assert {r.doc_id: r["items"] for r in exact.collect()} == {1: ["2"], 2: ["3"], 3: []}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.contaminated for r in decontamination.contamination(one, items).collect()] == [False]
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge(pages, spark.createDataFrame([("a.b", "/", "block")], "on_host string, on_path string, verdict string")).count() == 0


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0, 0.3, (700, 6)), 1)
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    rows += [(700, None, 0), (701, [1.0, None], 0), (702, [float("nan")] * 6, 0), (703, [float("inf")], 0), (None, [1.0] * 6, 0),
             (704, [0.5, 0.5], 0), (100, vectors[100].tolist(), 1)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int"), F.col("vec_id") % 50 == 0)
    padded = np.vstack([vectors, [0.5, 0.5, 0, 0, 0, 0]])
    ids = np.array([*range(700), 704])
    ints = np.floor(padded * 256).astype(int)
    expected = []
    for q in range(0, 700, 50):
        scores = ints @ ints[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_k_keeps_large_components(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (v * 10.0 ** (i % 3 * (i % 7 == 0))).tolist()) for i, v in enumerate(rng.normal(0, 2000, (300, 5)))]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    ints = [[int(np.floor(x * 256)) for x in v] for _, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(ints[a], ints[b], strict=True))
    expected = [(q, k + 1, i, score(q, i)) for q in range(0, 300, 50)
                for k, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-score(q, i), i))[:5])]
    assert sorted(map(tuple, found.collect())) == expected


def test_top_k_does_not_broadcast_queries(spark):
    rows = spark.range(500).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = topk.top_k(rows, F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 50
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_longest_rule_decides(spark):
    listed = [("com", "/", "allow"), ("shop.com", "/a", "block"), ("net", "", "block"), ("net", None, "allow"), (None, "/", "block")]
    pages = [(1, "HTTP://Www.Shop.COM/abc?x#y"), (2, "http://shop.com/b"), (3, "http://myshop.com/abc"), (4, "//no.net"), (5, None),
             (6, "http://x.net"), (7, "http://com"), (8, "http://a.org/" + "p" * 5000), (1, "http://shop.com/b")]
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string"),
                       spark.createDataFrame(listed, "on_host string, on_path string, verdict string"))
    got = sorted((r.page_id, r.host, r.rule, r.verdict) for r in found.collect())
    assert got == sorted([(1, "www.shop.com", "shop.com/a", "block"), (2, "shop.com", "com/", "allow"), (3, "myshop.com", "com/", "allow"),
                          (4, "", None, "allow"), (5, "", None, "allow"), (6, "x.net", "net", "block"), (7, "com", None, "allow"),
                          (8, "a.org", None, "allow"), (1, "shop.com", "com/", "allow")], key=lambda r: (r[0], r[1], r[2] or ""))
