"""Importance resampling against a plain loop."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ridgeline.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, buckets, longest, least, percent):
    def count(texts):
        return Counter(crc32(r.encode()) % buckets for t in texts for r in runs(t, longest)[1])
    s, t = count(x for _, x in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        n_words, found = runs(text, longest)
        weight = sum(gain[crc32(r.encode()) % buckets] for r in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(found), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= least and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_loop(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "STEP_BYTES", 40)
    pick = random.Random(longest)
    vocabulary = ["Tree", "sea", "été", "x1", "Ünder", "42", "漢字", "and", "the"]
    docs = [(i, pick.choice([" ", "-", ", "]).join(pick.choices(vocabulary, k=pick.randint(0, 60)))) for i in range(500)]
    docs += [(600, None), (601, ""), (None, "the sea " * 30), (602, "tree " * 20_000), (7, docs[7][1])]
    target = ["the sea and the tree", None, "sea sea"]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank").repartition(5)
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 20, 50, longest)
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == expected(docs, target, 50, longest, 20, 20)


def test_ranks_are_exact_with_ties(spark):
    pick = random.Random(3)
    rows = [(pick.randint(-5, 5), i) for i in range(3000)]
    pick.shuffle(rows)
    ranked = importance.with_ranks(spark.createDataFrame(rows, "score long, doc_id long").repartition(7), stride=10).collect()
    assert [(r.score, r.doc_id) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    one = importance.resample(spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string"), none, percent=100).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in one] == [(1, 30, 1)]
