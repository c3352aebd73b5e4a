"""Secrets, languages and toxicity on held-out texts that the tests make up."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import language, secrets, toxicity

RNG = random.Random()
SYLLABLES = {"en": "the ing and er on th re".split(), "fr": "eau que les ai ou é tion".split(), "de": "sch ung der ei ü ch ge".split()}


@pytest.fixture(autouse=True)
def same_texts_in_any_order():
    RNG.seed(4)


def prose(lang, n=40):
    return " ".join("".join(RNG.choice(SYLLABLES[lang]) for _ in range(RNG.randrange(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    docs = spark.createDataFrame([(prose(lang), lang) for lang in SYLLABLES for _ in range(150)] + [(None, "en"), (prose("en"), None)],
                                 "text string, lang string")
    model = language.train(docs)
    for order in range(1, language.ORDER):  # after any context the probabilities add up to one
        known, logs = model.models[0].grams[order]
        context = known >> 16
        sums = {}
        for c, p in zip(context.tolist(), logs.tolist(), strict=True):
            sums[c] = sums.get(c, 0) + 2.718281828 ** p
        assert max(sums.values()) < 1.0001
    texts = [(lang, prose(lang)) for lang in SYLLABLES for _ in range(30)]
    odd = [("und", None), ("und", ""), ("und", "12 ?!")]
    rows = spark.createDataFrame(texts + odd, "truth string, text string")
    found = rows.select("truth", language.identify(rows.text, model, spark).alias("f")).select("truth", "f.*").collect()
    assert all(r.truth == r.lang and 0 <= r.score <= 1 for r in found)
    assert [r.rejected for r in found] == [False] * len(texts) + [True] * len(odd)
    strange = spark.createDataFrame([("зъщ жюф хцч " * 40,)], "text string")
    assert strange.select(language.identify(strange.text, model, spark)["rejected"]).first()[0]


def test_wrong_labels_leave_foreign_texts_rejected(spark):
    rows = [(prose(lang), lang) for lang in SYLLABLES for _ in range(400)] + [("зъщ жюф хцч " * 40 + str(i), "en") for i in range(10)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    foreign = spark.createDataFrame([("пфы эйя ьъю " * 40,)], "text string")
    assert foreign.select(language.identify(foreign.text, model, spark)["rejected"]).first()[0]


def test_rare_language_with_many_characters_is_not_rejected(spark):
    signs = [chr(0x4E00 + i) for i in range(1500)]
    text = lambda: "".join(RNG.choice(signs) for _ in range(300))
    many = spark.createDataFrame([(prose(lang), lang) for lang in SYLLABLES for _ in range(150)], "text string, lang string")
    rare = spark.createDataFrame([(text(), "zh") for _ in range(40)], "text string, lang string").where("pmod(xxhash64(text), 50) <> 0")
    single = spark.createDataFrame([("ωμέγα και άλφα " * 9, "el")], "text string, lang string")
    model = language.train(many.union(rare).union(single))
    found = spark.createDataFrame([(text(), "zh") for _ in range(20)], "text string, lang string").union(single)
    found = found.select("lang", language.identify(found.text, model, spark).alias("f")).select(F.col("lang").alias("truth"), "f.*").collect()
    assert all(r.truth == r.lang and not r.rejected for r in found)


def test_language_without_labels(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    found = docs.select(language.identify(docs.text, language.train(docs), spark).alias("f")).select("f.*").first()
    assert (found.lang, found.rejected) == ("und", False)


def test_secrets_by_pattern_and_by_model(spark):
    # made-up credentials
    hexes = ["".join(RNG.choice("0123456789abcdef") for _ in range(40)) for _ in range(200)]
    keys = ["AKIA" + "".join(RNG.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)) for _ in range(200)]
    mixed = ["".join(RNG.choice("ABCDEFGHKLMNPQRSTUVWXYZabcdefghikmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(200)]
    docs = [(f"{prose('en')} thereandingoner_onthering token={h} {k} secret: {m}", 0) for h, k, m in zip(hexes, keys, mixed, strict=True)]
    ratios = secrets.log_ratios(secrets.labelled_strings(spark.createDataFrame(docs, "text string, spans int")))
    key = "9fKq2ZxL7vTb4WnR8sJd1HgY6mPc3QaE"
    tests = [(f"é {key} ünd thereandingoner.andtheringer", 1), ("Password = 'abcdefghijkl' api_key:short", 1), (None, 1), ("", 1), ("x" * 5000, 1)]
    found = secrets.find_secrets(spark.createDataFrame(tests, "text string, spans int"), ratios).collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in found[:4]] == [[("random", 2, 34)], [("assign", 0, 24)], [], []]
    clean = secrets.redact(spark.createDataFrame(tests, "text string, n int"), ratios).collect()
    assert [r.text for r in clean[:4]] == ["é [SECRET] ünd thereandingoner.andtheringer", "[SECRET]' api_key:short", None, ""]


def test_long_text_with_many_hashes_takes_linear_time():
    text = " ".join(f"{RNG.getrandbits(160):040x} thereandingoneronthe" for _ in range(20_000))  # made up
    started = time.process_time()
    taken = secrets.pattern_spans(text)
    assert len(taken) == len(list(secrets.other_strings(text, taken))) == 20_000
    assert time.process_time() - started < 5
    assert [v for *_, v in secrets.pattern_spans("token=QWxhZGRpbjpvcGVu==")] == ["QWxhZGRpbjpvcGVu=="]


def test_toxicity_of_unseen_texts(spark):
    insults = ["scoundrel", "blockhead", "nincompoop"]
    def text(toxic):
        parts = prose(RNG.choice(["en", "fr"]), 120).split()
        for _ in range(3 * toxic):
            parts.insert(RNG.randrange(len(parts)), RNG.choice(insults))
        return " ".join(parts)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), spark.createDataFrame(
        [(i, t) for i, _, t in rows[:400]] + [(None, 1), (5000, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = docs.where("doc_id >= 400").select("toxic", toxicity.toxicity(docs.text, model, spark).alias("p")).collect()
    assert sum((r.p >= 0.3) == bool(r.toxic) for r in scored) >= 190
    odd = model.probability(model.worst(toxicity.words_of(pa.array(["", None, "?"]))))
    assert (odd < 0.3).all()
    assert toxicity.train(docs.limit(0), labels.limit(0)).probability(model.worst(toxicity.words_of(pa.array(["a"]))))[0] < 0.3


def test_toxicity_is_as_probable_as_among_all_labels(spark):
    # every toxic text and nine times as many clean ones hold the same word
    rows = [(i, prose("en", 12) + " scoundrel" * (i < 2000) + " " + prose("en", 12), int(i < 200)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), per_class=200)
    p = model.probability(model.worst(toxicity.words_of(pa.array([text for _, text, _ in rows[:2000]]))))
    assert 0.03 < p.mean() < 0.25 and (p < 0.3).mean() > 0.95
