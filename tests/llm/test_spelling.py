"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from ridgeline.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        found = sorted((b for b in counts if near(word, b)), key=lambda b: (-counts[b], b))
        forms[word] = found[0] if found and counts[found[0]] >= 10 * n else None
        out[word] = [forms[word], None, n, len(found), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word][1] = root
    return {w: tuple(v) for w, v in out.items()}


@pytest.mark.parametrize(("letters", "shortest", "longest", "most"), [("abé", 1, 7, 50), ("ab", 3, 9, 10_000), ("abcdefgh", 7, 8, 20)])
def test_groups_equal_those_of_all_pairs(spark, letters, shortest, longest, most, monkeypatch):
    pick = random.Random(letters)
    counts = {"".join(pick.choices(letters, k=pick.randint(shortest, longest))): pick.choice((1, 2, 10, 20, 200, 3000)) for _ in range(400)}
    counts |= {"a" * 500: 1, "a" * 499 + "b": 40}
    found = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: found(words, most))
    words = spark.createDataFrame([*counts.items(), ("", 3), (None, 4)], "word string, n long")
    assert {r.word: tuple(r[1:]) for r in spelling.spelling_groups(words).collect()} == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger-ÉTÉLONG étélong x1abcdefgh2 abcdefgh"), (2, None), (3, ""), (4, "filler " * 50_000 + "ABCDEFGH")],
                                 "doc_id long, text string").selectExpr("*", "'x' as word", "1 as n")
    counts = {r.word: r.n for r in spelling.word_counts(docs, least_count=1).collect()}
    assert counts == {"ÉtÉlong": 1, "étélong": 1, "abcdefgh": 3}
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"abcdefgh"}


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    groups = spelling.spelling_groups(spelling.word_counts(docs))
    assert groups.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert groups.count() == 0
