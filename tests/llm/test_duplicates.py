"""Near duplicates, components and repeated substrings against brute-force versions."""

import random
from itertools import combinations

import numpy as np

from ridgeline.llm import components, simhash, substrings
from ridgeline.llm.textbytes import window_hashes


def joined(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 299), (299, 300)]
    found = components.components(spark.createDataFrame(links, "x long, y long"))
    expected = joined({i for link in links for i in link}, links)
    assert {r.node: r.root for r in found.collect()} == {i: r for i, r in expected.items() if i != r}


def test_some_mask_leaves_out_any_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in combinations(range(64), 2))


def test_links_join_all_near_fingerprints_even_in_large_buckets(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    found = set(centres)
    for n in (3, 200):
        for _ in range(n):
            bits = centres[n % 7]
            for _ in range(rng.randrange(1, 5)):
                bits ^= 1 << rng.randrange(64)
            found.add(bits)
    found = sorted(found)
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    links = simhash.near_links(spark.createDataFrame([(signed(b),) for b in found], "bits long")).collect()
    expected = joined(found, [(a, b) for a, b in combinations(found, 2) if (a ^ b).bit_count() <= 2])
    got = joined(found, [(a % (1 << 64), b % (1 << 64)) for a, b in links])
    assert got == expected


def test_near_duplicates_of_odd_texts(spark):
    rows = [(5, None, 1), (3, "", 1), (9, " \n", 1), (7, "Same Text here", 1), (8, "same  text\there", 1), (20, "one", 1), (None, "one", 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits int"))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 20), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3), (20, 20)]
    assert simhash.near_duplicates(found.limit(0).withColumn("text", found.doc_id.cast("string"))).count() == 0


def without_repeats(docs, length):
    out = []
    for i, text in docs:
        data = (text or "").encode()
        earlier = {t[k:k + length] for j, u in docs if j is not None and (i is None or j < i)
                   for t in [(u or "").encode()] for k in range(len(t) - length + 1)}
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in earlier:
                gone[k:k + length] = True
        out.append((i, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


def test_repeats_go_from_later_documents(spark):
    rng = random.Random(2)
    text = lambda n, letters="abcdé \0": "".join(rng.choice(letters) for _ in range(n))
    passage, line = text(70), text(12, "ab") * 9
    docs = [(i, text(rng.randrange(90)) + rng.choice([passage, passage[10:], passage[:41], line, ""]) + text(rng.randrange(30))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, docs[3][1]), (62, docs[3][1]), (None, passage), (63, "z" * 500), (64, "z" * 49)]
    rng.shuffle(docs)
    for length in (12, 50):
        found = substrings.remove_repeats(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, kept int").repartition(3), length)
        assert sorted(((r.doc_id, bytes(r.kept)) for r in found.collect()), key=str) == without_repeats(docs, length)


def test_no_task_gets_all_pieces_of_a_frequent_key(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    letters = text(200_000)
    start = int(window_hashes(np.frombuffer(letters.encode(), np.uint8), substrings.SHORT)[:-100].argmin())
    passage = letters[start:start + 70]  # its beginning is the key of all strings that hold it
    docs = [(i, text(50), text(50)) for i in range(15_000)]
    sort = substrings._repeats_by_key

    def watched(text, begins, sizes, keys, length):
        assert np.bincount(np.unique(keys, return_inverse=True)[1], sizes).max(initial=0) <= 1 << 20
        return sort(text, begins, sizes, keys, length)

    monkeypatch.setattr(substrings, "_repeats_by_key", watched)
    rows = spark.createDataFrame([(i, a + passage + b) for i, a, b in docs], "doc_id long, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept).decode() for r in substrings.remove_repeats(rows).collect()}
    # a neighbouring letter may also agree with an earlier document's
    assert found.pop(0) == docs[0][1] + passage + docs[0][2]
    assert all(80 <= len(found[i]) <= 100 and found[i][:40] == a[:40] and found[i][-40:] == b[-40:] for i, a, b in docs[1:])


def test_maximal_repeats_have_all_occurrences():
    pieces = [b"xabcdefy", b"zabcdefw", b"qabcdq", b"none"]
    number, piece, start, length = substrings.repeats(pieces, 4)
    groups = {}
    for n, p, s, m in zip(number, piece, start, length, strict=True):
        groups.setdefault((int(n), pieces[p][s:s + m]), set()).add(int(p))
    assert sorted((text, owners) for (_, text), owners in groups.items()) == [(b"abcd", {0, 1, 2}), (b"abcdef", {0, 1})]


def test_no_documents(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
