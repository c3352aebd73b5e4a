"""Token files and packing: exact round trips."""

import os
from collections import defaultdict

import pyarrow as pa
import pytest

from ridgeline.llm import packing, tokenize, tokens
from ridgeline.session import fresh_path

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXTS = [None, "", " \n", "It's <|endoftext|> I'LL we've 12ab--''", "éÀ́ x y İstanbul ΑΣ 漢字", "The tree, the TREE." * 400, "a|b ½ — –! ß",
         "The tree, the TREE." * 400]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct(name, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_whole_text(name):
    _, ids, counts = next(tokens.encoded_slices(tokenize.read_tokenizer(path(name)), pa.array(TEXTS), 1))
    expected = [direct(name, t) for t in TEXTS]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_files_hold_all_ids_in_order(spark):
    rows = [(90 - i, t, "x") for i, t in enumerate(TEXTS)]
    target = fresh_path(spark, "ids")
    tokens.write_token_ids(spark.createDataFrame(rows, "doc_id long, text string, ids string"), target, path(FILES[0]))
    stored = tokens.read_token_ids(spark, target)
    found = tokens.with_starts(stored, stored).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows), strict=True):
        ids = direct(FILES[0], text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_packing_loses_nothing_and_keeps_the_mixture(spark):
    rows = [(i, f"word {i} " * (i % 50), f"s{i % 3}" if i % 7 else None) for i in range(400)] + [(400, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(docs, path(FILES[0]), window=256, least=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length, p.source))
    for doc_id, text, _ in rows:
        assert [i for _, ids in sorted(by_doc[doc_id]) for i in ids] == direct(FILES[0], text)
    tokens_of = defaultdict(int)
    for parts in by_sequence.values():
        length = 0
        for offset, n, source in sorted(parts):
            assert offset == length and n > 0
            length += n
            tokens_of[source] += n
        assert length & (length - 1) == 0 and length <= 256
    total = sum(tokens_of.values())
    full = [parts for parts in by_sequence.values() if sum(n for _, n, _ in parts) == 256]
    share = sum(n for parts in full[:len(full) // 2] for _, n, s in parts if s == "s1") / (256 * (len(full) // 2))
    assert abs(share - tokens_of["s1"] / total) < 0.1


def test_windows_mix_the_sources_of_a_table_stored_by_source(spark):
    rows = [(i, f"word {i} " * 20, f"s{i // 300}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(3, "source").sortWithinPartitions("source")
    windows = defaultdict(lambda: defaultdict(int))
    for p in packing.pack(docs, path(FILES[0]), window=1024, least=16).collect():
        windows[p.sequence_id][p.source] += p.length
    full = [w for w in windows.values() if sum(w.values()) == 1024]
    assert len(full) > 20
    assert sum(min(w[f"s{i}"] for i in range(3)) > 200 for w in full) > 0.8 * len(full)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(docs, path(FILES[0])).count() == 0
    target = fresh_path(spark, "ids")
    tokens.write_token_ids(docs, target, path(FILES[0]))
    assert tokens.read_token_ids(spark, target).count() == 0
