"""Repeated substrings of a corpus, found in distributed enhanced suffix arrays.

Text is kept in segments of a few MB.  Every string of the wanted length has a key: the
smallest hash of the short strings in it.  Equal strings have equal keys, and neighbours
mostly share theirs, so a text falls into short pieces with one key each.

1. Keys that occur in one document only are dropped, and with them nearly all unique text.
2. The other pieces go to the task of their key, each distinct one once per segment.
   There their suffixes are sorted.  A stack scan over the common prefixes of neighbours
   yields the tree of common-prefix intervals.  Intervals whose suffixes are preceded by
   different characters are maximal repeats, and all their suffixes are occurrences.
3. Every segment gets the repeats in its own pieces back, with the first document that
   holds each.

At the edge of a passage that many documents share, pieces have one key but also hold each
document's own text.  Pieces of such a frequent key are cut into their strings of the wanted
length, which are dealt out by their own hashes: equal strings still meet, and no task gets
all of the key.

Segments are stored in buckets, so the two joins that bring answers back move no text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import (distinct, mixed, ranges, row_slices, running_hash, span_hash, spans, text_buffer,
                                     window_hashes, word_hashes)
from ridgeline.session import fresh_path, materialize

SEGMENT_BYTES = 2 << 20
#: Text per group of keys; pieces that may repeat are a fraction of it.
GROUP_BYTES = 4 << 20
#: Bytes hashed at once, and bytes in the short strings that give a string its key.
STEP, SHORT = 1 << 18, 20
#: Bytes of pieces whose suffixes are sorted at once; a key that may have more is cut into strings.
SORT_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max

SEGMENTS = "segment long, doc_ids array<long>, sizes array<long>, text binary"


def _store(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """Write the segments bucketed by number; returns the table and its name in the session's catalog."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 24
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            sizes = np.diff(offsets)
            for rows in row_slices(sizes, SEGMENT_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), pa.array([batch.column(0)[rows].to_pylist()], pa.list_(pa.int64())),
                     pa.array([sizes[rows]], pa.list_(pa.int64())),
                     pa.array([data[offsets[rows.start]:offsets[rows.stop]].tobytes()], pa.binary())],
                    names=["segment", "doc_ids", "sizes", "text"])
                segment += 1

    spark = docs.sparkSession
    name = f"segments_{uuid.uuid4().hex[:12]}"
    (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(gather, SEGMENTS)
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "segment")
     .option("path", fresh_path(spark, "segments")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name), name


class Segment:
    """One stored segment and its pieces: key, start and end of each, and the document's number."""

    def __init__(self, row: dict, length: int):
        self.data = np.frombuffer(row["text"], np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum(np.array(row["sizes"], np.int64)))).astype(np.int64)
        self.ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        self.length = length
        self.keys, self.starts, self.ends = self._pieces(length)
        self.doc = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.whole = np.ones(len(self.keys), bool)

    def _pieces(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring strings with one key, cut where a run would exceed twice the reach of a key."""
        n, short = len(self.data), min(SHORT, length)
        reach = length - short + 1
        sizes = np.diff(self.offsets)
        valid = np.ones(n, bool)
        tail = np.minimum(sizes, length - 1)
        valid[ranges(self.offsets[1:] - tail, tail)] = False
        keys, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, n - length + 1, STEP):
            part = self.data[at:at + STEP + length - 1]
            least, width = window_hashes(part, short), 1
            while 2 * width <= reach:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < reach:
                least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
            ok = valid[at:at + len(least)]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | ~ok[:-1]
            since = np.arange(len(least))
            since = since - np.maximum.accumulate(np.where(new, since, 0))
            first = np.flatnonzero(ok & (since % reach == 0))
            stop = np.flatnonzero(ok & np.append(~ok[1:] | (since[1:] % reach == 0), True))
            keys.append(least[first])
            starts.append(first + at)
            ends.append(stop + at + length)
        return tuple(np.concatenate(x) for x in (keys, starts, ends))

    def split(self, codes: np.ndarray, groups: int) -> None:
        """Cut the pieces whose keys have these codes into all their strings of the wanted length."""
        if not len(codes):
            return
        whole = ~np.isin(_codes(self.keys, groups), codes)
        count = np.where(whole, 1, self.ends - self.starts - self.length + 1)
        piece = np.repeat(np.arange(len(count)), count)
        self.starts = ranges(self.starts, count)
        self.whole, self.keys, self.doc = whole[piece], self.keys[piece], self.doc[piece]
        self.ends = np.where(self.whole, self.ends[piece], self.starts + self.length)

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of the bytes of some pieces."""
        out = np.empty(len(chosen), np.uint64)
        i = 0
        while i < len(chosen):
            base = self.starts[chosen[i]]
            j = max(i + 1, int(np.searchsorted(self.starts[chosen], base + STEP)))
            running = running_hash(self.data[base:self.ends[chosen[i:j]].max()])
            out[i:j] = span_hash(running, self.starts[chosen[i:j]] - base, self.ends[chosen[i:j]] - base)
            i = j
        return out


def _codes(keys: np.ndarray, groups: int) -> np.ndarray:
    """Each key's group and half of the key, which is all that its group knows of it."""
    return (mixed(keys) % np.uint64(groups)) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _by_group(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of keys, and which of the ``keys`` belong to each."""
    group = (mixed(keys) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=groups))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(group[order[a]]), order[a:b]


def _spread(of: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest value of each of n numbers in ``of``."""
    low, high = np.full(n, NO_ID), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, of, values)
    np.maximum.at(high, of, values)
    return low, high


def intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Common-prefix intervals (first, last, length) of sorted suffixes, by a stack scan.

    ``common[i]`` is the length of the prefix that suffixes i and i + 1 share; intervals
    with a shorter prefix than ``least`` are left out.
    """
    out, stack = [], []
    for i, shared in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][1] > shared:
            first, length = stack.pop()
            out.append((first, i, length))
        if shared >= least and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))
    return out


def repeats(pieces: list[bytes] | pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of ``length`` bytes or more among different pieces, with all their occurrences.

    Returns for each occurrence the repeat's number, the piece, the start in it, and the
    repeat's length.  What stands before a piece counts as different from all else.
    """
    data, offsets = _binary(pieces)
    sizes = np.diff(offsets)
    count = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(sizes)), count)
    start = ranges(np.zeros(len(count), np.int64), count)
    empty = np.zeros(0, np.int64)
    if len(piece) < 2:
        return empty, empty, empty, empty
    left_over = sizes[piece] - start
    width = int(sizes.max())
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[offsets[piece] + start]
    rows[np.arange(width) >= left_over[:, None]] = 0
    rows = np.concatenate((rows, left_over.astype(">u4").view(np.uint8).reshape(-1, 4)), axis=1)
    order = pc.array_sort_indices(pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width + 4), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])).to_numpy().astype(np.int64)
    rows, piece, start, left_over = rows[order], piece[order], start[order], left_over[order]
    differ = rows[1:, :width] != rows[:-1, :width]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left_over[1:], left_over[:-1]))
    before = np.where(start > 0, padded[offsets[piece] + start - 1].astype(np.int64), -1 - np.arange(len(start)))
    changes = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
    # runs of suffixes that share enough; where one character stands before all of a run, no part of it is maximal
    edges = np.flatnonzero(np.concatenate(([True], common < length, [True])))
    found = [(a + x, a + y, n) for a, b in zip(edges[:-1].tolist(), (edges[1:] - 1).tolist(), strict=True)
             if b > a and changes[b] > changes[a] for x, y, n in intervals(common[a:b], length)]
    found = np.array(found, np.int64).reshape(-1, 3)
    found = found[changes[found[:, 1]] > changes[found[:, 0]]]
    members = found[:, 1] - found[:, 0] + 1
    at = ranges(found[:, 0], members)
    return np.repeat(np.arange(len(found)), members), piece[at], start[at], np.repeat(found[:, 2], members)


def _binary(values: list[bytes] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = pa.array(values, pa.large_binary()) if isinstance(values, list) else values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] else np.zeros(0, np.uint8), at - at[0]


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one by one, as each may hold a few MB."""
    for i in range(batch.num_rows):
        yield batch[i:i + 1].to_pylist()[0]


def _packed(*columns: np.ndarray, text: np.ndarray | None = None) -> bytes:
    """Columns of equal length and some text, compressed; first all rows' first bytes, as high bytes hardly differ."""
    raw = np.concatenate([*(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.ravel() for c in columns),
                          np.zeros(0, np.uint8) if text is None else text])
    return np.array([len(columns[0]), len(raw)], np.int64).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns that ``_packed`` was given, and the text."""
    n, size = np.frombuffer(packed, np.int64, 2).tolist()
    raw = np.frombuffer(pa.decompress(memoryview(packed)[16:], size, "zstd"), np.uint8)
    out = []
    for kind in map(np.dtype, kinds):
        part, raw = raw[:n * kind.itemsize], raw[n * kind.itemsize:]
        out.append(np.ascontiguousarray(part.reshape(kind.itemsize, n).T).view(kind).ravel())
    return [*out, raw]


def _joined(messages: Iterable[bytes], *kinds: type) -> list[np.ndarray]:
    """The columns and texts of several messages, one after the other."""
    return [np.concatenate(x) for x in zip([np.zeros(0, k) for k in (*kinds, np.uint8)], *(_unpacked(m, *kinds) for m in messages), strict=True)]


def _repeats_by_key(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, keys: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``repeats`` among the pieces of ``text``; only pieces with equal keys can share any."""
    _, _, key = distinct(keys)
    together = np.flatnonzero(np.bincount(key)[key] > 1)  # pieces alone with their key repeat as a whole or not at all
    together = together[np.argsort(key[together], kind="stable")]
    sorted_keys = key[together]
    found, count = [[np.zeros(0, np.int64)] * 4], 0
    for part in row_slices(np.bincount(sorted_keys, sizes[together]), SORT_BYTES):
        pieces = together[np.searchsorted(sorted_keys, part.start):np.searchsorted(sorted_keys, part.stop)]
        offsets = np.concatenate(([0], np.cumsum(sizes[pieces])))
        number, piece, start, long = repeats(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(pieces), [None, pa.py_buffer(offsets), pa.py_buffer(text[ranges(begins[pieces], sizes[pieces])])]), length)
        found.append([number + count, pieces[piece], start, long])
        count += int(number.max(initial=-1)) + 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without what a document of smaller id already has.

    Every byte goes that lies in a string of ``length`` bytes which also starts in a
    document with a smaller id.  Returns ``doc_id``, ``n_bytes``, ``spans`` (start and
    end of the removed runs) and ``kept`` (the other bytes).  A null text is empty.
    Rows that repeat an id don't affect each other; a missing id is above all others.
    """
    spark = docs.sparkSession
    segments, name = _store(docs, id_col, text_col)
    size = segments.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    most = SORT_BYTES // (2 * length)  # a piece is shorter than two strings

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                segment = Segment(row, length)
                keys, _, of = distinct(segment.keys)
                several = np.less(*_spread(of, segment.doc, len(keys)))
                count = np.bincount(of, minlength=len(keys)).astype(np.uint32)
                parts = list(_by_group(keys, groups))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in parts], pa.int64()), pa.array([row["segment"]] * len(parts), pa.int64()),
                     pa.array([_packed(keys[i].astype(np.uint32), several[i], count[i]) for _, i in parts], pa.binary())],
                    names=["group", "segment", "keys"])

    def shared_keys(rows: pa.Table) -> pa.Table:
        """Keys of more than one document, for each segment that has them, and codes of the frequent ones.

        Half of a key is enough here: where two agree by chance, a few pieces more are compared.
        """
        parts, several, count, _ = zip(*(_unpacked(x.as_buffer(), np.uint32, bool, np.uint32) for x in rows["keys"]), strict=True)
        keys, _, of = distinct(np.concatenate(parts))
        frequent = (np.bincount(of, np.concatenate(count)) > most)[of]
        group = np.uint64(rows["group"][0].as_py() << 32)
        shared = (np.bincount(of) + np.bincount(of, np.concatenate(several)) > 1)[of]
        ends = np.cumsum([len(p) for p in parts])
        codes = [group | p[(shared & frequent)[e - len(p):e]].astype(np.uint64) for p, e in zip(parts, ends, strict=True)]
        return pa.table({"segment": rows["segment"],
                         "answer": pa.array([_packed(p[shared[e - len(p):e]]) for p, e in zip(parts, ends, strict=True)], pa.binary()),
                         "frequent": pa.array([_packed(c) if len(c) else None for c in codes], pa.binary())})

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                segment = Segment(row, length)
                shared = np.sort(_joined(row["answers"] or (), np.uint32)[0])
                if not len(shared):
                    continue
                frequent = _joined(row["frequent"] or (), np.uint64)[0]
                segment.split(frequent, groups)
                keys = segment.keys.astype(np.uint32)
                at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
                chosen = np.flatnonzero(shared[at] == keys)
                hashes, example, of = distinct(segment.hashes(chosen))
                low, high = _spread(of, segment.ids[segment.doc[chosen]], len(hashes))
                example = chosen[example]
                starts, sizes = segment.starts[example], segment.ends[example] - segment.starts[example]
                whole = segment.whole[example]
                parts = list(_by_group(np.where(whole, segment.keys[example], hashes), groups))
                pieces, strings = [i[whole[i]] for _, i in parts], [i[~whole[i]] for _, i in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in parts], pa.int64()), pa.array([row["segment"]] * len(parts), pa.int64()),
                     pa.array([_packed(keys[example[i]], low[i], high[i], sizes[i].astype(np.uint32),
                                       text=segment.data[ranges(starts[i], sizes[i])]) for i in pieces], pa.binary()),
                     pa.array([_packed(hashes[i], low[i], high[i]) if len(i) else None for i in strings], pa.binary()),
                     # comes back with the answers, so that the segment is cut in the same way again
                     pa.array([_packed(frequent) if len(frequent) and not n else None for n in range(len(parts))], pa.binary())],
                    names=["group", "segment", "pieces", "strings", "frequent"])

    def repeated_strings(rows: pa.Table) -> list[list[np.ndarray]]:
        """For each segment its strings that begin in an earlier document than their last, as ``repeats_in`` gives repeats."""
        parts = [_joined([x.as_buffer()] if x.is_valid else (), np.uint64, np.int64, np.int64) for x in rows["strings"]]
        hashes, low, high, _ = (np.concatenate(x) for x in zip(*parts, strict=True))
        unique, _, of = distinct(hashes)
        since = _spread(of, low, len(unique))[0][of]
        useful = since < high
        edges = np.cumsum([0, *(len(p[0]) for p in parts)])
        return [[hashes[a:b][u], np.zeros(u.sum(), np.uint32), np.full(u.sum(), length, np.uint32), since[a:b][u]]
                for a, b in zip(edges[:-1], edges[1:], strict=True) for u in [useful[a:b]]]

    def repeats_in(rows: pa.Table) -> pa.Table:
        """Repeats in each segment's pieces: piece, start, length, and the first document that has the repeat."""
        counts = [int(np.frombuffer(x.as_buffer(), np.int64, 1)[0]) for x in rows["pieces"]]
        owner = np.repeat(np.arange(len(counts)), counts)
        keys, low, high, sizes, text = _joined((x.as_buffer() for x in rows["pieces"]), np.uint32, np.int64, np.int64, np.uint32)
        sizes = sizes.astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        hashes = word_hashes(text, begins, begins + sizes, fold=False)
        unique, example, of = distinct(hashes)
        first, _ = _spread(of, low, len(unique))
        number, piece, start, long = _repeats_by_key(text, begins[example], sizes[example], keys[example], length)
        earliest, _ = _spread(number, first[piece], int(number.max(initial=-1)) + 1)
        piece = np.concatenate((np.arange(len(unique)), piece))
        order = np.argsort(piece, kind="stable")
        start = np.concatenate((np.zeros(len(unique), np.int64), start))[order]
        long = np.concatenate((sizes[example], long))[order]
        since = np.concatenate((first, earliest[number]))[order]
        each = np.bincount(piece, minlength=len(unique))
        # for every owner of a piece, the piece's repeats that begin in an earlier document than its last
        at = ranges((np.cumsum(each) - each)[of], each[of])
        asked = np.repeat(np.arange(len(of)), each[of])
        useful = since[at] < high[asked]
        at, asked = at[useful], asked[useful]
        edges = np.searchsorted(owner[asked], np.arange(len(counts) + 1))
        answer = hashes[asked], start[at].astype(np.uint32), long[at].astype(np.uint32), since[at]
        return pa.table({"segment": rows["segment"],
                         "answer": pa.array([_packed(*(np.concatenate((x[a:b], y)) for x, y in zip(answer, strings, strict=True)))
                                             for a, b, strings in zip(edges[:-1], edges[1:], repeated_strings(rows), strict=True)], pa.binary()),
                         "frequent": rows["frequent"]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                segment = Segment(row, length)
                segment.split(_joined(row["frequent"] or (), np.uint64)[0], groups)
                known, begins, sizes, since, _ = _joined(row["answers"] or (), np.uint64, np.uint32, np.uint32, np.int64)
                order = np.argsort(known, kind="stable")
                known, begins, sizes, since = known[order], begins[order], sizes[order], since[order]
                hashes = segment.hashes(np.arange(len(segment.starts)))
                begin, end = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
                at, piece = ranges(begin, end - begin), np.repeat(np.arange(len(hashes)), end - begin)
                earlier = since[at] < segment.ids[segment.doc[piece]]
                start = segment.starts[piece[earlier]] + begins[at[earlier]]
                depth = np.zeros(len(segment.data) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + sizes[at[earlier]], -1)
                removed = np.cumsum(depth[:-1]) > 0
                yield _result(row["doc_ids"], segment, removed)

    def ask(found: DataFrame) -> DataFrame:
        answers = found.groupBy("segment").agg(F.collect_list("answer").alias("answers"), F.collect_list("frequent").alias("frequent"))
        return segments.join(answers.hint("shuffle_hash"), "segment", "left")

    answer = "segment long, answer binary, frequent binary"
    shared = segments.mapInArrow(keys_of, "group long, segment long, keys binary").groupBy("group").applyInArrow(shared_keys, answer)
    pieces = ask(shared).mapInArrow(pieces_of, "group long, segment long, pieces binary, strings binary, frequent binary")
    found = materialize(pieces.groupBy("group").applyInArrow(repeats_in, answer), "repeats")
    return ask(found).mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _result(doc_ids: list[int | None], segment: Segment, removed: np.ndarray) -> pa.RecordBatch:
    starts, ends = spans(removed, segment.offsets)
    first = np.searchsorted(starts, segment.offsets)
    base = np.repeat(segment.offsets[:-1], np.diff(first))
    runs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
    kept = np.concatenate(([0], np.cumsum(~removed)))[segment.offsets]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(np.diff(segment.offsets)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), runs),
         pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(segment.data[~removed])]).cast(pa.binary())],
        names=["doc_id", "n_bytes", "spans", "kept"])
