"""Benchmark passages in a corpus, found through a positional inverted index.

The index is kept in segments of a few MB of text.  A segment lists its terms and,
for each term, the positions of all its occurrences.  A benchmark phrase is looked up
from its rarest term in the segment: its list, shifted back by the term's place in the
phrase, is intersected with the shifted lists of the next rarer terms.  Segments don't
depend on each other, so neither index nor search needs a shuffle of the text, and a
stored index serves any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textbytes import ranges, row_slices, spans, text_buffer, word_hashes
from ridgeline.session import materialize

SEGMENT_BYTES = 8 << 20
#: Benchmark text that is searched for in one pass over the index.
BLOCK_CHARS = 32 << 20
#: Unused positions between documents, so that no match reaches into the next one.
GAP = 64

#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True

INDEX = "segment long, doc_ids array<long>, n_words array<long>, terms binary, counts binary, positions binary"
FOUND = "segment long, row int, doc_id long, n_words long, hits array<int>, items array<string>"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, case folded, and the number of the first word of each row (n + 1 numbers)."""
    data, offsets = text_buffer(texts)
    starts, ends = spans(WORD[data], offsets)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Segments of postings of every word of every text, written to the work folder; a null text has no words."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 24
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for rows in row_slices(np.diff(offsets), SEGMENT_BYTES):
                terms, first = words_of(batch.column(1)[rows.start:rows.stop])
                n_words = np.diff(first)
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                begins = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[:len(terms)])
                positions = order + np.repeat(np.arange(len(n_words)) * GAP, n_words)[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), pa.array([batch.column(0)[rows.start:rows.stop].to_pylist()], pa.list_(pa.int64())),
                     pa.array([n_words], pa.list_(pa.int64())), pa.array([terms[begins].tobytes()], pa.binary()),
                     pa.array([np.diff(begins, append=len(terms)).astype(np.int32).tobytes()], pa.binary()),
                     pa.array([positions.astype(np.int32).tobytes()], pa.binary())],
                    names=["segment", "doc_ids", "n_words", "terms", "counts", "positions"])
                segment += 1

    # stored, because segments are numbered by the task that makes them
    return materialize(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(index, INDEX), "postings")


class Segment:
    """Postings of one segment, searched for many phrases at once."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray):
        self.terms, self.counts, self.positions = terms, counts.astype(np.int64), positions.astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.keys = (np.repeat(np.arange(len(terms)), self.counts) << 32) + self.positions

    def _next(self, slot: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Each term's first occurrence at or after a position; past the list's end, the largest number."""
        at = np.searchsorted(self.keys, (slot << 32) + np.maximum(position, 0))
        found = np.full(len(at), np.iinfo(np.int64).max)
        inside = at < (self.first + self.counts)[slot]
        found[inside] = self.positions[at[inside]]
        return found

    def search(self, phrases: np.ndarray, within: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (rows of equally many term hashes) that occur, and where: numbers of rows, and positions.

        The position is that of the first word.  With ``within``, that of each
        occurrence of the rarest term that has all others at most so many words away.
        """
        if not len(self.terms) or not len(phrases):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slots = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[slots] == phrases).all(axis=1))
        slots = slots[phrase]
        rarest = np.argsort(self.counts[slots], axis=1, kind="stable")
        rows = np.arange(len(phrase))
        slot = slots[rows, rarest[:, 0]]
        match = np.repeat(rows, self.counts[slot])
        start = self.positions[ranges(self.first[slot], self.counts[slot])]
        if not within:
            start = start - rarest[match, 0]
        for k in range(1, phrases.shape[1]):
            place = rarest[match, k]
            if within:
                kept = self._next(slots[match, place], start - within) <= start + within
            else:
                kept = self._next(slots[match, place], start + place) == start + place
            match, start = match[kept], start[kept]
        return phrase[match], start


def phrase_blocks(benchmark: DataFrame, words: int, id_col: str, text_col: str,
                  most: int = BLOCK_CHARS) -> Iterator[tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]]:
    """Benchmark items in blocks of at most ``most`` characters (or one item): their ids, and all windows by length.

    An item's windows are its runs of ``words`` words; a shorter item is one window.
    """
    def block(rows: list) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
        terms, first = words_of(pa.array([r[1] for r in rows], pa.string()))
        lengths = np.diff(first)
        phrases = []
        for n in np.unique(np.minimum(lengths[lengths > 0], words)).tolist():
            items = np.flatnonzero(np.minimum(lengths, words) == n)
            windows = lengths[items] - n + 1
            starts = ranges(first[items], windows)
            phrases.append((np.repeat(items, windows), terms[starts[:, None] + np.arange(n)]))
        return [r[0] for r in rows], phrases

    rows, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        if rows and size + len(row[1] or "") > most:
            yield block(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row[1] or "")
    if rows:
        yield block(rows)


def search_index(index: DataFrame, benchmark: DataFrame, words: int = 13, within: int = 0,
                 id_col: str = "item_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per indexed document: its words, the words that benchmark windows hit, and the items that they belong to.

    ``within`` = 0 asks for exact phrases, whose words all count as hit.  A positive
    number (under 64) asks for the window's words in any order at most so far from
    its rarest one, which alone counts as hit.  The benchmark is a query set: each
    block of it goes to all workers, and every block passes over the stored index
    once.  Items without words match nothing; an item without an id hits words but
    is not named.
    """
    if not 0 <= within < GAP:
        raise ValueError(f"within must be under {GAP}")

    def search(block) -> DataFrame:
        sent = index.sparkSession.sparkContext.broadcast(block)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, phrases = sent.value
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment(*(np.frombuffer(row[c], t) for c, t in
                                        (("terms", np.uint64), ("counts", np.int32), ("positions", np.int32))))
                    n_words = np.array(row["n_words"], np.int64)
                    base = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * GAP
                    hits, items = [set() for _ in n_words], [set() for _ in n_words]
                    for of, terms in phrases:
                        found, at = segment.search(terms, within)
                        docs = np.searchsorted(base, at, "right") - 1
                        reach = 1 if within else terms.shape[1]
                        for d, p, i in zip(docs.tolist(), (at - base[docs]).tolist(), of[found].tolist(), strict=True):
                            hits[d].update(range(p, p + reach))
                            if item_ids[i] is not None:
                                items[d].add(item_ids[i])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n_words), row["segment"])), pa.array(np.arange(len(n_words), dtype=np.int32)),
                         pa.array(row["doc_ids"], pa.int64()), pa.array(n_words),
                         pa.array([sorted(x) for x in hits], pa.list_(pa.int32())),
                         pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                        names=["segment", "row", "doc_id", "n_words", "hits", "items"])

        return index.mapInArrow(look, FOUND)

    blocks = phrase_blocks(benchmark, words, id_col, text_col, block_chars)
    found = [search(b) for b in blocks] or [search(([], []))]
    return (reduce(DataFrame.unionAll, found).groupBy("segment", "row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .drop("segment", "row"))


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = 13, one_in: int = 20) -> DataFrame:
    """``search_index`` over ``docs``, with ``contaminated``: benchmark windows hit one in ``one_in`` words or more.

    Rows that repeat an id are judged separately.  Without documents there are no rows;
    without benchmark items nothing is contaminated.
    """
    found = search_index(build_index(docs), benchmark, words)
    hit = F.size("hits")
    return found.withColumn("contaminated", (hit > 0) & (hit.cast("long") * one_in >= F.col("n_words")))
