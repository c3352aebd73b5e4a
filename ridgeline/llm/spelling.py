"""Groups of spelling variants: words that differ by one inserted, deleted or replaced character.

A word with one error agrees with the right one on its first or on its last half.  Words
that share a half meet in a block, and each block indexes them in an FM-index: intervals
of suffix ranks over its vocabulary, whose words are set apart by delimiters.  A search
matches the half exactly, then goes on across the other half and allows one error there.
The search from the front and, over words written backwards, the one from the back make up
the two directions of a bidirectional index; with a single error neither has to turn round.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import MOST, meeting_blocks
from ridgeline.llm.textbytes import ranges
from ridgeline.session import materialize

#: Distinct words that a task counts before it passes them on.
HELD = 1 << 19
#: A form must be so many times as frequent as the word.
TIMES = 10


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: the Latin-letter words of all texts; A-Z count as a-z, a null text has none."""
    words = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(words.findall((text or b"").lower().decode()))
                if len(held) >= HELD:
                    yield counted()
                    held.clear()
        yield counted()

    return (docs.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Vocabulary:
    """FM-index of words, read from their first letter on.

    The indexed text holds every word backwards between delimiters, which are letter 0.
    The words stand in the order of their backward spelling; so do the delimiters before
    them, and the suffix rank of that delimiter is the word's number.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, sigma: int):
        """``letters`` (under ``sigma``) of all words written backwards, in order, and where each begins (n + 1 numbers)."""
        n = len(starts) - 1
        text = np.insert(letters, starts, 0)
        rank = text + n
        rank[starts + np.arange(n + 1)] = np.arange(n + 1)
        reach, order = 0, np.zeros(0, np.int64)
        while not len(order) or rank[order[-1]] < len(text) - 1:  # doubles the length of the prefixes that are in order
            after = np.zeros(len(text), np.int64)
            if reach:
                after[:-reach] = rank[reach:] + 1
            key = rank * (len(text) + sigma) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.diff(key[order], prepend=-1) > 0) - 1
            reach = max(1, 2 * reach)
        self.before = text[order - 1]
        self.counts = np.zeros((sigma, len(text) + 1), np.int32)
        for letter in range(sigma):
            np.cumsum(self.before == letter, out=self.counts[letter, 1:])
        self.counts[0, 1:] -= 1  # nothing stands before the first delimiter, which ranks first
        self.smaller = np.cumsum(np.bincount(text, minlength=sigma)) - np.bincount(text, minlength=sigma)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks of what was read so far followed by ``letter``; an empty interval if no word goes on so."""
        return self.smaller[letter] + self.counts[letter, low], self.smaller[letter] + self.counts[letter, high]

    def letters_after(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval number and letter for the letters that may follow each interval."""
        sigma, size = len(self.counts), high - low
        few, many = np.flatnonzero(size < sigma), np.flatnonzero(size >= sigma)
        listed = np.repeat(few, size[few]) * sigma + self.before[ranges(low[few], size[few])]
        found = np.concatenate((np.unique(listed), (many[:, None] * sigma + np.arange(sigma)).ravel()))
        found = found[found % sigma > 0]
        return found // sigma, found % sigma


def one_error(index: Vocabulary, letters: np.ndarray, starts: np.ndarray,
              halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Indexed words that a pattern becomes when a letter is replaced or inserted after its first ``halves`` letters.

    ``letters`` holds the patterns forwards, each followed by a 0.  Yields pattern numbers,
    the intervals of the words' numbers, and whether the letter was inserted.  The place of
    the error is where pattern and word part, so no pair is found twice.
    """
    last = np.diff(starts) - 1
    row, low = np.arange(len(last)), np.zeros(len(last), np.int64)
    high = low + index.smaller[1] if len(index.smaller) > 1 else low
    late = {inserted: (row[:0], low[:0], low[:0]) for inserted in (False, True)}
    for place in range(int(last.max(initial=-1)) + 1):
        letter = letters[starts[row] + place]
        free = np.flatnonzero(halves[row] <= place)
        at, other = index.letters_after(low[free], high[free])
        at = free[at]
        at, other = at[other != letter[at]], other[other != letter[at]]
        begin, end = index.extend(other, low[at], high[at])
        at, begin, end = at[begin < end], begin[begin < end], end[begin < end]
        late[True] = tuple(map(np.concatenate, zip(late[True], (row[at], begin, end), strict=True)))
        for inserted, (of, lo, hi) in late.items():
            step = letters[starts[of] + place]
            lo, hi = index.extend(step, lo, hi)
            yield of[(lo < hi) & (step == 0)], lo[(lo < hi) & (step == 0)], hi[(lo < hi) & (step == 0)], inserted
            kept = (lo < hi) & (step > 0)
            late[inserted] = of[kept], lo[kept], hi[kept]
        replaced = letter[at] > 0
        late[False] = tuple(map(np.concatenate, zip(late[False], (row[at][replaced], begin[replaced], end[replaced]), strict=True)))
        low, high = index.extend(letter, low, high)
        kept = (low < high) & (letter > 0)
        row, low, high = row[kept], low[kept], high[kept]


def _letters(words: list[str], alphabet: np.ndarray) -> np.ndarray:
    """Numbers from 1 of all letters; 0 for a zero character."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return np.where(codes == 0, 0, np.searchsorted(alphabet, codes) + 1)


def _starts(words: list[str]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))


def near_in_block(block: pa.Table) -> pa.Table:
    """For each word of the block: how many near ones it finds or is found by, and the most frequent of these."""
    spelled, back = block["spelled"].to_pylist(), block["back"].to_numpy()
    key, n, asks, offered = (block[c].to_numpy() for c in ("key", "n", "asks", "offered"))
    backwards = [w[::-1] for w in spelled]
    listed = np.array(sorted(np.flatnonzero(offered).tolist(), key=backwards.__getitem__), np.int64)
    asking = np.flatnonzero(asks)
    alphabet = np.unique(np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32))
    words, patterns = [backwards[i] for i in listed], [spelled[i] + "\0" for i in asking]
    index = Vocabulary(_letters(words, alphabet), _starts(words), len(alphabet) + 1)
    starts = _starts(patterns)
    lengths = np.diff(starts) - 1
    halves = np.where(back[asking], lengths - lengths // 2, lengths // 2)
    froms, tos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for pattern, low, high, inserted in one_error(index, _letters(patterns, alphabet), starts, halves):
        a, b = np.repeat(asking[pattern], high - low), listed[ranges(low, high - low)]
        a, b = a[key[a] == key[b]], b[key[a] == key[b]]
        if inserted:
            # a pair that also agrees on the first half is found from the front
            twice = np.array([back[i] and backwards[j].startswith(backwards[i][:len(spelled[i]) // 2])
                              for i, j in zip(a.tolist(), b.tolist(), strict=True)], bool)
            a, b = a[~twice], b[~twice]
            a, b = np.concatenate((a, b)), np.concatenate((b, a))  # the longer word doesn't look for the shorter
        froms.append(a)
        tos.append(b)
    word, near = np.concatenate(froms), np.concatenate(tos)
    forwards = [b if turned else w for w, b, turned in zip(spelled, backwards, back, strict=True)]
    place = np.empty(len(spelled), np.int64)
    place[sorted(range(len(spelled)), key=forwards.__getitem__)] = np.arange(len(spelled))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    best = np.flatnonzero(np.diff(word, prepend=-1))
    found = np.full(len(spelled), -1)
    found[word[best]] = near[best]
    out = np.flatnonzero((asks & ~back) | (found >= 0))
    return pa.table({"word": pa.array([forwards[i] for i in out], pa.string()), "n": n[out],
                     "n_near": np.bincount(word, minlength=len(spelled))[out],
                     "near": pa.array([forwards[i] if i >= 0 else None for i in found[out]], pa.string()),
                     "minus_n": pa.array([-int(n[i]) if i >= 0 else None for i in found[out]], pa.int64())})


def near_words(words: DataFrame, most: int = MOST) -> DataFrame:
    """``word``, ``n``, ``n_near`` and the most frequent near word (``near``, ``near_n``) of distinct words.

    A word looks for words of its own length or one letter more; longer ones are told that
    they were found.  It meets them under the half that it shares with them.
    """
    length = F.length("word")

    def meeting(back: bool, shorter: int):
        spelled, own = F.reverse("word") if back else F.col("word"), length - shorter
        half = F.floor(own / 2).cast("int")
        half = own - half if back else half
        return F.struct(spelled.alias("spelled"), F.lit(back).alias("back"), F.lit(not shorter).alias("asks"), F.lit(True).alias("offered"),
                        F.xxhash64(F.lit(back), own, spelled.substr(F.lit(1), half)).alias("key"))

    rows = words.select("n", F.explode(F.array(*[meeting(b, s) for b in (False, True) for s in (0, 1)])).alias("m")).select("n", "m.*")
    found = (meeting_blocks(materialize(rows, "spellings"), most).groupBy("block")
             .applyInArrow(near_in_block, "word string, n long, n_near long, near string, minus_n long"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct("minus_n", "near")))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n", "n_near", "b.near", (-F.col("b.minus_n")).alias("near_n")))


def spelling_groups(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Lead each word to the spelling that it is probably meant to be.

    ``words`` has distinct ``word`` values and their counts ``n``; rows with a null or empty
    word are left out.  A word's ``form`` is its most frequent near word (ties: the first in
    code-point order) if that is at least ``times`` as frequent; ``root`` is where following
    the forms ends.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    is_form = F.col("near_n") >= times * F.col("n")
    found = materialize(near_words(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
                        .select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")),
                        "spelling_forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), times)  # every form multiplies the count
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
