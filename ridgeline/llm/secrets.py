"""Secrets in texts: fixed patterns, and random-looking strings found by two character models.

One Markov model is trained on strings labelled random, one on ordinary identifiers.
A string whose log-likelihood under the first exceeds that under the second by a
margin is reported, whatever it looks like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed; pattern, measured group, least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*PATTERNS, "random")
#: Strings that the models judge.
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Strings count as random from this log-likelihood ratio on: odds of 1 to a million beforehand.
MARGIN = 14.0

SPANS = "array<struct<kind:string,start:int,end:int>>"
_CODES = 128


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, secret value) of all pattern matches that are long enough, in order."""
    return sorted((m.start(), kind, m.end(), m[group]) for kind, (pattern, group, least) in enumerate(PATTERNS.values())
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def other_strings(text: str, taken: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
    """Long strings that touch no span in ``taken``, which is in order."""
    at = reach = 0
    for m in STRING.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= m.start():
            yield m.span()


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one; code 0 stands before the first."""
    codes = np.frombuffer(("\0".join(["", *strings])).encode("ascii", "replace"), np.uint8).astype(np.int64)
    pairs = codes[:-1] * _CODES + codes[1:]
    return np.bincount(pairs[codes[1:] > 0], minlength=_CODES * _CODES)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for training from the texts themselves, summed up: ``random``, ``pair``, ``n``.

    Values that the patterns find are random; all other long strings are ordinary.
    Each task adds up its pairs of characters, so few rows are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, _CODES * _CODES), np.int64)
        for batch in batches:
            found: tuple[list[str], list[str]] = [], []
            for text in batch.column(0).to_pylist():
                taken = pattern_spans(text or "")
                found[1].extend(value for *_, value in taken)
                found[0].extend(text[a:b] for a, b in other_strings(text or "", taken))
            seen += [transitions(x) for x in found]
        random, pair = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(random == 1), pa.array(pair.astype(np.int32)), pa.array(seen[random, pair])],
                                         names=["random", "pair", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "random boolean, pair int, n long")


def log_ratios(samples: DataFrame) -> np.ndarray:
    """What each pair of characters adds to the log-likelihood ratio of random to ordinary.

    ``samples`` as from ``labelled_strings``: at most 2 x 128 x 128 sums reach the driver.
    """
    counts = np.zeros((2, _CODES, _CODES))
    for random, pair, n in samples.groupBy("random", "pair").agg(F.sum("n")).collect():
        counts[int(random), pair // _CODES, pair % _CODES] += n
    single = counts.sum(axis=1, keepdims=True) + 0.5  # characters by themselves, for pairs that are rare
    single /= single.sum(axis=2, keepdims=True)
    logs = np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))
    return logs[1] - logs[0]


def secret_spans(text: str | None, ratios: np.ndarray, margin: float) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all secrets in a text, in order."""
    taken = pattern_spans(text or "")
    found = [span[:3] for span in taken]
    for start, end in other_strings(text or "", taken):
        codes = np.frombuffer(b"\0" + text[start:end].encode(), np.uint8).astype(np.int64)
        if ratios[codes[:-1] * _CODES + codes[1:]].sum() > margin:
            found.append((start, len(PATTERNS), end))
    return sorted(found)


def find_secrets(docs: DataFrame, ratios: np.ndarray, margin: float = MARGIN, text_col: str = "text",
                 into: str = "spans") -> DataFrame:
    """``docs`` with ``into``: kind, start and end of every secret, in code points, by start and kind.

    A null text has none.  A column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ratios.ravel())
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text.as_py(), sent.value, margin)] for text in texts],
                        pa.list_(kind))

    return docs.withColumn(into, scan(F.col(text_col).cast("string")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, ratios: np.ndarray, margin: float = MARGIN, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping secrets give one mark.

    A null text stays null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ratios.ravel())

    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for start, _, end in secret_spans(text, sent.value, margin):
                if start >= at:
                    parts += text[at:start], mark
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, cover(F.col(text_col).cast("string")))
