"""Token ids of whole texts from a ``tokenizers`` file, with every word encoded once.

Most tokenizers for prose drop white space and never join letters, digits and
punctuation into one token.  Their ids for a text are then the ids of its parts in
order, so a worker encodes each distinct part once and copies its ids afterwards.
Tokenizers that don't behave so get whole texts.
"""

from __future__ import annotations

import os
from itertools import chain
from unicodedata import is_normalized

import numpy as np

from ridgeline.llm.textbytes import distinct, ranges, spans, word_hashes

#: Parts that a worker remembers before it starts afresh; about 30 bytes each.
REMEMBERED = 1_000_000

_SPACE, _GLUE, _LETTER, _DIGIT, _MARK = range(5)
_KIND = np.full(256, _GLUE, np.uint8)  # bytes of non-ASCII characters stay with their neighbours
_KIND[:128] = _MARK
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[ord("'"), ord("|")]] = _GLUE  # contractions ('s) and special tokens (<|...|>)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be handed to the workers (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Letters(dict):
    """What normalizer and pre-tokenizer make of single letters; empty where that isn't one part."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        clean = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        if self.tokenizer.pre_tokenizer:
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)
            clean = parts[0][0] if len(parts) == 1 else ""
        self[letter] = clean
        return clean


class Encoder:
    """Ids of many texts at once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)
        self.by_part = self._splits()
        self.plain_words = True
        self.plain_words = all(self._part(w) == self._ids(w) for w in ("a", "The", "unlikeliest", "qzxv", "Élève", "straße", "ñandú"))
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """Ids of a part; the letters of a plain word go straight to the model."""
        if self.plain_words and part.isalpha() and is_normalized("NFC", part):
            letters = [self.letters[c] for c in part]
            if all(letters):
                return [t.id for t in self.model.tokenize("".join(letters))]
        return self._ids(part)

    def _splits(self) -> bool:
        """Whether the ids of probe texts are those of their parts, whatever the case."""
        probes = ("The", " ", "tree", ",", " ", "42", "b", "...", "\n", "(", "X", ")", " ", "re", "-", "do", "\t", "7", "$$")
        parts = [i for p in probes if not p.isspace() for i in self._ids(p.lower())]
        return self._ids("".join(probes)) == parts and self._ids("  ") == []

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in ``data`` (see ``text_buffer``) and the number of ids of each row."""
        if not self.by_part:
            raw = data.tobytes()
            found = [self._ids(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum())), counts
        starts, ends = self._parts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        keys, example, of = distinct(word_hashes(data, starts, ends))
        slot = self._slots(data, keys, starts[example], ends[example])
        first, count = self.first[slot][of], self.count[slot][of]
        total = np.concatenate(([0], np.cumsum(count)))
        counts = np.diff(total[np.searchsorted(starts, offsets)])
        return self.pool[ranges(first, count)], counts

    @staticmethod
    def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at white space and where ASCII letters, digits and marks meet."""
        kind = _KIND[data]
        meet = (kind[1:] != kind[:-1]) & (kind[1:] > _GLUE) & (kind[:-1] > _GLUE)
        return spans(kind != _SPACE, offsets, meet)

    def _slots(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each part's ids stand among the remembered ones; new parts are encoded."""
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == keys[at < len(self.keys)]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            found = [self._part(w) for w in words]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.pool) + np.cumsum(counts) - counts
            self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))))
            self.keys = np.concatenate((self.keys, keys[new]))
            order = np.argsort(self.keys)
            self.keys = self.keys[order]
            self.first = np.concatenate((self.first, first))[order]
            self.count = np.concatenate((self.count, counts))[order]
            at = np.searchsorted(self.keys, keys)
        return at


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer; kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
