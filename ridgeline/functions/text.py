"""Tokenising text columns with native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters and apostrophes.
WORD_PATTERN = "[A-Za-z']+"


def space_tokens(line: Column) -> Column:
    """Pieces between single U+0020 spaces; empty pieces are kept."""
    return F.split(line, " ", -1)


def token_count(line: Column) -> Column:
    """Number of space-separated tokens; a blank line is one empty token."""
    return F.size(space_tokens(line)).cast("long")


def token_characters(line: Column) -> Column:
    """Total length of a line's tokens: its length minus the separating spaces."""
    return (F.length(line) - (token_count(line) - 1)).cast("long")


def words(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the line's words, case kept, apostrophes inside words."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half-up, computed exactly in integers."""
    scale = 10 ** places
    q = F.floor((numerator * (2 * scale) + denominator) / (denominator * 2))
    return F.when(denominator > 0, q.cast("double") / F.lit(float(scale)))
