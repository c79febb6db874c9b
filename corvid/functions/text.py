"""Word splitting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (POSIX \p{Punct} in Java).
ASCII_PUNCT = r"\p{Punct}"
# Unicode white space, plus the four information separators U+1C-U+1F that
# Python's str.split() also treats as white space.
UNICODE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r" \t\n\x0B\f\r"

# Separators of the raw word count: space, tab, line feed, carriage return, form feed.
RAW_SEPARATORS = r"[ \t\n\r\f]+"
# Separators of the improved word count: ASCII punctuation or any Unicode white space.
WORD_SEPARATORS = f"[{ASCII_PUNCT}{UNICODE_SPACE}]+"
# The same with only ASCII white space, as the map-reduce version splits.
ASCII_WORD_SEPARATORS = f"[{ASCII_PUNCT}{ASCII_SPACE}]+"
# A field of a white-space separated record (runs of any Unicode white space split).
FIELD = f"[^{UNICODE_SPACE}]+"


def tokens(text: Column | str, separators: str) -> Column:
    """Array of the non-empty pieces of ``text`` between runs of ``separators``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, separators), lambda w: w != F.lit(""))


def words(text: Column | str, separators: str = WORD_SEPARATORS, lower: bool = True) -> Column:
    """Array of words: non-empty pieces, lower-cased with full Unicode case mapping."""
    pieces = tokens(text, separators)
    return F.transform(pieces, F.lower) if lower else pieces


def fields(text: Column | str) -> Column:
    """Array of the fields of a line split at runs of white space (leading runs ignored)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(FIELD), 0)


def whole_number(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is an optionally signed run of ASCII digits, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
