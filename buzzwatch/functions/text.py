"""Column expressions for text normalization, tokenization and word matching.

All of them are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation.  Lower-casing is Spark's ``lower``, which
follows Unicode case rules (``İ`` becomes ``i`` plus a combining dot, a final
``Σ`` becomes ``ς``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzwatch.config import LINE_TERMINATOR, WORD_BOUNDARY, WORD_CHAR

# Java's POSIX class for the 32 ASCII punctuation characters.
_PUNCT_PATTERN = r"\p{Punct}"
_WORD_RUN = WORD_CHAR + "+"
# After a word run this also matches the empty string.
_WORD_RUN_OR_ITS_END = rf"{_WORD_RUN}|(?<={WORD_CHAR})(?!{WORD_CHAR})"


def strip_punctuation(col: Column) -> Column:
    """Delete every ASCII punctuation character, ``_`` included."""
    return F.regexp_replace(col, _PUNCT_PATTERN, "")


def normalize(col: Column) -> Column:
    """Lower-case, then delete ASCII punctuation; no trimming or accent folding."""
    return strip_punctuation(F.lower(col))


def space_tokens(col: Column) -> Column:
    """Lower-case and split at single spaces only.

    Empty tokens from leading or doubled spaces are kept and trailing empty
    tokens are dropped, so ``"  Red  Ring "`` gives ``['', '', 'red', '', 'ring']``
    and a name of spaces only gives an empty list.
    """
    trimmed = F.rtrim(F.lower(col))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def word_tokens(col: Column) -> Column:
    """The maximal runs of word characters of a text, in order, with repeats."""
    return F.regexp_extract_all(col, F.lit(_WORD_RUN), 0)


def distinct_word_tokens(col: Column) -> Column:
    """The distinct word runs of a text; the empty string is added when there is one.

    The empty token stands for the empty term, which occurs as a word in every
    text holding a word character.
    """
    return F.array_distinct(F.regexp_extract_all(col, F.lit(_WORD_RUN_OR_ITS_END), 0))


def has_word_char(col: Column) -> Column:
    return col.rlike(WORD_CHAR)


def has_line_terminator(col: Column) -> Column:
    """True when the text holds ``\\n``, ``\\r``, U+0085, U+2028 or U+2029."""
    return col.rlike(LINE_TERMINATOR)


def is_word_string(col: Column) -> Column:
    """True for a non-empty string made only of word characters."""
    return col.rlike(r"\A" + _WORD_RUN + r"\z")


def first_word_token(col: Column) -> Column:
    """The first word run of a string, or the empty string when it has none."""
    return F.regexp_extract(col, _WORD_RUN, 0)


def quote_regex(col: Column) -> Column:
    """Quote a column value for use as a literal inside a Java pattern."""
    return F.concat(F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def occurs_as_word(text: Column, term: Column) -> Column:
    """True when ``term`` occurs in ``text`` between word boundaries.

    The pattern depends on the row, so Spark compiles it per row: call this
    only on candidate pairs that a cheaper equality or ``contains`` test has
    already narrowed down.
    """
    return F.regexp_like(text, F.concat(F.lit(WORD_BOUNDARY), quote_regex(term), F.lit(WORD_BOUNDARY)))


def literal_quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def word_pattern(terms: Iterable[str]) -> str:
    """One constant pattern matching any of ``terms`` between word boundaries."""
    alternatives = "|".join(literal_quote(t) for t in sorted(set(terms)))
    return f"{WORD_BOUNDARY}(?:{alternatives}){WORD_BOUNDARY}"
