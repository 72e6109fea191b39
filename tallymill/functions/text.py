"""Text tokenisation, trimming and pattern matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    flatten,
    like,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    translate,
    unhex,
)

# Body of a regex character class: Unicode whitespace and the four ASCII separator control
# characters. These are the characters that Python's ``str.split`` splits on.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Java tests the parts of a character class in order, so listing printable ASCII first doubles
# the speed.
_WORD_PATTERN = f"[!-~[^{WHITESPACE_CHARS}]]+"


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return matches(text, _WORD_PATTERN)


def lower_words(text: Column) -> Column:
    """Apply Unicode lowercasing and split the text on whitespace."""
    return words(lower(text))


def letter_runs(text: Column) -> Column:
    """Extract sequences of Unicode letters, treating all other characters as delimiters."""
    return matches(text, r"\p{L}+")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace of any kind. Spark's ``trim`` only removes spaces."""
    whitespace = f"[{WHITESPACE_CHARS}]"
    return regexp_replace(
        text, rf"\A{whitespace}+|(?<!{whitespace}){whitespace}++\z", ""
    )


def split_lines(paragraphs: Column) -> Column:
    """Split an array of paragraphs into a flat array of lines."""
    return flatten(transform(paragraphs, lambda paragraph: split(paragraph, "\n")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_ilike(text: Column, pattern: str) -> Column:
    """Apply SQLite-style ``LIKE``: ``a`` matches ``A``, but ``å`` does not match ``Å``.

    ``%`` and ``_`` are the only wildcards; a backslash is treated as a literal.
    """
    return like(ascii_lower(text), ascii_lower(lit(pattern.replace("\\", "\\\\"))))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of the text, for use as a fixed-size key."""
    return unhex(sha2(text, 256))
