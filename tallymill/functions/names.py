"""Cleanup for names and numbers scraped from web pages."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from tallymill.functions.text import strip

# (pattern, replacement) pairs for scraping artifacts in names, applied in order. U+00A0 is the
# non-breaking space, which the source pages use both for indentation and as a word separator.
NAME_CLEANUP_RULES = (
    (r"\r", ""),
    (r"(?<=[A-Za-z])(?:\xA0{2}|\.)(?=[A-Za-z])", " "),
    (r"\xA0{2}", ""),
    (r"\xA0", " "),
)


def strip_footnotes(text: Column) -> Column:
    """Remove each non-greedy ``[...]`` match within a line. Whitespace is not trimmed."""
    # Capture and restore an unclosed span so the regex does not retry at every "[" inside it.
    return regexp_replace(text, r"\[[^\]\n]*+\]|(\[[^\n]*+)", "$1")


def repair_name(name: Column) -> Column:
    """Convert ``St.Ives`` to ``St Ives``, normalise non-breaking spaces and trim whitespace."""
    for pattern, replacement in NAME_CLEANUP_RULES:
        name = regexp_replace(name, pattern, replacement)
    return strip(name)
