"""Text cleaning for social media posts that preserves emoticons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    rtrim,
    split,
    trim,
    when,
)

from tallymill.functions.text import WHITESPACE_CHARS, matches, words

# Patterns matched during cleaning.
EMOTICON_PATTERN = r"[:;=8][-~]?[)D(\[\]pP]|\^{2,}|~_~|T_T|xD|<3|:-?[oO]"
URL_PATTERN = rf"http[^{WHITESPACE_CHARS}]+|www[^\n][^{WHITESPACE_CHARS}]+"
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"
PUNCTUATION_CHARS = r""".,!?;:'"()\[\]{}\-—…"""
HTML_ENTITY_PATTERN = r"&amp|&quot|&gt|&lt"
ZERO_WIDTH_PATTERN = r"[\x{200B}-\x{200D}\x{FEFF}]"

# Java's regex engine tries every alternative at every position. Ruling out letters first halves
# the work.
_EMOTICON_SEARCH_PATTERN = f"(?=[:;=8^~Tx<])(?:{EMOTICON_PATTERN})"
_MARKUP_SEARCH_PATTERN = (
    rf"(?![\w ])(?:{MENTION_PATTERN}|{HTML_ENTITY_PATTERN}|{ZERO_WIDTH_PATTERN})"
)
_SEPARATOR_PATTERN = f"[[^a-z]&&[{PUNCTUATION_CHARS}{WHITESPACE_CHARS}]]"
_IRREGULAR_SEPARATOR_PATTERN = f"{_SEPARATOR_PATTERN}(?:{_SEPARATOR_PATTERN}+|(?<! ))"


def extract_emoticons(text: Column) -> Column:
    """Extract text emoticons in order of appearance, including those inside words and URLs."""
    return matches(text, _EMOTICON_SEARCH_PATTERN)


def clean_text(text: Column) -> Column:
    """Return a post's words followed by its emoticons, separated by single spaces.

    Emoticons are extracted first because they consist of punctuation. URLs, mentions, HTML
    entities and zero-width characters are then removed, and punctuation is treated as a word
    separator. Case, hashtags and emoji are preserved.
    """
    cleaned = regexp_replace(text, _EMOTICON_SEARCH_PATTERN, " ")
    cleaned = regexp_replace(cleaned, URL_PATTERN, "")
    cleaned = regexp_replace(cleaned, _MARKUP_SEARCH_PATTERN, "")
    cleaned = rtrim(regexp_replace(cleaned, _IRREGULAR_SEPARATOR_PATTERN, " "))
    return trim(concat(cleaned, lit(" "), concat_ws(" ", extract_emoticons(text))))


def clean_tokens(text: Column) -> Column:
    """Return the words and emoticons from ``clean_text`` as an array of tokens."""
    return array_remove(split(clean_text(text), " "), "")


def split_for_cleaning(text: Column) -> Column:
    """Split a post into chunks that yield the same tokens whether cleaned separately or together.

    The post is split into words unless one ends in ``www``. A URL match could then extend into
    the next word, so the post is returned as a single chunk.
    """
    url_may_span_words = text.contains("www") & text.rlike(f"www[{WHITESPACE_CHARS}]")
    return when(url_may_span_words, array(text)).otherwise(words(text))
