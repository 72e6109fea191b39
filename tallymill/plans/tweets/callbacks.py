"""Example plain Python callbacks for use with ``operators.custom``."""

import re
from collections.abc import Iterator

from tallymill.operators.custom import Record

MENTION_SCHEMA = "tweet_id bigint, mention_no int, user_name string"
HASHTAG_SCHEMA = """
    hashtag string, uses bigint, positive_uses bigint, first_tweet_id bigint,
    last_tweet_id bigint"""

_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}", re.DOTALL)
_HASHTAG_PATTERN = re.compile("#[A-Za-z0-9_]+")
_MENTION_PATTERN = re.compile(r"@(\w+)")

HashtagUsage = tuple[int, int, int, int]


def shorten_runs(text: str) -> str:
    """Collapse runs of three or more identical characters to two: ``awwww`` becomes ``aww``."""
    return _REPEATED_CHAR_PATTERN.sub(r"\1\1", text)


def shorten_runs_in_chunk(texts: list[str]) -> list[str]:
    """Apply ``shorten_runs`` to a batch of texts."""
    return [shorten_runs(text) for text in texts]


def mentions(tweet: Record) -> Iterator[tuple[int, int, str]]:
    """Yield one row per user mention in a tweet, numbered in order of appearance."""
    for mention_no, user_name in enumerate(
        _MENTION_PATTERN.findall(tweet["tweet_text"] or ""), start=1
    ):
        yield tweet["tweet_id"], mention_no, user_name


def hashtag_uses(tweet: Record) -> Iterator[tuple[str, HashtagUsage]]:
    """Mapper: emit a ``(hashtag, usage)`` pair for each hashtag occurrence in a tweet."""
    is_positive = int(tweet["polarity"] == 4)
    for hashtag in _HASHTAG_PATTERN.findall(tweet["tweet_text"] or ""):
        yield hashtag.lower(), (1, is_positive, tweet["tweet_id"], tweet["tweet_id"])


def merge_uses(a: HashtagUsage, b: HashtagUsage) -> HashtagUsage:
    """Reducer: sum the usage counts and keep the minimum and maximum tweet ids."""
    return a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3])
