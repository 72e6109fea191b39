"""DuckDB SQL equivalents of the tweet queries."""

from tallymill.plans.words.duckdb_sql import WORD_PATTERN

_EMOTICON_PATTERN = r"[:;=8][-~]?[)D(\[\]pP]|\^{2,}|~_~|T_T|xD|<3|:-?[oO]"


def unicode_lower_sql(text: str) -> str:
    """Build Unicode lowercasing SQL. DuckDB's ``lower`` mishandles dotted İ and final sigma."""
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def _clean_tokens_sql(text: str) -> str:
    cleaned = text
    for pattern, replacement in (
        (_EMOTICON_PATTERN, " "),
        (f"http{WORD_PATTERN}|www.{WORD_PATTERN}", ""),
        (r"@[\pL\pN_]+", ""),
        (r"""[.,!?;:''"()\[\]{}\-—…]""", " "),
        ("&amp|&quot|&gt|&lt", ""),
        (r"[\x{200B}-\x{200D}\x{FEFF}]", ""),
    ):
        cleaned = f"regexp_replace({cleaned}, '{pattern}', '{replacement}', 'g')"
    return f"regexp_extract_all({cleaned}, '{WORD_PATTERN}') || regexp_extract_all({text}, '{_EMOTICON_PATTERN}')"


TYPED_TWEETS = r"""
SELECT tweet_id,
       CASE polarity WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 4 THEN 'positive' END
           AS sentiment,
       CASE WHEN regexp_full_match(
                posted, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d UTC \d{4}')
            THEN try_strptime(posted[5:], '%b %d %H:%M:%S UTC %Y') END AS posted_at,
       nullif(user_name, '') AS user_name, nullif(tweet_text, '') AS tweet_text
FROM tweets"""

CLEAN_TEXTS = f"""
SELECT tweet_id, array_to_string({_clean_tokens_sql("tweet_text")}, ' ') AS clean_text FROM tweets"""

EMOTICONS = f"""
SELECT tweet_id, polarity, generate_subscripts(found, 1)::INT AS emoticon_no,
       unnest(found) AS emoticon
FROM (SELECT *, regexp_extract_all(tweet_text, '{_EMOTICON_PATTERN}') AS found FROM tweets)"""

_FILTERED_TWEETS = f"""
SELECT tweet_id, polarity, array_to_string(kept, ' ') AS kept_text,
       coalesce(len(tokens) - len(kept), 0)::INT AS n_removed
FROM (
    SELECT *, list_filter(tokens, lambda t: NOT list_contains(stops, {unicode_lower_sql("t")})) AS kept
    FROM (SELECT *, regexp_extract_all(tweet_text, '{WORD_PATTERN}') AS tokens,
                 (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'en') AS stops
          FROM tweets)
)"""

TEXTS_WITHOUT_STOP_WORDS = (
    f"SELECT tweet_id, kept_text, n_removed FROM ({_FILTERED_TWEETS})"
)

TERM_COUNTS = f"""
SELECT CASE polarity WHEN 4 THEN 'positive' ELSE 'negative' END AS sentiment,
       {unicode_lower_sql("token")} AS term, count(*) AS n
FROM (SELECT polarity, unnest({_clean_tokens_sql("kept_text")}) AS token FROM ({_FILTERED_TWEETS}))
WHERE polarity IN (0, 4) GROUP BY 1, 2"""

TERM_WEIGHTS = f"""
SELECT *, n / max(n) OVER (PARTITION BY sentiment) AS weight FROM ({TERM_COUNTS})"""

_RANK_EXPR = "row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term)::INT"

TOP_TERMS = f"""
SELECT sentiment, term, n, {_RANK_EXPR} AS rank_no, weight FROM ({TERM_WEIGHTS})
QUALIFY rank_no <= 200"""

EXCLUSIVE_TOP_TERMS = f"""
WITH listed AS ({TOP_TERMS})
SELECT sentiment, term, n, weight FROM listed a
WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.term = a.term AND b.sentiment <> a.sentiment)"""

SHARED_TERM_COMPARISON = f"""
WITH weighted AS ({TERM_WEIGHTS}),
shared AS (
    SELECT term, p.n AS n_positive, q.n AS n_negative, abs(p.n - q.n) AS count_gap,
           abs(p.weight - q.weight) AS weight_gap
    FROM weighted p JOIN weighted q USING (term)
    WHERE p.sentiment = 'positive' AND q.sentiment = 'negative'
)
SELECT *,
       count_gap > avg(count_gap) OVER () + 2 * stddev_pop(count_gap) OVER () + 1e-12
           AS over_count_limit,
       weight_gap > avg(weight_gap) OVER () + 2 * stddev_pop(weight_gap) OVER () + 1e-12
           AS over_weight_limit
FROM shared"""

SELECTED_TERM_STATS = f"""
SELECT sentiment, term, coalesce(w.n, 0) AS n, coalesce(w.weight, 0) AS weight,
       CASE WHEN w.n IS NULL THEN 'absent' WHEN length(term) = 1 THEN 'too_short'
            WHEN NOT over_weight_limit THEN 'common' ELSE 'kept' END AS outcome
FROM (SELECT unnest(['positive', 'negative']) AS sentiment, term
      FROM unnest(['now', 'jatri', 'loska', 'riza', 'liwa', 'the', 'u', ':)']) chosen(term))
LEFT JOIN ({TERM_WEIGHTS}) w USING (sentiment, term)
LEFT JOIN ({SHARED_TERM_COMPARISON}) USING (term)"""

GAP_STATISTICS = f"""
SELECT gap, count(size) AS shared_terms, avg(size) AS mean_gap, stddev_pop(size) AS std_gap,
       mean_gap + 2 * std_gap + 1e-12 AS gap_limit, count(*) FILTER (stands_out) AS over_limit
FROM (SELECT unnest(['weight', 'count']) AS gap, unnest([weight_gap, count_gap]) AS size,
             unnest([over_weight_limit, over_count_limit]) AS stands_out
      FROM ({SHARED_TERM_COMPARISON}))
GROUP BY 1"""


def build_distinctive_top_terms_sql(gap: str) -> str:
    """Build the top-terms query, excluding shared terms with a small ``weight`` or ``count`` gap."""
    return f"""
SELECT *, {_RANK_EXPR} AS rank_no FROM ({TERM_COUNTS})
WHERE length(term) > 1
  AND term NOT IN (SELECT term FROM ({SHARED_TERM_COMPARISON}) WHERE NOT over_{gap}_limit)
QUALIFY rank_no <= 200"""


TOP_TERMS_BY_COUNT_GAP = build_distinctive_top_terms_sql("count")

MENTIONS = r"""
SELECT tweet_id, generate_subscripts(found, 1)::INT AS mention_no, unnest(found) AS user_name
FROM (SELECT tweet_id, regexp_extract_all(tweet_text, '@([\pL\pN_]+)', 1) AS found FROM tweets)"""

HASHTAG_STATISTICS = """
SELECT lower(tag) AS hashtag, count(*) AS uses, count(*) FILTER (polarity = 4) AS positive_uses,
       min(tweet_id) AS first_tweet_id, max(tweet_id) AS last_tweet_id
FROM (SELECT *, unnest(regexp_extract_all(tweet_text, '#[A-Za-z0-9_]+')) AS tag FROM tweets)
GROUP BY 1"""

COLLAPSED_REPEATED_CHARS = """
SELECT tweet_id,
       array_to_string(
           list_filter(chars, lambda c, i: i < 3 OR c <> chars[i - 1] OR c <> chars[i - 2]), '')
           AS by_value,
       by_value AS by_chunk
FROM (SELECT tweet_id, regexp_extract_all(tweet_text, '(?s).') AS chars FROM tweets)"""
