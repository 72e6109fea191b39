"""DuckDB SQL equivalents of the review queries."""

QUOTA_SAMPLE = """
SELECT app_id, score,
       row_number() OVER (
           PARTITION BY app_id, score ORDER BY reviewed_at DESC, review_id DESC)::INT AS rank_no,
       review_id, reviewed_at, app_version, review,
       CASE WHEN score = 5 THEN 'positive' WHEN score >= 3 THEN 'neutral' ELSE 'negative' END
           AS sentiment
FROM app_reviews WHERE score BETWEEN 1 AND 5
QUALIFY rank_no <= CASE score WHEN 5 THEN 400 ELSE 200 END"""

SENTIMENT_BY_VERSION = """
SELECT app_id, coalesce(app_version, 'unknown') AS app_version, count(*) AS reviews,
       count(*) FILTER (score = 5) AS n_positive, count(*) FILTER (score IN (3, 4)) AS n_neutral,
       count(*) FILTER (score IN (1, 2)) AS n_negative, avg(score) AS avg_score
FROM (SELECT DISTINCT ON (review_id) * FROM app_reviews ORDER BY review_id, reviewed_at DESC)
WHERE score BETWEEN 1 AND 5 GROUP BY 1, 2"""

FILTERED_TOKENS = r"""
SELECT review_id, reviewed_at, array_to_string(kept, ' ') AS kept_text,
       coalesce(len(tokens) - len(kept), 0)::INT AS n_removed
FROM (
    SELECT *, list_filter(tokens, lambda token: NOT list_contains(stops, token)) AS kept
    FROM (SELECT *, regexp_extract_all(review, '\pL+') AS tokens,
                 (SELECT coalesce(list(word), []) FROM stop_words
                  WHERE list_name IN ('ko', 'brand')) AS stops
          FROM app_reviews)
)"""
