"""DuckDB SQL equivalent of the word count query."""

WHITESPACE_CHARS = r"\s\p{Z}\x0b\x1c-\x1f\x{85}"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

WORD_COUNTS = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '{WORD_PATTERN}')) AS word FROM documents)
GROUP BY 1"""
