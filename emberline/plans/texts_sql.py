"""DuckDB reference SQL for the text preprocessing queries."""

from emberline.plans.common_sql import (
    WHITESPACE_PATTERN,
    clean_text,
    token_buckets,
    without_trailing_empty,
)

CLEAN_TEXT = f"SELECT doc_id, {clean_text('text')} AS cleaned FROM documents"

SQL_TEXT_CLEANER = f"""
    SELECT lang, count(*) AS documents, CAST(sum(length(text)) AS BIGINT) AS characters,
           CAST(sum(length({clean_text("text")})) AS BIGINT) AS kept
    FROM documents GROUP BY lang
"""

TOKENIZE_TEXT = f"""
    SELECT doc_id, CASE WHEN text = '' THEN [''] ELSE {without_trailing_empty("pieces")} END AS words
    FROM (SELECT *, string_split(regexp_replace(lower(text), '{WHITESPACE_PATTERN}', ' ', 'g'), ' ') AS pieces FROM documents)
"""

HASHED_TERM_COUNTS = f"""
    WITH tokens AS (SELECT doc_id, unnest(words) AS token FROM ({TOKENIZE_TEXT}))
    SELECT doc_id, bucket, count(*) AS n
    FROM tokens JOIN ({token_buckets("tokens", 4096)}) USING (token) GROUP BY ALL
"""
