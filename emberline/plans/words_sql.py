"""DuckDB reference SQL for the word count queries."""

from emberline.plans.common_sql import WHITESPACE_PATTERN, clean_words

_LINES = "(SELECT * FROM text_lines WHERE file_path LIKE '%.txt' AND file_path NOT LIKE '%/%')"

SCAN_TEXT = f"SELECT line FROM {_LINES}"

SPLIT_WORDS = rf"""
    SELECT line_id, generate_subscripts(words, 1) - 1 AS position, unnest(words) AS word
    FROM (
        SELECT line_id, regexp_extract_all(line, '[^\t-\r ]+') AS pieces,
               CASE WHEN line = '' OR regexp_matches(line, '^{WHITESPACE_PATTERN}') AND len(pieces) > 0
                    THEN list_prepend('', pieces) ELSE pieces END AS words
        FROM text_lines)
"""

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({SPLIT_WORDS}) GROUP BY word"

STREAM_WORD_COUNT = f"SELECT word, count(*) AS n FROM ({SPLIT_WORDS}) SEMI JOIN {_LINES} USING (line_id) GROUP BY word"

WORD_COUNT_JOB = f"SELECT word, n, '(' || word || ',' || n || ')' AS entry FROM ({STREAM_WORD_COUNT})"

WORD_COUNT_EXPORT_JOB = f"""
    SELECT unnest(['csv', 'json', 'parquet', 'avro']) AS format, word, n FROM ({STREAM_WORD_COUNT})
"""

CLEAN_WORD_COUNT = f"""
    SELECT word, count(*) AS n FROM (SELECT unnest({clean_words("line")}) AS word FROM {_LINES}) GROUP BY word
"""
