"""DuckDB reference SQL for the content classifier queries."""

from emberline.plans.common_sql import (
    PREDICTION_RESULT_EXPR,
    clean_text,
    clean_words,
    split_hash_fraction,
    naive_bayes,
    token_buckets,
)

_CLASSES = "['MAYBE', 'NO', 'YES']"
_IS_RATED = f"coalesce(class_name IN {_CLASSES}, false)"


def _build_model_sql(
    train_condition: str, buckets: int = 4096, smoothing: float = 0.1
) -> str:
    return f"""
        WITH items AS MATERIALIZED (
            SELECT row_number() OVER () AS id, *, class_name AS label, {_IS_RATED} AS rated, {train_condition} AS trains
            FROM snippets
        ), tokens AS (
            SELECT id, unnest(string_split(coalesce({clean_text("snippet_text")}, ''), ' ')) AS token FROM items
        ), entries AS (
            SELECT id, bucket AS feature, count(*) AS value
            FROM tokens JOIN ({token_buckets("tokens", buckets)}) USING (token) GROUP BY ALL
        ), training AS (SELECT id, label FROM items WHERE rated AND trains),
        {naive_bayes(buckets, smoothing, ties="examples DESC, label")}"""


def fold_predictions(buckets: int, smoothing: float, fold: int) -> str:
    """Build SQL returning ``(label, prediction)`` for one cross-validation fold.

    Passages are hashed into four splits. The model is trained on splits 0-2, excluding ``fold``.
    """
    fold_expr = f"floor(4 * {split_hash_fraction('passage')})"
    return f"""{_build_model_sql(f"{fold_expr} NOT IN (3, {fold})", buckets, smoothing)}
        SELECT label, prediction FROM items JOIN predictions USING (id) WHERE rated AND {fold_expr} = {fold}"""


SCAN_CSV_HEADERLESS = "SELECT nullif(COLUMNS(*), '') FROM snippets"

INGEST_SNIPPETS = f"""
    SELECT passage, {clean_text("snippet_text")} AS cleaned, class_name FROM ({SCAN_CSV_HEADERLESS})
"""

INDEX_LABEL = f"""
    SELECT passage, class_name, dense_rank() OVER (ORDER BY n DESC, class_name) - 1 AS label
    FROM (SELECT *, count(*) OVER (PARTITION BY class_name) AS n FROM snippets WHERE {_IS_RATED})
"""

TOP_WORDS_BY_CLASS = f"""
    SELECT class_name, row_number() OVER (PARTITION BY class_name ORDER BY count(*) DESC, word) AS place,
           word, count(*) AS n
    FROM (SELECT class_name, unnest({clean_words("snippet_text")}) AS word FROM snippets WHERE {_IS_RATED})
    GROUP BY class_name, word QUALIFY place <= 25
"""

CONTENT_HOLDOUT_PREDICTIONS = f"""{_build_model_sql(f"{split_hash_fraction('passage')} < 0.75")}
    SELECT passage, class_name, prediction AS predicted, {PREDICTION_RESULT_EXPR}
    FROM items JOIN predictions USING (id) WHERE rated AND NOT trains
"""

CONTENT_CLASSIFIER_JOB = f"""
    WITH matrix AS (
        SELECT class_name, predicted, count(result) AS n, count(*) FILTER (result = 'OK') AS correct
        FROM (SELECT class_name, unnest({_CLASSES}) AS predicted FROM (SELECT unnest({_CLASSES}) AS class_name))
        LEFT JOIN ({CONTENT_HOLDOUT_PREDICTIONS}) USING (class_name, predicted) GROUP BY ALL)
    SELECT class_name, predicted, n,
           sum(correct) OVER same / greatest(sum(n) OVER same, 1) AS class_precision,
           sum(correct) OVER () / nullif(sum(n) OVER (), 0) AS accuracy
    FROM matrix WINDOW same AS (PARTITION BY predicted)
"""

CONTENT_SCORE_UNLABELLED = f"""{_build_model_sql("true")}
    SELECT DISTINCT ON (passage, snippet_text) passage, snippet_text, prediction AS predicted, probability
    FROM items JOIN predictions USING (id) WHERE NOT rated
"""

STREAM_CONTENT_MODEL = f"""{_build_model_sql("true")}
    SELECT label AS class_name, feature AS bucket, examples, CAST(total AS BIGINT) AS term_count,
           log_prior, log_weight
    FROM weights
"""
