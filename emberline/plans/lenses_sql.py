"""DuckDB reference SQL for the lens classifier queries."""

from emberline.plans.common_sql import PREDICTION_RESULT_EXPR, naive_bayes

_MODEL = f"""
    WITH items AS (
        SELECT sample_id AS id, label, [f0, f1, f2, f3, f4, f5, f6, f7, f8] AS findings FROM lens_samples
        WHERE len(list_filter(findings, lambda finding: finding >= 0)) = 9
    ), entries AS (SELECT id, unnest(range(9)) AS feature, unnest(findings) AS value FROM items),
    training AS (SELECT id, label FROM items WHERE label IS NOT NULL),
    {naive_bayes(9, 1)},
    judged AS (SELECT id, label, prediction FROM training JOIN predictions USING (id))
"""

SCAN_CSV_INFERRED = "SELECT * FROM lens_samples"

LENS_MODEL_WEIGHTS = (
    f"{_MODEL} SELECT label, feature, log_prior, log_weight FROM weights"
)

LENS_CLASSIFIER_JOB = f"""{_MODEL}
    SELECT id AS sample_id, label, prediction, {PREDICTION_RESULT_EXPR}, avg(CAST(label = prediction AS INT)) OVER () AS accuracy
    FROM judged
"""

LENS_SCORE_UNLABELLED = f"""{_MODEL}
    SELECT id AS sample_id, prediction, probability FROM items JOIN predictions USING (id) WHERE label IS NULL
"""

CONFUSION_MATRIX = f"""{_MODEL}
    SELECT label, prediction, count(id) AS n
    FROM (SELECT label, unnest((SELECT list(label) FROM classes)) AS prediction FROM classes)
    LEFT JOIN judged USING (label, prediction) GROUP BY ALL
"""

PRECISION_BY_LABEL = f"""{_MODEL}
    SELECT classes.label, examples AS actual, count(id) AS predicted,
           count(id) FILTER (judged.label = prediction) AS correct,
           correct / greatest(predicted, 1) AS class_precision
    FROM classes LEFT JOIN judged ON classes.label = prediction GROUP BY classes.label, examples
"""

ACCURACY_AND_WEIGHTED_F1 = f"""
    SELECT CAST(coalesce(sum(actual), 0) AS BIGINT) AS n, sum(correct) / sum(actual) AS accuracy,
           sum(2 * correct / (actual + predicted) * actual) / sum(actual) AS weighted_f1
    FROM ({PRECISION_BY_LABEL})
"""
