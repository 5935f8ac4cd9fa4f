"""Evaluation metrics for any DataFrame with ``label`` and ``prediction`` columns.

The input is scanned once to count each (label, prediction) pair, and metrics are derived from those counts.
For pre-aggregated input, ``weight`` names the column holding the number of identical rows each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from emberline.workspace import checkpoint


def with_prediction_result(predictions_df: DataFrame) -> DataFrame:
    """Add a ``result`` column: ``OK`` if the prediction equals the label, otherwise ``WRONG`` (including nulls)."""
    return predictions_df.withColumn(
        "result", when(_is_correct(), "OK").otherwise("WRONG")
    )


def confusion_matrix(
    predictions_df: DataFrame,
    classes: Sequence | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``(label, prediction, n)`` for every pair of ``classes``, which defaults to all observed classes."""
    counts_df = _count_label_prediction_pairs(predictions_df, weight)
    if classes is None:
        counts_df = checkpoint(counts_df)
        observed_df = counts_df.select(
            explode(array("label", "prediction")).alias("class")
        )
        classes_df = observed_df.agg(collect_set("class").alias("classes"))
    else:
        classes_df = predictions_df.sparkSession.range(0, 1, 1, 1).select(
            lit(list(classes)).alias("classes")
        )
    pairs_df = classes_df.withColumn("label", explode("classes")).withColumn(
        "prediction", explode("classes")
    )
    padded_df = counts_df.unionByName(
        pairs_df.select("label", "prediction", lit(0).alias("n"))
    )
    return padded_df.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


def classification_report(
    predictions_df: DataFrame, classes: Sequence | None = None
) -> DataFrame:
    """Return the ``confusion_matrix`` with each cell's ``class_precision`` and the overall ``accuracy``.

    Precision refers to the predicted class and is 0 if it is never predicted. Accuracy is null for empty input.
    """
    matrix_df = checkpoint(confusion_matrix(predictions_df, classes))
    correct_count = F.sum(_correct_count())
    total_count = F.sum("n")
    prediction_window = Window.partitionBy("prediction")
    precision = try_divide(
        correct_count.over(prediction_window), total_count.over(prediction_window)
    )
    accuracy = matrix_df.select(try_divide(correct_count, total_count)).scalar()
    return matrix_df.withColumns(
        {"class_precision": coalesce(precision, lit(0.0)), "accuracy": accuracy}
    )


def precision_by_label(
    predictions_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return ``(label, actual, predicted, correct, class_precision)`` for each actual or predicted class."""
    counts = array(
        struct(
            "label",
            col("n").alias("actual"),
            lit(0).alias("predicted"),
            _correct_count(),
        ),
        struct(
            col("prediction").alias("label"),
            lit(0).alias("actual"),
            col("n").alias("predicted"),
            lit(0).alias("correct"),
        ),
    )
    totals = [F.sum(name).alias(name) for name in ("actual", "predicted", "correct")]
    per_class_df = (
        _count_label_prediction_pairs(predictions_df, weight)
        .select(inline(counts))
        .groupBy("label")
        .agg(*totals)
    )
    return per_class_df.withColumn(
        "class_precision", coalesce(try_divide("correct", "predicted"), lit(0.0))
    )


def accuracy_and_weighted_f1(
    predictions_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return a single ``(n, accuracy, weighted_f1)`` row. Each class's F1 is weighted by its support."""
    f1 = 2 * col("correct") / (col("actual") + col("predicted"))
    return precision_by_label(predictions_df, weight).agg(
        coalesce(F.sum("actual"), lit(0)).alias("n"),
        (F.sum("correct") / F.sum("actual")).alias("accuracy"),
        (F.sum(f1 * col("actual")) / F.sum("actual")).alias("weighted_f1"),
    )


def threshold_curve(df: DataFrame, margin: Column, is_positive: Column) -> DataFrame:
    """Return ``(threshold, caught, false_alarms, precision, recall, false_alarm_rate, auc)`` per integer ``margin``.

    A row is predicted positive if its floored margin is at least the threshold. ``caught`` and ``false_alarms``
    count true and false positives. Rows with a null margin are excluded, and ratios with a zero denominator
    are null. Cumulative sums run over one row per threshold.
    """
    counts_df = df.groupBy(floor(margin).alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    cumulative_window = Window.orderBy(desc("threshold"))
    global_window = Window.partitionBy()
    true_positives, false_positives = (
        F.sum(name).over(cumulative_window) for name in ("positives", "negatives")
    )
    curve_df = (
        checkpoint(counts_df)
        .dropna()
        .withColumns({"caught": true_positives, "false_alarms": false_positives})
    )
    positives, negatives = (
        F.sum(name).over(global_window).cast("double")
        for name in ("positives", "negatives")
    )
    concordant_pairs = F.sum(
        col("negatives") * (col("caught") - col("positives") / 2)
    ).over(global_window)
    return curve_df.select(
        "threshold",
        "caught",
        "false_alarms",
        expr("caught / (caught + false_alarms) AS precision"),
        try_divide("caught", positives).alias("recall"),
        try_divide("false_alarms", negatives).alias("false_alarm_rate"),
        try_divide(concordant_pairs, positives * negatives).alias("auc"),
    )


def root_mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return an RMSE aggregate expression that ignores rows where either value is null."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def regression_error(predictions_df: DataFrame, label: str = "label") -> DataFrame:
    """Return a single ``(n, rmse)`` row for numeric predictions."""
    rmse = root_mean_squared_error(col(label), col("prediction"))
    return predictions_df.agg(count("*").alias("n"), rmse.alias("rmse"))


def _count_label_prediction_pairs(
    predictions_df: DataFrame, weight: str | None
) -> DataFrame:
    return predictions_df.groupBy("label", "prediction").agg(
        F.sum(weight or lit(1)).alias("n")
    )


def _is_correct() -> Column:
    return col("label") == col("prediction")


def _correct_count() -> Column:
    return when(_is_correct(), col("n")).otherwise(0).alias("correct")
