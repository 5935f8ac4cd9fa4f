"""Lens classifier queries over the archived eye examinations, ``lens_samples (sample_id, f0..f8, label)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.jobs import lens_classifier
from emberline.models.lens import LensClassifier
from emberline.operators import metrics
from emberline.sources.files import read_csv
from emberline.sources.restore import restore_csv
from emberline.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lens_samples", spread=False)


def _build_classifier(spark: SparkSession, data_dir: str) -> LensClassifier:
    return LensClassifier(_samples(spark, data_dir))


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples from restored semicolon-delimited files, inferring the schema."""
    return read_csv(spark, restore_csv(_samples(spark, data_dir), sep=";"), sep=";")


def lens_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction result for every valid sample in the restored CSV files, and the overall accuracy."""
    predictions = lens_classifier.run(
        spark, restore_csv(_samples(spark, data_dir), sep=";")
    )
    # Cast to a fixed schema, since the job's inferred column types vary with the data.
    return predictions.selectExpr(
        "bigint(sample_id)", "int(label)", "int(prediction)", "result", "accuracy"
    )


def lens_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lens class's log prior and per-feature log weights."""
    return _build_classifier(spark, data_dir).model.weights.select(
        "label", "feature", "log_prior", "log_weight"
    )


def lens_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted lens class and its probability for each unlabelled sample with complete features."""
    unlabelled = (
        _build_classifier(spark, data_dir)
        .predicted_samples()
        .filter(col("label").isNull())
    )
    return unlabelled.select("sample_id", "prediction", "probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training samples by actual and predicted lens class."""
    return metrics.confusion_matrix(
        _build_classifier(spark, data_dir).judged_cases(), weight="copies"
    )


def precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision of each lens class on the training set."""
    return metrics.precision_by_label(
        _build_classifier(spark, data_dir).judged_cases(), weight="copies"
    )


def accuracy_and_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lens classifier's accuracy and weighted F1 on the training set."""
    return metrics.accuracy_and_weighted_f1(
        _build_classifier(spark, data_dir).judged_cases(), weight="copies"
    )
