"""Content classification over the archived labelled passages, ``snippets (passage, snippet_text, class_name)``."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import content_classifier, ingest
from emberline.models import content
from emberline.operators.features import CategoryIndex
from emberline.operators.metrics import with_prediction_result
from emberline.operators.words import top_words_per_group
from emberline.sources.files import read_snippets
from emberline.sources.restore import restore_csv
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.classifiers import content_model
from emberline.workspace import output_folder


def _read_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snippets").select(
        "passage", "snippet_text", "class_name"
    )


def _restore_snippet_files(spark: SparkSession, data_dir: str) -> str:
    return restore_csv(_read_snippets(spark, data_dir), sep="\t", header=False)


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snippets from the restored tab-separated files, treating empty fields as null."""
    return read_snippets(spark, _restore_snippet_files(spark, data_dir))


def ingest_snippets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean the text of the restored snippets, write them to a table, and return the table."""
    folder = output_folder(spark, "snippets", folder)
    return ingest.ingest_snippets(
        read_snippets(spark, _restore_snippet_files(spark, data_dir)), folder
    )


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each labelled passage's class (0 for the most frequent), for estimators that need numeric labels."""
    labelled = (
        _read_snippets(spark, data_dir)
        .filter(content.is_rated())
        .select("passage", "class_name")
    )
    return (
        CategoryIndex.fit(labelled, ["class_name"])
        .index(labelled)
        .toDF("passage", "class_name", "label")
    )


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent words per class in the cleaned text used to train the classifier."""
    return top_words_per_group(
        _read_snippets(spark, data_dir).filter(content.is_rated()),
        "snippet_text",
        by="class_name",
    )


def content_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's holdout confusion matrix, precision and accuracy for the restored files."""
    return content_classifier.run(spark, _restore_snippet_files(spark, data_dir))


def content_cross_validation_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune bucket count and smoothing by three-fold cross-validation; refit, save and evaluate the best model."""
    return content.cross_validate(
        _read_snippets(spark, data_dir),
        output_folder(spark, "best-content-model", folder),
    )


def content_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each holdout passage, for error analysis."""
    predictions = with_prediction_result(
        content.predict_holdout(_read_snippets(spark, data_dir))
    )
    return predictions.selectExpr(
        "passage", "class_name", "prediction AS predicted", "result"
    )


def content_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and its probability for each passage without a valid label."""
    snippets = _read_snippets(spark, data_dir)
    predictions = content.predict_unrated(snippets, content.fit(snippets))
    return predictions.selectExpr(
        "passage", "snippet_text", "prediction AS predicted", "probability"
    )


def stream_content_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the classifier on the snippet stream and return the published weights per class and hash bucket."""
    folder = output_folder(spark, "content-model", folder)
    weights = content_model(stream_table(spark, data_dir, "snippets"), folder).final()
    return weights.selectExpr(
        "label AS class_name",
        "feature AS bucket",
        "examples",
        "bigint(total) AS term_count",
        "log_prior",
        "log_weight",
    )
