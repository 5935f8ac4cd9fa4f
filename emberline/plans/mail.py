"""Spam classification over the archived ``mail_messages (file_name, raw_bytes)`` and ``mail_labels``."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import ingest, spam_filter
from emberline.models import spam
from emberline.operators.mail import (
    audit_manifest,
    join_labels_to_texts,
    extract_mail_texts,
)
from emberline.operators.metrics import with_prediction_result
from emberline.sources.restore import restore_csv, restore_mail_folder
from emberline.sources.tables import read_table, stream_table
from emberline.sql import register_mail_reader, run_sql
from emberline.streaming.classifiers import spam_verdicts
from emberline.workspace import materialize, output_folder


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def _read_manifest_and_texts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mail_labels"), extract_mail_texts(
        _read_messages(spark, data_dir)
    )


def ingest_mail(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each message's decoded body (null if unreadable) to a table and return the table."""
    folder = output_folder(spark, "mail-bodies", folder)
    return ingest.ingest_mail(_read_messages(spark, data_dir), folder)


def sql_read_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each message with the ``readMailMsg`` SQL function."""
    register_mail_reader(spark)
    statement = "SELECT file_name, readMailMsg(raw_bytes) AS msg FROM raw_mail"
    return run_sql(spark, statement, raw_mail=_read_messages(spark, data_dir))


def labelled_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each manifest row to its message text, where available."""
    return join_labels_to_texts(*_read_manifest_and_texts(spark, data_dir))


def mail_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file name yields a valid training example, with the reason if it does not."""
    return audit_manifest(*_read_manifest_and_texts(spark, data_dir))


def spam_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix, precision and accuracy for the restored manifest and mail folder."""
    manifest = read_table(spark, data_dir, "mail_labels").select("label", "file_name")
    manifest_path = restore_csv(manifest, sep=" ", header=False)
    mail_folder = restore_mail_folder(_read_messages(spark, data_dir))
    return spam_filter.run(spark, manifest_path, mail_folder)


def spam_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each holdout message, for error analysis."""
    predictions = with_prediction_result(
        spam.predict_holdout(*_read_manifest_and_texts(spark, data_dir))
    )
    return predictions.select("file_name", "label", "prediction", "result")


def spam_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detected spam and false positives on the holdout set at each decision threshold."""
    curve = spam.evaluate_holdout_thresholds(*_read_manifest_and_texts(spark, data_dir))
    return curve.withColumnRenamed("precision", "spam_precision")


def spam_model_weights(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the spam model on all labelled mail, save it, and return its weights per label and hash bucket."""
    folder = output_folder(spark, "spam-model", folder)
    model = spam.fit(*_read_manifest_and_texts(spark, data_dir)).save(folder)
    return model.weights.selectExpr(
        "label",
        "feature AS bucket",
        "bigint(total) AS term_count",
        "log_prior",
        "log_weight",
    )


def spam_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label and its log score for each unlabelled message."""
    manifest, texts = _read_manifest_and_texts(spark, data_dir)
    texts = materialize(texts)
    predictions = spam.score_unlabelled(manifest, texts, spam.fit(manifest, texts))
    return predictions.select("file_name", "prediction", "score")


def stream_spam_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save the spam model, then score the message stream with it and return the predictions."""
    folder = output_folder(spark, "spam-stream", folder)
    spam.fit(*_read_manifest_and_texts(spark, data_dir)).save(f"{folder}/model")
    messages = stream_table(spark, data_dir, "mail_messages")
    return spam_verdicts(messages, folder, model_path=f"{folder}/model").final()
