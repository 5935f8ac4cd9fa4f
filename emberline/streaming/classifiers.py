"""Streaming inference and incremental training for the classifiers."""

from pyspark.sql import DataFrame

from emberline.models import content, spam
from emberline.operators.mail import extract_mail_texts
from emberline.operators.naive_bayes import (
    NaiveBayesModel,
    count_features,
    merge_counts,
)
from emberline.sources.batch_table import BatchTable
from emberline.streaming.runner import StreamHandle, start_batch_stream, start


def spam_verdicts(
    messages: DataFrame, folder: str, interval: str | None = None, *, model_path: str
) -> StreamHandle:
    """Classify each incoming message and append ``(file_name, verdict)`` to the Parquet table ``folder/verdicts``.

    The spam model at ``model_path`` is loaded once, when the stream starts.
    """
    spark = messages.sparkSession
    predictions_df = spam.classify_messages(
        extract_mail_texts(messages), NaiveBayesModel.load(spark, model_path)
    )
    path = f"{folder}/verdicts"
    query = start(
        spark,
        predictions_df.writeStream.format("parquet").option("path", path),
        folder,
        interval,
    )
    return StreamHandle(
        query, lambda: spark.read.schema(predictions_df.schema).parquet(path)
    )


def content_model(
    snippets: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Update the content classifier's weights in ``folder/model`` after each micro-batch of labeled snippets.

    ``NaiveBayesModel(result.read())`` is ready for inference and equals a batch fit on all snippets seen so far.
    """
    spark = snippets.sparkSession
    counts_table = BatchTable(spark, f"{folder}/counts", merge_counts)
    model_table = BatchTable(spark, f"{folder}/model")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(count_features(content.examples(batch_df)), batch_id)
        model_table.replace(content.from_counts(counts_table.read()).weights, batch_id)

    return StreamHandle(
        start_batch_stream(snippets, process_batch, folder, interval), model_table.read
    )
