"""Extract text from raw mail ``(file_name, raw_bytes)`` and join it to its manifest ``(file_name, label)``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from emberline.functions.fields import parse_decimal
from emberline.functions.html_text import html_to_text
from emberline.functions.mime import mail_body_udf
from emberline.operators.frames import with_column_evaluated_once

SPAM, NOT_SPAM = 0, 1


def extract_mail_bodies(messages_df: DataFrame) -> DataFrame:
    """Decode messages into ``(file_name, body)``, preserving markup. The body is null for unreadable messages."""
    return messages_df.select("file_name", mail_body_udf()("raw_bytes").alias("body"))


def extract_mail_texts(messages_df: DataFrame) -> DataFrame:
    """Return ``(file_name, readable, msg)``, where ``msg`` is the body without markup, or empty if unreadable."""
    texts_df = with_column_evaluated_once(
        extract_mail_bodies(messages_df), "msg", html_to_text("body")
    )
    return texts_df.select(
        "file_name", col("body").isNotNull().alias("readable"), "msg"
    )


def join_labels_to_texts(manifest_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join the manifest to the non-empty texts from ``extract_mail_texts``, returning ``(file_name, label, msg)``.

    Non-numeric labels become null. Messages are decoded before the join, so each is decoded once however
    often it is listed, and attachments are never shuffled. The merge hint prevents a broadcast, because
    Spark underestimates the size of texts read from a directory by counting only their file names.
    """
    non_empty_df = texts_df.filter(col("msg") != "").hint("merge")
    return (
        cast_labels_to_numeric(manifest_df)
        .join(non_empty_df, "file_name")
        .select("file_name", "label", "msg")
    )


def cast_labels_to_numeric(manifest_df: DataFrame) -> DataFrame:
    """Parse the manifest labels as numbers, so that ``1`` and ``1.0`` compare equal."""
    return manifest_df.select("file_name", parse_decimal(col("label")).alias("label"))


def audit_manifest(manifest_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return ``(file_name, listed, status)`` for every file in either input. Valid examples have status ``ok``."""
    manifest_summary_df = (
        cast_labels_to_numeric(manifest_df.filter(col("file_name").isNotNull()))
        .groupBy("file_name")
        .agg(
            count("*").alias("listed"),
            (count_if(col("label") == SPAM) > 0).alias("as_spam"),
            (count_if(col("label") == NOT_SPAM) > 0).alias("as_not_spam"),
        )
    )
    files_df = texts_df.select(
        "file_name", "readable", (col("msg") == "").alias("is_empty")
    )
    status = (
        when(col("readable").isNull(), "missing")
        .when(~col("readable"), "unreadable")
        .when(col("is_empty"), "empty")
        .when(col("listed").isNull(), "unlisted")
        .when(~col("as_spam") & ~col("as_not_spam"), "bad_label")
        .when(col("as_spam") & col("as_not_spam"), "conflict")
        .otherwise("ok")
    )
    return manifest_summary_df.join(files_df, "file_name", "full").select(
        "file_name", coalesce("listed", lit(0)).alias("listed"), status.alias("status")
    )
