"""Text preprocessing queries over the archived ``documents (doc_id, text, lang)`` and ``pages (page_id, html)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, explode_outer, inline

from emberline.functions import html_text, text
from emberline.models.content import NUM_FEATURES
from emberline.operators.features import hash_terms
from emberline.operators.sketches import approx_distinct
from emberline.sources.tables import read_table
from emberline.sql import register_text_cleaner, run_sql


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and remove punctuation, single-character words and stop words."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", text.clean_text("text").alias("cleaned")
    )


def sql_text_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters per language before and after ``textCleaner``, which is designed for English."""
    register_text_cleaner(spark)
    statement = """
        SELECT lang, count(*) AS documents, sum(length(text)) AS characters, sum(length(cleaned)) AS kept
        FROM (SELECT lang, text, textCleaner(text) AS cleaned FROM raw_documents)
        GROUP BY lang
    """
    return run_sql(
        spark, statement, raw_documents=read_table(spark, data_dir, "documents")
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into the lowercase tokens used by the classifiers."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", text.tokenize(col("text")).alias("words")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and hash bucket, omitting empty buckets."""
    vectors_df = hash_terms(
        read_table(spark, data_dir, "documents"), "text", NUM_FEATURES
    )
    entries_df = vectors_df.select("doc_id", inline("features.entries"))
    return entries_df.select(
        "doc_id", col("index").alias("bucket"), col("value").cast("bigint").alias("n")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct token counts per language, to help choose the hash bucket count."""
    token_col = explode_outer(array_remove(text.tokenize(col("text")), "")).alias(
        "token"
    )
    tokens_df = read_table(spark, data_dir, "documents").select("lang", token_col)
    return approx_distinct(tokens_df, "lang", "token").toDF(
        "lang", "tokens", "vocabulary"
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each HTML page."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", html_text.html_to_text("html").alias("text")
    )
