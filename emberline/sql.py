"""Spark SQL helpers for registering the library's text functions and querying DataFrames as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.html_text import html_to_text_sql
from emberline.functions.mime import mail_body_udf
from emberline.functions.text import clean_text_sql


def register_text_cleaner(spark: SparkSession) -> None:
    """Register ``textCleaner(text)``. It expands to built-in expressions and needs no Python worker."""
    _create_temp_function(spark, "textCleaner(text STRING)", clean_text_sql("text"))


def register_mail_reader(spark: SparkSession) -> None:
    """Register ``readMailMsg(bytes)`` and the functions it composes, ``mailBody(bytes)`` and ``htmlToText(html)``."""
    spark.udf.register("mailBody", mail_body_udf())
    _create_temp_function(spark, "htmlToText(html STRING)", html_to_text_sql("html"))
    _create_temp_function(
        spark, "readMailMsg(message BINARY)", "htmlToText(mailBody(message))"
    )


def register_functions(spark: SparkSession) -> None:
    """Register all of the library's SQL functions in the session."""
    register_text_cleaner(spark)
    register_mail_reader(spark)


def run_sql(spark: SparkSession, statement: str, /, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword argument, then run the statement."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _create_temp_function(spark: SparkSession, signature: str, expression: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {expression}"
    )
