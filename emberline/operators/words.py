"""Word counts. Partial aggregation runs before the shuffle, so frequent words cause no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, explode, lit, regexp_extract

from emberline.functions.text import clean_words, split_words
from emberline.operators.ranking import top_per_group


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return word counts ``(word, n)``, preserving case and punctuation."""
    return _count(lines, split_words(col(column)), by=())


def merge_word_counts(counts: DataFrame) -> DataFrame:
    """Combine the word counts of several batches."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def count_clean_words(
    texts: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Return normalised word counts ``(*by, word, n)``, excluding stop words."""
    return _count(texts, clean_words(column), by)


def top_words_per_group(
    texts: DataFrame, column: str, by: str, k: int = 25
) -> DataFrame:
    """Return ``(by, place, word, n)`` for each group's top ``k`` cleaned words, breaking ties alphabetically."""
    counts = count_clean_words(texts, column, [by])
    return top_per_group(counts, [by], [desc("n"), "word"], k).select(
        by, "place", "word", "n"
    )


def _count(texts: DataFrame, words: Column, by: Sequence[str]) -> DataFrame:
    return (
        texts.select(*by, explode(words).alias("word"))
        .groupBy(*by, "word")
        .agg(count("*").alias("n"))
    )


def format_entries(counts: DataFrame) -> DataFrame:
    """Format each count as a ``(word,n)`` text line, without escaping."""
    return counts.select(
        concat(lit("("), "word", lit(","), col("n").cast("string"), lit(")"))
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse lines from ``format_entries`` into ``(word, n, entry)``, splitting on the last comma."""
    pattern = r"(?s)^\((.*),(\d+)\)\z"
    return lines.select(
        regexp_extract("line", pattern, 1).alias("word"),
        regexp_extract("line", pattern, 2).cast("bigint").alias("n"),
        col("line").alias("entry"),
    )
