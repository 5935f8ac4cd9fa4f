"""Word count queries over the archived text files in ``text_lines (file_path, line)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from emberline.functions import text
from emberline.jobs import word_count as count_job
from emberline.jobs import word_export as export_job
from emberline.operators.words import count_clean_words, count_words, parse_entries
from emberline.sources.files import read_lines
from emberline.sources.folders import read_text_folder
from emberline.sources.restore import restore_text_folder
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.words import word_counts
from emberline.workspace import output_folder


def _filter_top_level_txt(text_lines: DataFrame) -> DataFrame:
    return text_lines.filter(
        col("file_path").endswith(".txt") & ~col("file_path").contains("/")
    )


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_top_level_txt(read_table(spark, data_dir, "text_lines"))


def _restore_text_files(spark: SparkSession, data_dir: str) -> str:
    return restore_text_folder(read_table(spark, data_dir, "text_lines"))


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input of the word count jobs: the lines of the folder's top-level ``*.txt`` files."""
    return read_text_folder(spark, _restore_text_files(spark, data_dir))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the lines of all files into one row per word, with its line ID and position in the line."""
    exploded_words = posexplode(text.split_words(col("line"))).alias("position", "word")
    return read_table(spark, data_dir, "text_lines").select("line_id", exploded_words)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all files, reading directly from the archive."""
    return count_words(read_table(spark, data_dir, "text_lines"))


def clean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences after lowercasing and removing punctuation and stop words."""
    return count_clean_words(_read_text_lines(spark, data_dir))


def word_count_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the word count job on the restored folder and read its ``(word,n)`` lines back."""
    folder = output_folder(spark, "word-count", folder)
    output_path = count_job.run(spark, _restore_text_files(spark, data_dir), folder)
    return parse_entries(read_lines(spark, output_path))


def word_count_export_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the export job on the restored folder and read the counts back from all four formats."""
    folder = output_folder(spark, "word-export", folder)
    exported_df = export_job.run(spark, _restore_text_files(spark, data_dir), folder)
    return exported_df.toDF("format", "word", "n")


def stream_word_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the archive as a stream and return the final stored word counts."""
    folder = output_folder(spark, "word-stream", folder)
    lines_df = _filter_top_level_txt(stream_table(spark, data_dir, "text_lines"))
    return word_counts(lines_df, folder).final()
