"""Count the words in the *.txt files of a folder and save the counts as text in a new run folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from emberline.jobs.command import init_job, build_job_parser
from emberline.operators.words import count_words, format_entries
from emberline.sources.folders import read_text_folder
from emberline.sources.sinks import write_run


def run(spark: SparkSession, input_folder: str, output_folder: str) -> str:
    """Write ``(word,n)`` lines under ``output_folder/run/<uuid>/txt`` and return that folder."""
    counts = count_words(read_text_folder(spark, input_folder))
    folder = write_run(format_entries(counts), output_folder)
    print(f"Word counts are in {folder}")
    return folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("word-count", __doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    spark, args = init_job(parser, argv)
    run(spark, args.input_folder, args.output_folder)
