"""Count the words in the *.txt files of a folder and export the counts as CSV, JSON, Parquet and Avro."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from emberline.jobs.command import init_job, output_report, build_job_parser
from emberline.operators.words import count_words
from emberline.sources.folders import read_text_folder
from emberline.sources.sinks import export


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    single_file: bool = False,
) -> DataFrame:
    """Write ``(value, count)`` to ``output_folder/<format>`` and return the rows read back from each format."""
    counts = count_words(read_text_folder(spark, input_folder))
    return export(counts.toDF("value", "count"), output_folder, single_file=single_file)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("word-export", __doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--single-file", action="store_true", help="write one file per format"
    )
    spark, args = init_job(parser, argv)
    exported = run(spark, args.input_folder, args.output_folder, args.single_file)
    output_report(
        exported.filter(col("format") == "parquet").drop("format"),
        order=[desc("count")],
    )
