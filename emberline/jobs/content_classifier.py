"""Train an explicit-content classifier on a TSV of labelled passages and evaluate it on a holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.models import content
from emberline.operators.metrics import classification_report
from emberline.sources.files import read_snippets
from emberline.sql import register_text_cleaner


def run(spark: SparkSession, tsv_path: str) -> DataFrame:
    """Return the holdout classification report: ``(class_name, predicted, n, class_precision, accuracy)``.

    Also registers the SQL function ``textCleaner`` in the session, for inspecting the classifier's preprocessed text.
    """
    register_text_cleaner(spark)
    predictions = content.predict_holdout(read_snippets(spark, tsv_path))
    report = classification_report(predictions, content.CLASSES)
    return report.withColumnsRenamed({"label": "class_name", "prediction": "predicted"})


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("content-classifier", __doc__)
    parser.add_argument("tsv_path")
    spark, args = init_job(parser, argv)
    output_report(
        run(spark, args.tsv_path), args.output, order=["class_name", "predicted"]
    )
