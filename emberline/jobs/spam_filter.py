"""Train a spam filter from a label manifest and a folder of raw mail, and evaluate it on a holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.models import spam
from emberline.operators.mail import extract_mail_texts
from emberline.operators.metrics import classification_report
from emberline.sources.files import read_mail_manifest
from emberline.sources.folders import read_named_files


def run(spark: SparkSession, manifest_path: str, mail_folder: str) -> DataFrame:
    """Return the holdout classification report as ``(label, prediction, n, class_precision, accuracy)``.

    Only files with a valid label are read. Missing, unreadable and empty messages are skipped.
    """
    manifest = read_mail_manifest(spark, manifest_path)
    texts = extract_mail_texts(
        read_named_files(spam.get_labelled_files(manifest), mail_folder)
    )
    return classification_report(spam.predict_holdout(manifest, texts), spam.CLASSES)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("spam-filter", __doc__)
    parser.add_argument("manifest_path")
    parser.add_argument("mail_folder")
    spark, args = init_job(parser, argv)
    report = run(spark, args.manifest_path, args.mail_folder)
    output_report(report, args.output, order=["label", "prediction"])
