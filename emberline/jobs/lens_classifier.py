"""Train a lens classifier on semicolon-delimited eye exam records and evaluate it on the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.models.lens import LensClassifier
from emberline.operators.metrics import accuracy_and_weighted_f1, with_prediction_result
from emberline.sources.files import read_csv

# Feature values for the example prediction printed on every run.
SAMPLE_FINDINGS = (1, 0, 0, 1, 0, 1, 0, 0, 1)


def run(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return the id columns, ``label``, ``prediction``, ``result`` and overall ``accuracy`` for each valid exam.

    Rows with a null label, or with a missing or negative feature, are excluded.
    """
    classifier = LensClassifier(read_csv(spark, csv_path, sep=";"))
    print(
        f"Findings {SAMPLE_FINDINGS} call for lens {classifier.predict_one(SAMPLE_FINDINGS)}"
    )
    accuracy = (
        accuracy_and_weighted_f1(classifier.judged_cases(), weight="copies")
        .first()
        .accuracy
    )
    predictions = with_prediction_result(
        classifier.predicted_samples().dropna(subset="label").drop("probability")
    )
    return predictions.withColumn("accuracy", lit(accuracy).cast("double"))


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("lens-classifier", __doc__)
    parser.add_argument("csv_path")
    spark, args = init_job(parser, argv)
    output_report(run(spark, args.csv_path), args.output)
