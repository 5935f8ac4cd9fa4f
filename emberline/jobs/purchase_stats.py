"""Report the count and min/max total of JSON orders by product category, payment type and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from emberline.jobs.command import init_job, output_report, preview, build_report_parser
from emberline.jobs.order_sql import register_orders
from emberline.operators.purchases import order_stats, parse_purchases
from emberline.sources.files import read_lines


def run(spark: SparkSession, json_path: str) -> DataFrame:
    """Return order statistics and register the orders, with all their fields, as the temp view ``buyings``.

    A malformed line is counted as an all-null order so that it is visible in the report.
    """
    preview(register_orders(spark, json_path), 5)
    return order_stats(parse_purchases(read_lines(spark, json_path)))


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("purchase-stats", __doc__)
    parser.add_argument("json_path")
    spark, args = init_job(parser, argv)
    output_report(run(spark, args.json_path), args.output, order=[desc("num_orders")])
