"""Report response sizes, status counts, frequent clients and the top 10 endpoints of a web server log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.operators import traffic
from emberline.operators.access_log import parse_requests
from emberline.operators.frames import union_named_tables
from emberline.sources.files import read_lines


def run(spark: SparkSession, log_path: str) -> DataFrame:
    """Compute ``(report, item, amount)`` in a single pass over the log, skipping malformed lines."""
    requests = parse_requests(read_lines(spark, log_path))
    aggregates = traffic.aggregate_requests_by_each_key(
        requests, ["response_code", "ip_address", "endpoint"]
    )
    sizes = traffic.size_summary(aggregates["response_code"]).toDF("avg", "min", "max")
    statuses = traffic.status_counts(aggregates["response_code"])
    reports = {
        "size": sizes.unpivot([], None, "item", "amount"),
        "status": statuses.selectExpr(
            "string(response_code) AS item", "requests AS amount"
        ),
        "client": traffic.frequent_clients(aggregates["ip_address"]).toDF("item"),
        "endpoint": traffic.top_endpoints(aggregates["endpoint"]).toDF(
            "item", "amount"
        ),
    }
    return union_named_tables(reports, "report")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("traffic-report", __doc__)
    parser.add_argument("log_path")
    spark, args = init_job(parser, argv)
    output_report(
        run(spark, args.log_path),
        args.output,
        order=[desc("report"), desc("amount"), "item"],
    )
