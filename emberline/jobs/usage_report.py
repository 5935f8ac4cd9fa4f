"""Report HTTP methods, the top 25 endpoints, heavy clients and response size statistics of a web server log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from emberline.jobs.command import init_job, output_report, preview, build_report_parser
from emberline.operators import traffic
from emberline.operators.access_log import parse_requests
from emberline.operators.frames import union_named_tables
from emberline.sources.files import read_lines

_SIZES_AS_ROWS = """stack(4,
    'min', min_size, NULL,
    'max', max_size, NULL,
    'sum', sum_size, NULL,
    'avg', NULL, avg_size) AS (item, amount, mean)"""


def run(spark: SparkSession, log_path: str) -> DataFrame:
    """Compute ``(report, item, amount, mean)`` in a single pass over the log, skipping malformed lines."""
    requests = parse_requests(read_lines(spark, log_path))
    preview(requests, 15)
    aggregates = traffic.aggregate_requests_by_each_key(
        requests, ["method", "endpoint", "ip_address"]
    )
    reports = {
        "size": traffic.size_stats(aggregates["method"]).selectExpr(_SIZES_AS_ROWS),
        "method": traffic.method_counts(aggregates["method"]).toDF("item", "amount"),
        "endpoint": traffic.top_endpoints(aggregates["endpoint"], 25).toDF(
            "item", "amount"
        ),
        "client": traffic.heavy_clients(aggregates["ip_address"]).toDF(
            "item", "amount"
        ),
    }
    return union_named_tables(reports, "report")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("usage-report", __doc__)
    parser.add_argument("log_path")
    spark, args = init_job(parser, argv)
    output_report(
        run(spark, args.log_path),
        args.output,
        order=[desc("report"), desc("amount"), "item"],
    )
