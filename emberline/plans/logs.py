"""Traffic analysis over the archived web server log, ``access_log (line_id, web_host, shipped_at, line)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, try_sum

from emberline.jobs import ingest, log_sessions, traffic_report, usage_report
from emberline.jobs.merge import DailyTraffic, backfill
from emberline.operators import sketches, traffic
from emberline.operators.access_log import (
    FIELDS,
    TEXT_FIELDS,
    count_parse_errors,
    parse_log,
    request_day,
    parse_requests,
)
from emberline.operators.visits import SESSION_TIMEOUT_SECONDS
from emberline.sources.restore import restore_lines
from emberline.sources.sinks import export
from emberline.sources.tables import read_table, stream_table
from emberline.streaming import logs as streams
from emberline.workspace import output_folder


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(_read_log_lines(spark, data_dir).select("line_id", "line"))


def _aggregate_requests(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return traffic.aggregate_requests(_read_requests(spark, data_dir), *keys)


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "access_log")


def ingest_access_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the log to a typed request table, quarantine invalid lines, and return the table."""
    folder = output_folder(spark, "requests", folder)
    lines = _read_log_lines(spark, data_dir).select("line_id", "line")
    return ingest.ingest_access_log(lines, folder).table


def valid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable lines unchanged, for tools that need a clean raw log."""
    return (
        parse_log(_read_log_lines(spark, data_dir))
        .filter(col("fault").isNull())
        .select("line_id", "line")
    )


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 requests in load order as a deterministic sample."""
    return _read_requests(spark, data_dir).orderBy("line_id").limit(15)


def log_sessions_job(
    spark: SparkSession,
    data_dir: str,
    longest_gap: int = SESSION_TIMEOUT_SECONDS,
    folder: str | None = None,
) -> DataFrame:
    """Write and return each client's sessions, with their times, counts, and entry and exit endpoints."""
    return log_sessions.run(
        _read_log_lines(spark, data_dir),
        output_folder(spark, "visits", folder),
        longest_gap,
    )


def log_parse_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines excluded from all reports, by web server and parse error."""
    return count_parse_errors(_read_log_lines(spark, data_dir), by="web_host")


def log_traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response sizes, status codes, frequent clients and top endpoints from the restored log files."""
    return traffic_report.run(spark, restore_lines(_read_log_lines(spark, data_dir)))


def log_usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response sizes, HTTP methods, top endpoints and heavy clients from the restored log files."""
    return usage_report.run(spark, restore_lines(_read_log_lines(spark, data_dir)))


def log_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum response size in whole bytes."""
    return traffic.size_summary(_aggregate_requests(spark, data_dir))


def log_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact average, minimum, maximum and sum of the response sizes."""
    return traffic.size_stats(_aggregate_requests(spark, data_dir))


def log_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code, limited to the 100 lowest codes."""
    return traffic.status_counts(_aggregate_requests(spark, data_dir, "response_code"))


def log_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP method."""
    return traffic.method_counts(_aggregate_requests(spark, data_dir, "method"))


def log_frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 IP addresses, in sort order, with more than 10 requests."""
    return traffic.frequent_clients(_aggregate_requests(spark, data_dir, "ip_address"))


def log_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all IP addresses with more than 250 requests."""
    return traffic.heavy_clients(_aggregate_requests(spark, data_dir, "ip_address"))


def log_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested endpoints."""
    return traffic.top_endpoints(_aggregate_requests(spark, data_dir, "endpoint"))


def log_endpoint_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every endpoint with its request count and rank."""
    return traffic.rank_endpoints(_aggregate_requests(spark, data_dir, "endpoint"))


def export_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all requests in four formats, and return control totals per status from each format's files."""
    folder = output_folder(spark, "request-export", folder)
    exported = export(_read_requests(spark, data_dir).select(*FIELDS), folder)
    return exported.groupBy("format", "response_code").agg(
        count("*").alias("requests"),
        try_sum("content_size").alias("total_size"),
        F.sum(length(concat(*TEXT_FIELDS))).alias("text_length"),
    )


def log_daily_rollup_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the daily per-endpoint traffic rollup in ``shipped_at`` order and return it."""
    folder = output_folder(spark, "daily-traffic", folder)
    rollup = DailyTraffic(spark, folder)
    backfill(rollup, _read_log_lines(spark, data_dir), arrival="shipped_at")
    print(
        f"Left out {rollup.lines_left_out()} lines that are no request or have no valid time"
    )
    return rollup.read()


def approx_frequent_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which endpoints receive more than 0.1% of all requests, without counting every endpoint."""
    frequent_endpoints = sketches.frequent_values(
        _read_requests(spark, data_dir), "endpoint", share=0.001
    )
    return frequent_endpoints.toDF("endpoint", "estimate", "total_requests")


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and approximate number of distinct IP addresses per UTC day."""
    requests = _read_requests(spark, data_dir).withColumn("day", request_day())
    return (
        sketches.approx_distinct(requests, "day", "ip_address")
        .toDF("day", "requests", "clients")
        .dropna()
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 response sizes per status code."""
    quantiles = sketches.approx_quantiles(
        _read_requests(spark, data_dir),
        "response_code",
        "content_size",
        (50, 90, 99),
        out_of=100,
        rank_error=0.001,
    )
    return quantiles.toDF("response_code", "percent", "requests", "content_size")


def stream_access_log_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the log into a deduplicated request table and return the table."""
    folder = output_folder(spark, "request-stream", folder)
    return streams.request_table(_stream(spark, data_dir), folder).final()


def stream_hourly_status_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the log and return request counts and total bytes per UTC hour and status code."""
    folder = output_folder(spark, "hourly-status", folder)
    hourly_counts = streams.hourly_status_counts(
        _stream(spark, data_dir), folder
    ).final()
    return hourly_counts.select("hour_start", "response_code", "requests", "total_size")


def stream_heavy_clients(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the log and return the IP addresses flagged as heavy clients, with their final request counts."""
    folder = output_folder(spark, "heavy-clients", folder)
    return streams.heavy_clients(_stream(spark, data_dir), folder).final()


def stream_top_endpoints(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the log and return the final snapshot of the top 10 endpoints."""
    folder = output_folder(spark, "top-endpoints", folder)
    return streams.top_endpoints(_stream(spark, data_dir), folder).final()
