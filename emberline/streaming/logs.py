"""Streaming queries over web server logs. Late-arriving lines are never dropped."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit

from emberline.operators import traffic
from emberline.operators.access_log import parse_log, request_hour, parse_requests
from emberline.operators.faults import get_valid_rows, get_rejected_rows
from emberline.operators.ranking import top_per_group
from emberline.sources.batch_table import BatchTable
from emberline.streaming.runner import (
    StreamHandle,
    start_batch_stream,
    start_update_stream,
)
from emberline.workspace import checkpoint

# Maximum number of ID ranges that a micro-batch looks up.
MAX_PRUNING_RANGES = 32


def request_table(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Append deduplicated ``(line_id, line)`` rows to ``folder/requests``, or to ``folder/quarantine`` if invalid.

    A line can be redelivered at any time, so processed IDs never expire. They are stored as bitmaps
    (one bit per ID) in ``folder/seen``, and each batch reads only narrow ranges around its own IDs.
    """
    spark = lines.sparkSession
    requests_table = BatchTable(spark, f"{folder}/requests")
    quarantine_table = BatchTable(spark, f"{folder}/quarantine")
    seen_ids_table = BatchTable(
        spark, f"{folder}/seen", _merge_id_bitmaps, cluster_by="block"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Partial aggregation deduplicates within each task before the shuffle, even under heavy duplication.
        distinct_df = checkpoint(batch_df.distinct())
        new_lines_df = (
            checkpoint(_drop_seen_lines(distinct_df, seen_ids_table.read()))
            if seen_ids_table.has_parts()
            else distinct_df
        )
        parsed_df = parse_log(new_lines_df)
        requests_table.add(get_valid_rows(parsed_df), batch_id)
        quarantine_table.add(
            get_rejected_rows(parsed_df).select("line_id", "line", "fault"), batch_id
        )
        # Record the IDs last, so that retrying an interrupted batch treats the same lines as new.
        seen_ids_table.add(_merge_id_bitmaps(_with_id_bitmap(new_lines_df)), batch_id)

    return StreamHandle(
        start_batch_stream(
            lines.select("line_id", "line"), process_batch, folder, interval
        ),
        requests_table.read,
    )


def _with_id_bitmap(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        "shiftright(line_id, 6) AS block",
        "shiftleft(1L, int(line_id & 63)) AS bits",
    )


def _merge_id_bitmaps(ids: DataFrame) -> DataFrame:
    return ids.groupBy("block").agg(bit_or("bits").alias("bits"))


def _drop_seen_lines(lines: DataFrame, seen_df: DataFrame) -> DataFrame:
    bitmap_df = _with_id_bitmap(lines)
    pruned_seen_df = seen_df.filter(_build_block_range_filter(bitmap_df)).toDF(
        "block", "seen_bits"
    )
    is_new = coalesce("seen_bits", lit(0)).bitwiseAND(col("bits")) == 0
    return (
        bitmap_df.join(pruned_seen_df, "block", "left")
        .filter(is_new)
        .select(*lines.columns)
    )


def _build_block_range_filter(bitmap_df: DataFrame) -> Column:
    """Build a filter for Parquet predicate pushdown that covers the batch's blocks with a few narrow ranges."""
    min_block, max_block = bitmap_df.agg(F.min("block"), F.max("block")).first()
    if min_block is None:
        return lit(False)
    range_bucket = expr(
        f"(block - ({min_block})) div {(max_block - min_block) // MAX_PRUNING_RANGES + 1}"
    )
    ranges = (
        bitmap_df.groupBy(range_bucket).agg(F.min("block"), F.max("block")).collect()
    )
    return reduce(or_, (col("block").between(low, high) for _, low, high in ranges))


def hourly_status_counts(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain traffic aggregates per ``hour_start`` and ``response_code`` in ``folder/hours``.

    Each batch is merged into the aggregates by event-time hour, so no watermark or state store is needed.
    """
    keys = ("hour_start", "response_code")
    hourly_table = BatchTable(
        lines.sparkSession,
        f"{folder}/hours",
        lambda df: traffic.merge_aggregates(df, *keys),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.add(traffic.aggregate_requests(batch_df.dropna(), *keys), batch_id)

    requests_df = parse_requests(lines).select(
        request_hour().alias("hour_start"), "response_code", "content_size"
    )
    query = start_batch_stream(requests_df, process_batch, folder, interval)
    return StreamHandle(query, lambda: traffic.with_bigint_total(hourly_table.read()))


def heavy_clients(
    lines: DataFrame,
    folder: str,
    interval: str | None = None,
    more_than: int = traffic.HEAVY_CLIENT_REQUESTS,
) -> StreamHandle:
    """Maintain ``(ip_address, requests)`` in ``folder/clients`` for addresses exceeding ``more_than`` requests.

    One alert per address is appended to ``folder/alerts``, in the batch where it crosses the threshold.
    """
    spark = lines.sparkSession
    clients_table = BatchTable(
        spark,
        f"{folder}/clients",
        lambda counts_df: _latest_counts(counts_df, "ip_address"),
    )
    alerts_table = BatchTable(spark, f"{folder}/alerts")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        new_clients_df = (
            updates_df.join(clients_table.read(), "ip_address", "left_anti")
            if clients_table.has_parts()
            else updates_df
        )
        # Write alerts first: once the clients are stored, the anti join would exclude them.
        alerts_table.add(new_clients_df.withColumn("batch_id", lit(batch_id)), batch_id)
        clients_table.add(updates_df, batch_id)

    heavy_clients_df = traffic.heavy_clients(
        _running_counts(lines, "ip_address"), more_than
    )
    return StreamHandle(
        start_update_stream(heavy_clients_df, process_batch, folder, interval),
        clients_table.read,
    )


def top_endpoints(
    lines: DataFrame, folder: str, interval: str | None = None, count: int = 10
) -> StreamHandle:
    """Overwrite ``folder/top`` with the top ``(place, endpoint, requests)`` rows after each batch.

    Counts never decrease, so the only candidates are the previous top endpoints and those in the batch.
    """
    top_table = BatchTable(lines.sparkSession, f"{folder}/top")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = traffic.top_endpoints(updates_df, count)
        if top_table.has_parts():
            candidates_df = _latest_counts(
                candidates_df.unionByName(top_table.read().drop("place")), "endpoint"
            )
        ranked_df = top_per_group(
            candidates_df, [], traffic.endpoint_sort_order(), count
        )
        top_table.replace(ranked_df.select("place", "endpoint", "requests"), batch_id)

    return StreamHandle(
        start_update_stream(
            _running_counts(lines, "endpoint"), process_batch, folder, interval
        ),
        top_table.read,
    )


def _running_counts(lines: DataFrame, key: str) -> DataFrame:
    return parse_requests(lines).groupBy(key).agg(F.count("*").alias("requests"))


def _latest_counts(counts_df: DataFrame, key: str) -> DataFrame:
    return counts_df.groupBy(key).agg(F.max("requests").alias("requests"))
