"""Traffic reports.

Requests are first aggregated per key into the number of ``requests`` and their ``total_size``,
``min_size`` and ``max_size``. Partial aggregation runs before the shuffle, so a client with a third of
all requests costs one row per task. The aggregates are mergeable, and every report is derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from emberline.operators.ranking import rank_all
from emberline.workspace import materialize

# Request counts above which a client is considered frequent or heavy.
FREQUENT_CLIENT_REQUESTS = 10
HEAVY_CLIENT_REQUESTS = 250


def aggregate_requests(requests: DataFrame, *keys: str) -> DataFrame:
    """Aggregate request counts and sizes per key. The total size is a decimal to avoid overflow."""
    return requests.groupBy(*keys).agg(*_request_agg_exprs())


def aggregate_requests_by_each_key(
    requests: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Aggregate requests by each key column separately, in a single pass. Key columns must be non-null."""
    aggregates = materialize(
        requests.groupingSets([[key] for key in keys], *keys).agg(*_request_agg_exprs())
    )
    return {
        key: aggregates.filter(col(key).isNotNull()).drop(*set(keys) - {key})
        for key in keys
    }


def _request_agg_exprs() -> list[Column]:
    size = col("content_size")
    return [
        count("*").alias("requests"),
        F.sum(size.cast("decimal(38,0)")).alias("total_size"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    ]


def merge_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates by key."""
    return aggregates.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.sum("total_size").alias("total_size"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
    )


def with_bigint_total(aggregates: DataFrame) -> DataFrame:
    """Cast ``total_size`` to bigint, yielding null on overflow."""
    return aggregates.withColumn("total_size", col("total_size").try_cast("bigint"))


def size_summary(aggregates: DataFrame) -> DataFrame:
    """Return one row ``(avg_size, min_size, max_size)`` in whole bytes; the average is rounded down."""
    return merge_aggregates(aggregates).selectExpr(
        "total_size div requests AS avg_size", "min_size", "max_size"
    )


def size_stats(aggregates: DataFrame) -> DataFrame:
    """Return one row ``(avg_size, max_size, min_size, sum_size)`` with the unrounded average."""
    return merge_aggregates(aggregates).select(
        (col("total_size").cast("double") / col("requests")).alias("avg_size"),
        "max_size",
        "min_size",
        col("total_size").try_cast("bigint").alias("sum_size"),
    )


def status_counts(by_status: DataFrame, limit: int = 100) -> DataFrame:
    """Return ``(response_code, requests)`` for the ``limit`` lowest status codes."""
    return (
        by_status.select("response_code", "requests")
        .orderBy("response_code")
        .limit(limit)
    )


def method_counts(by_method: DataFrame) -> DataFrame:
    """Return ``(method, requests)`` for every HTTP method."""
    return by_method.select("method", "requests")


def heavy_clients(
    by_client: DataFrame, more_than: int = HEAVY_CLIENT_REQUESTS
) -> DataFrame:
    """Return ``(ip_address, requests)`` for every IP address with more than ``more_than`` requests."""
    return by_client.filter(col("requests") > more_than).select(
        "ip_address", "requests"
    )


def frequent_clients(
    by_client: DataFrame, more_than: int = FREQUENT_CLIENT_REQUESTS, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` ``ip_address`` values, in sort order, with more than ``more_than`` requests."""
    return (
        heavy_clients(by_client, more_than)
        .select("ip_address")
        .orderBy("ip_address")
        .limit(limit)
    )


def top_endpoints(by_endpoint: DataFrame, limit: int = 10) -> DataFrame:
    """Return ``(endpoint, requests)`` for the most requested endpoints, breaking ties by ascending endpoint."""
    return (
        by_endpoint.select("endpoint", "requests")
        .orderBy(*endpoint_sort_order())
        .limit(limit)
    )


def rank_endpoints(by_endpoint: DataFrame) -> DataFrame:
    """Return ``(endpoint, requests, place)`` for every endpoint, ranked in the same order as ``top_endpoints``."""
    return rank_all(by_endpoint.select("endpoint", "requests"), endpoint_sort_order())


def endpoint_sort_order() -> list[Column]:
    """Return the sort order for endpoints: request count descending, then endpoint ascending."""
    return [desc("requests"), asc("endpoint")]
