"""Sessionize requests without shuffling all of a client's requests to a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    struct,
    timestamp_seconds,
    when,
)

from emberline.operators.access_log import epoch_seconds
from emberline.workspace import materialize

SESSION_TIMEOUT_SECONDS = 1800


def sessionize_requests(
    requests: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return ``(ip_address, started_at, ended_at, requests, endpoints, entry_endpoint, exit_endpoint)`` per session.

    A session ends when an IP address is inactive for more than ``timeout_seconds``. Requests are ordered by
    event time and then by ``line_id``; those without a valid timestamp are dropped.

    Time is bucketed into slots too short to contain a session break. Requests are pre-aggregated per slot
    before the shuffle, so the window functions process only one row per slot.
    """
    if timeout_seconds < 0:
        raise ValueError(f"The longest gap cannot be {timeout_seconds} seconds")
    events = requests.select(
        "ip_address", "endpoint", "line_id", epoch_seconds().alias("second")
    )
    request = struct("second", "line_id", "endpoint")
    slot = floor(col("second") / (timeout_seconds + 1)).alias("slot")
    aggregates = events.groupBy("ip_address", slot, "endpoint").agg(
        count("*").alias("requests"),
        F.min(request).alias("first"),
        F.max(request).alias("last"),
    )
    valid_aggregates = materialize(aggregates).dropna(subset="slot")

    window = Window.partitionBy("ip_address").orderBy("slot")
    slot_bounds = valid_aggregates.groupBy("ip_address", "slot").agg(
        F.min("first.second").alias("start"), F.max("last.second").alias("end")
    )
    is_same_session = col("start") - lag("end").over(window) <= timeout_seconds
    with_starts = slot_bounds.withColumn(
        "opening", when(is_same_session, None).otherwise(col("slot"))
    )
    session_ids = materialize(
        with_starts.select(
            "ip_address", "slot", F.max("opening").over(window).alias("visit")
        )
    )

    agg_exprs = [
        F.sum("requests").alias("requests"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    sessionized = valid_aggregates.join(session_ids, ["ip_address", "slot"])
    per_endpoint = sessionized.groupBy("ip_address", "visit", "endpoint").agg(
        *agg_exprs
    )
    sessions = per_endpoint.groupBy("ip_address", "visit").agg(
        *agg_exprs, count("*").alias("endpoints")
    )
    return sessions.select(
        "ip_address",
        timestamp_seconds("first.second").alias("started_at"),
        timestamp_seconds("last.second").alias("ended_at"),
        "requests",
        "endpoints",
        col("first.endpoint").alias("entry_endpoint"),
        col("last.endpoint").alias("exit_endpoint"),
    )
