"""Streaming purchase statistics over JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from emberline.operators.faults import get_valid_rows, get_rejected_rows
from emberline.operators.purchases import (
    merge_order_stats,
    order_stats,
    parse_purchases,
)
from emberline.sources.batch_table import BatchTable
from emberline.streaming.runner import StreamHandle, start_batch_stream
from emberline.workspace import checkpoint


def purchase_stats(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain ``order_stats`` in ``folder/stats`` and append invalid lines to ``folder/quarantine``."""
    spark = lines.sparkSession
    stats_table = BatchTable(spark, f"{folder}/stats", merge_order_stats)
    quarantine_table = BatchTable(spark, f"{folder}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        stats_table.add(order_stats(get_valid_rows(parsed_df)), batch_id)
        quarantine_table.add(
            get_rejected_rows(parsed_df).select(*lines.columns, "fault"), batch_id
        )

    orders_df = parse_purchases(lines).withColumn(
        "line", when(col("fault").isNotNull(), col("line"))
    )
    return StreamHandle(
        start_batch_stream(orders_df, process_batch, folder, interval), stats_table.read
    )
