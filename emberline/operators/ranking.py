"""Distributed ranking that avoids shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from emberline.workspace import checkpoint, materialize

POSITION_COLUMN = "_position"


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the per-group limit within each task before the shuffle, so skewed groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``. ``order_by`` must not produce ties.

    Rows are sorted across multiple partitions, then offset by the row count of the preceding partitions.
    """
    sorted_df = df.orderBy(*group, *order_by).withColumns(
        {
            "_partition": spark_partition_id(),
            POSITION_COLUMN: monotonically_increasing_id(),
        }
    )
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    return add_global_row_number(checkpoint(sorted_df), ["_partition"], "place", group)


def add_global_row_number(
    df: DataFrame, block_columns: Sequence[str], out: str, group: Sequence[str] = ()
) -> DataFrame:
    """Convert a ``POSITION_COLUMN`` that is consecutive within each block to a 1-based row number across blocks.

    Blocks are ordered by ``block_columns``, which are dropped from the output. The cumulative sum runs
    over one row per block, and the input rows are not shuffled if that summary is small enough to broadcast.
    """
    join_keys = [*group, *block_columns]
    block_stats_df = df.groupBy(*join_keys).agg(
        F.max(POSITION_COLUMN).alias("last"), count("*").alias("size")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group).orderBy(*block_columns)
    )
    offsets_df = materialize(
        block_stats_df.select(
            *join_keys, (cumulative_count - col("last")).alias("_shift")
        )
    )
    output_columns = [
        name for name in df.columns if name not in (*block_columns, POSITION_COLUMN)
    ]
    return df.join(offsets_df, join_keys).select(
        *output_columns, (col(POSITION_COLUMN) + col("_shift")).alias(out)
    )
