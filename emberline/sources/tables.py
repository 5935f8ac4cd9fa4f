"""Readers for the raw input archive: a folder with one Parquet table, ``<name>.parquet``, per input type."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberline.filesystem import SharedPath

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 1 << 20
# Approximate micro-batch size limit when a stream processes a large backlog.
MAX_BATCH_BYTES = 64 << 30
# Streaming sources use explicit schemas so that a stream can start before its first file arrives.
STREAM_SCHEMAS = {
    "text_lines": "line_id bigint, file_path string, line string",
    "access_log": "line_id bigint, line string",
    "purchase_lines": "line_id bigint, line string",
    "snippets": "passage string, snippet_text string, class_name string",
    "mail_messages": "file_name string, raw_bytes binary",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an archived table, repartitioning it if it has too few splits to use the available cores.

    Set ``spread=False`` to skip repartitioning when rows are cheaper to process than to shuffle.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return _repartition_for_parallelism(df, like=df) if spread else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived table as a file stream, including files added later."""
    static_df = spark.read.schema(STREAM_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
    reader = spark.readStream.schema(static_df.schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file stream source only accepts a single file via a glob pattern, so wrap the name in braces.
    return _repartition_for_parallelism(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), like=static_df
    )


def _repartition_for_parallelism(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition ``df`` if that gives at least twice the scan parallelism of ``like``. Large tables are skipped."""
    spark = like.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = like.rdd.getNumPartitions()
    if num_splits > num_cores or len(files := like.inputFiles()) > num_cores:
        return df
    # Parquet is split at row group boundaries, so any splits beyond the row group count are empty.
    row_group_sizes = [
        size
        for file in files
        for size in SharedPath(spark, unquote(file)).row_group_sizes()
    ]
    effective_parallelism = max(1, min(len(row_group_sizes), num_splits))
    target_partitions = min(num_cores, sum(row_group_sizes) // MIN_TASK_BYTES)
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * effective_parallelism
        else df
    )


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split a table for replay into ``num_batches`` equal-width ranges of the ID or time column ``order_col``."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [df]
    batches, remaining_df = [], df
    for batch_number in range(1, num_batches):
        is_in_batch = col(order_col) <= lit(
            min_value + (max_value - min_value) * batch_number // num_batches
        )
        batches.append(remaining_df.filter(is_in_batch))
        remaining_df = remaining_df.filter(~is_in_batch)
    return [*batches, remaining_df]
