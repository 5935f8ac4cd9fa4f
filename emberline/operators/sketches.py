"""Single-pass approximate aggregations whose memory use and shuffle size do not grow with cardinality."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from emberline.workspace import checkpoint

# A group's per-task sketches are merged in this many buckets, so no single task receives them all.
NUM_HASH_BUCKETS = 32
# Relative standard error of each bucket's distinct count. The error of their sum is about 0.4%.
_BUCKET_RELATIVE_ERROR = 0.025


def approx_distinct(df: DataFrame, by: str, column: str) -> DataFrame:
    """Return ``(by, n, distinct)``: the exact non-null count and approximate distinct count per group.

    Values are hashed into disjoint buckets, so the per-bucket HyperLogLog estimates can be summed.
    The estimate depends only on the set of values, not on their order or on duplicates.
    """
    bucket = pmod(F.hash(column), lit(NUM_HASH_BUCKETS))
    bucket_counts = df.groupBy(by, bucket).agg(
        count(column).alias("n"),
        approx_count_distinct(column, _BUCKET_RELATIVE_ERROR).alias("distinct"),
    )
    return bucket_counts.groupBy(by).agg(
        F.sum("n").alias("n"), F.sum("distinct").alias("distinct")
    )


def approx_quantiles(
    df: DataFrame,
    by: str,
    column: str,
    steps: Sequence[int],
    out_of: int,
    rank_error: float,
) -> DataFrame:
    """Return ``(by, step, n, value)``: per group, an observed value near the ``step / out_of`` quantile.

    Uses KLL sketches, which keep 64-bit integers exact, sized for a quarter of ``rank_error`` at
    99% confidence. Nulls are ignored.
    """
    sql_type = (
        "bigint" if isinstance(df.schema[column].dataType, IntegralType) else "double"
    )
    size = lit(min(int(12 / rank_error), 65535))
    bucket = spark_partition_id() % NUM_HASH_BUCKETS
    values = df.filter(col(column).isNotNull()).select(
        by, col(column).cast(sql_type), bucket.alias("part")
    )
    sketches = values.groupBy(by, "part").agg(
        call_function(f"kll_sketch_agg_{sql_type}", column, size).alias("sketch")
    )
    merged = sketches.groupBy(by).agg(
        call_function(f"kll_merge_agg_{sql_type}", "sketch", size).alias("sketch")
    )
    ranks = lit([step / out_of for step in steps])
    quantiles = call_function(f"kll_sketch_get_quantile_{sql_type}", "sketch", ranks)
    group_quantiles = merged.select(
        by,
        call_function(f"kll_sketch_get_n_{sql_type}", "sketch").alias("n"),
        arrays_zip(lit(list(steps)).alias("step"), quantiles.alias("value")).alias(
            "quantiles"
        ),
    )
    return group_quantiles.select(by, "n", inline("quantiles")).select(
        by, "step", "n", "value"
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return ``(value, estimate, total)`` for every string found in more than ``share`` of the non-null rows.

    Estimates never overcount, and undercount by at most a quarter of ``share`` times the total, so
    values within that margin of the threshold may also be returned. Each task builds a Misra-Gries
    summary (Agarwal et al., "Mergeable Summaries", PODS 2012), and a ``groupBy`` sums them. Spark's
    ``freqItems`` returns no counts and merges all summaries in one task.
    """
    max_counters = int(4 / share)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pa.table(
            {"value": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        total = 0
        for batch in batches:
            total += batch.num_rows
            new_counts = pa.table(
                {
                    "value": batch["value"].cast(pa.string()),
                    "n": np.ones(batch.num_rows, np.int64),
                }
            )
            summary = _merge_and_prune_counters(
                pa.concat_tables([summary, new_counts]), max_counters
            )
        yield from summary.to_batches()
        # Emit the task's row count with null as a sentinel key.
        yield pa.record_batch({"value": [None], "n": [total]}, summary.schema)

    values = df.select(col(column).alias("value")).dropna()
    summaries = values.mapInArrow(summarise, "value string, n bigint")
    merged = checkpoint(summaries.groupBy("value").agg(F.sum("n").alias("estimate")))
    total = merged.filter(col("value").isNull()).select("estimate").scalar()
    upper_bound = col("estimate") + col("total") / (max_counters + 1)
    return (
        merged.dropna()
        .withColumn("total", total)
        .filter(upper_bound > share * col("total"))
    )


def _merge_and_prune_counters(counts: pa.Table, max_counters: int) -> pa.Table:
    """Sum the counts per value, then decrement them all until at most ``max_counters`` remain positive."""
    summed = counts.group_by("value", use_threads=False).aggregate([("n", "sum")])
    n = summed["n_sum"].to_numpy()
    if len(n) > max_counters:
        n = n - np.partition(n, -max_counters - 1)[-max_counters - 1]
    return pa.table({"value": summed["value"], "n": n}).filter(n > 0)
