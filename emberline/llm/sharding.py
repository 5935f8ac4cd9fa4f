"""Stratified sharding: shards have balanced row counts and preserve the corpus's source distribution.

Rows are ranked within their source by a seeded hash. A row with rank r of n is placed at about r / n
in the global order, so any contiguous range holds each source in proportion and can serve as a shard.
Both rankings use distributed sorts, so no source has to be processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from emberline.functions.sampling import DEFAULT_SEED
from emberline.llm.grouping import salted_left_join
from emberline.operators.ranking import rank_all
from emberline.workspace import materialize, temporary_tables


def assign_shards(
    rows: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot``, both zero-based. Shard sizes differ by at most one.

    The result depends on the rows and the seed, not on partitioning. Null is treated as its own source.
    Rows with null or duplicate ids each get a unique slot; the order of rows with the same id and source
    is undefined. If there are fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot``
    columns are replaced. All columns go through two sorts, so use ``write_shards`` for wide rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = materialize(
        rows.select(
            struct("*").alias("row"),
            struct(col(source_column).alias("source")).alias("stratum"),
            xxhash64(lit(seed), id_column).alias("draw"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    stratum_sizes = materialize(keyed.groupBy("stratum").agg(count("*").alias("size")))
    ranked = rank_all(keyed, ["draw", col("row")[id_column], "copy"], group=["stratum"])
    # Offset each source by a seeded jitter; otherwise all very small sources would land in the middle shard.
    jitter = pmod(xxhash64(lit(seed), "stratum"), lit(1 << 32)) / (1 << 32)
    fraction = (col("place") - 1 + jitter) / col("size")
    positioned = salted_left_join(
        ranked, stratum_sizes, "stratum", spread="copy"
    ).select("row", "stratum", fraction.alias("fraction"))
    total_rows = max(keyed.count(), 1)
    shard_expr = f"(place - 1) * {shards} div {total_rows}"
    slot_expr = (
        f"place - 1 - (({shard_expr}) * {total_rows} + {shards - 1}) div {shards}"
    )
    sharded_row = (
        col("row")
        .withField("shard", expr(shard_expr).cast("int"))
        .withField("slot", expr(slot_expr))
    )
    return (
        rank_all(positioned, ["fraction", "stratum"])
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


@temporary_tables()
def write_shards(
    rows: DataFrame,
    folder: str,
    shards: int,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write Parquet to a new ``folder``, partitioned by shard and sorted by slot, and return the written table.

    Assignments match ``assign_shards``, but only ids and sources go through its sorts.
    """
    staged = materialize(
        rows.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    keys = staged.select(
        "number",
        col("row")[id_column].alias("id"),
        col("row")[source_column].alias("source"),
    )
    assignments = assign_shards(keys, shards, "id", "source", seed).select(
        "number", "shard", "slot"
    )
    sharded_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    result = (
        staged.join(assignments, "number")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )
    result.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.schema(result.schema).parquet(folder)
