"""Skew-resistant aggregations and joins for data with hot keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from emberline.workspace import materialize

SALT = "salt"
# A table is broadcast only if it is within both limits.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small; otherwise return it unchanged."""
    if table.count() > BROADCAST_ROWS:
        return table
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread: Column | str,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add per-``key`` aggregates and a ``SALT`` column to each row. The key must not be null.

    ``aggregations`` maps each output column to ``sum``, ``min`` or ``max`` and a SQL expression. Groups are salted
    by ``spread`` into as many buckets as there are shuffle partitions, pre-aggregated per bucket, then combined.
    """
    salted_df = _with_salt(df, spread)
    partial_aggs = [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in aggregations.items()
    ]
    final_aggs = [
        f"{agg_func}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (agg_func, _) in aggregations.items()
    ]
    return salted_df.join(
        salted_df.groupBy(key, SALT)
        .agg(*partial_aggs)
        .selectExpr(key, SALT, *final_aggs),
        [key, SALT],
    )


def salted_left_join(
    df: DataFrame, table: DataFrame, key: str, spread: Column | str
) -> DataFrame:
    """Left join to ``table``, which must have one row per key, replicating that row for each of the key's salts."""
    salted_df = _with_salt(df, spread)
    replicated_df = salted_df.select(key, SALT).distinct().join(table, key)
    return salted_df.join(replicated_df, [key, SALT], "left").drop(SALT)


def _with_salt(df: DataFrame, spread: Column | str) -> DataFrame:
    return df.withColumn(
        SALT, pmod(xxhash64(spread), lit(get_shuffle_partitions(df.sparkSession)))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each non-root vertex, where ``root`` is the smallest ID in its component.

    Each iteration makes a vertex's smallest neighbour its parent and rewires all edges to the parents of their
    endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components"). The edge count
    never grows, and paths halve in length. ``edges`` has two columns and should be materialized, as it is read twice.
    Both joins are between materialized tables, which lets adaptive query execution split skewed, high-degree vertices.
    """
    while True:
        oriented_edges = (
            edges.toDF("a", "b")
            .filter("a != b")
            .selectExpr("greatest(a, b) AS id", "least(a, b) AS other")
        )
        parents = materialize(
            oriented_edges.groupBy("id").agg(
                F.min("other").alias("root"), F.max("other").alias("last")
            )
        )
        unresolved = parents.filter("root != last").select("id", "root")
        parent_lookup = parents.select(
            col("id").alias("other"), col("root").alias("other_root")
        )
        if (
            unresolved.isEmpty()
            and parents.join(
                parent_lookup, col("root") == col("other"), "semi"
            ).isEmpty()
        ):
            return parents.select("id", "root")
        rewired_edges = (
            oriented_edges.join(unresolved, "id")
            .filter("other != root")
            .select("root", "other")
        )
        endpoints = rewired_edges.union(parents.select("id", "root")).join(
            parent_lookup, "other", "left"
        )
        edges = materialize(
            endpoints.selectExpr("root AS a", "coalesce(other_root, other) AS b")
        )
