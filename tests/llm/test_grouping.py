"""Test salted aggregations, salted and broadcast joins, and connected components."""

import random
from unittest.mock import patch

from pyspark.sql.functions import col, count, count_if, spark_partition_id

from emberline.llm import grouping
from emberline.operators.frames import create_small_dataframe
from tests.support import physical_plan, session_settings

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salting_distributes_skewed_key_without_aqe(spark):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 10).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(
        spark, NO_AQE_NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "40"}
    ):
        aggregated_df = grouping.with_group_aggregates(
            skewed_df, "key", "id", {"value": ("sum", "1")}
        )
        for result_df, expected_value in (
            (aggregated_df, 20_000),
            (grouping.salted_left_join(skewed_df, lookup_df, "key", "id"), -2),
        ):
            partition_stats_df = result_df.groupBy(spark_partition_id()).agg(
                count("*"), count_if(col("value") == expected_value)
            )
            row_counts, match_counts = zip(
                *(row[1:] for row in partition_stats_df.collect())
            )
            assert (
                sum(row_counts) == 40_000
                and sum(match_counts) == 20_000
                and max(row_counts) < 4_000
            )


def test_broadcasts_only_within_size_limits(spark):
    def is_broadcast() -> bool:
        return "Broadcast" in physical_plan(
            spark.range(9).join(grouping.broadcast_if_small(spark.range(100)), "id")
        )

    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        assert is_broadcast()
        for limit_name in ("BROADCAST_ROWS", "BROADCAST_BYTES"):
            with patch.object(grouping, limit_name, 99):
                assert not is_broadcast()


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [(node, node + 1) for node in range(30)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, node) for node in range(200, 500)] + [(600, 600), (1, 0), (None, 7)]
    roots = dict(
        grouping.connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    expected_components = {
        0: range(1, 31),
        100: range(101, 140),
        200: [*range(201, 500), 999],
    }
    assert roots == {
        node: root for root, nodes in expected_components.items() for node in nodes
    }
