"""Tests that shard assignment is complete, balanced, stratified by source, and deterministic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from emberline.llm import queries, sharding
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, session_settings

SCHEMA = "doc_id bigint, source string"


def assert_balanced_and_stratified(rows: list, num_shards: int) -> None:
    shard_sizes = [
        sum(row.shard == shard for row in rows) for shard in range(num_shards)
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / num_shards) <= 2
            for shard in range(num_shards)
        )


def test_sample_data_shards_are_balanced_and_complete(spark, sample):
    rows = queries.document_shards(spark, sample.folder).collect()
    assert_balanced_and_stratified(rows, 16)
    texts = sample.sql("SELECT doc_id, encode(text) FROM documents")
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts],
    )


def test_skewed_sources_are_stratified_regardless_of_partitioning(spark):
    sources = ["hot"] * 3000 + [None] * 700 + ["small"] * 45 + ["single"]
    df = create_small_dataframe(spark, list(enumerate(sources)), SCHEMA)
    rows = sharding.assign_shards(df, 7).collect()
    assert_balanced_and_stratified(rows, 7)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(sharding.assign_shards(df.repartition(5), 7), rows)
    assert len(set(sharding.assign_shards(df, 7, seed=1).collect()) & set(rows)) < 20


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [(1, "a")] * 30 + [(None, None)] * 9 + [(2, "")]
    df = with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA)).selectExpr(
        "*", "'old' AS shard", "map(1, 2) AS m"
    )
    written_df = sharding.write_shards(df, str(tmp_path / "shards"), 3)
    assert_balanced_and_stratified(written_df.collect(), 3)
    assert_same_rows(
        written_df.select("doc_id", "source", "row"), [(*row, "extra") for row in rows]
    )
    assert pq.read_table(tmp_path / "shards/shard=0")["slot"].to_pylist() == list(
        range(14)
    )


def test_fewer_rows_than_shards(spark):
    for rows in ([], [(1, "a"), (2, "b"), (3, "a")]):
        assert_balanced_and_stratified(
            sharding.assign_shards(
                create_small_dataframe(spark, rows, SCHEMA), 16
            ).collect(),
            16,
        )
