"""Tests for the inverted multi-index, using brute-force search as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from emberline.llm import neighbours, queries
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import is_ascending, with_clashing_columns
from tests.support import physical_plan

SCHEMA = "vec_id bigint, embedding array<double>"


def group_by_query(results_df) -> dict[int, list]:
    results_by_query = defaultdict(list)
    for row in results_df.orderBy("query_id", "rank").collect():
        results_by_query[row.query_id].append(row)
    return results_by_query


def recall(results_by_query: dict[int, list], vectors: np.ndarray) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id, rows in results_by_query.items():
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in rows] == pytest.approx(
            [similarities[row.vec_id] for row in rows], abs=1e-14
        )
        assert is_ascending([(-row.score, row.vec_id) for row in rows])
        hits += [row.score >= np.sort(similarities)[-5] - 1e-12 for row in rows]
    return np.mean(hits)


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebook = neighbours.Codebook(5, rng.normal(size=(2, 9, 3)))
    vector = rng.normal(size=5)
    cells = list(codebook.traverse(vector))
    first_dists, second_dists = codebook.distances(vector[None])
    assert sorted(cells) == list(range(81)) and is_ascending(
        np.add.outer(first_dists[0], second_dists[0]).ravel()[cells]
    )


def test_recall_on_sample_data(spark, sample):
    vectors = np.array(
        [
            row[0]
            for row in sample.sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        ]
    )
    results_by_query = group_by_query(queries.nearest_embeddings(spark, sample.folder))
    assert (
        list(results_by_query) == list(range(0, len(vectors), 50))
        and recall(results_by_query, vectors) >= 0.9
    )


def test_calibrated_budget_is_small_for_clustered_vectors_and_generalizes_to_held_out_queries(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 15)).repeat(100, axis=0) + 0.3 * rng.normal(
        size=(4000, 15)
    )
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df)
    calibration = index.calibrate(df.filter("vec_id % 4 = 0"))
    assert (
        calibration.recall >= 0.97
        and calibration.budget < 400
        and index.cell_sizes.sum() == 4000
    )
    assert (
        recall(
            group_by_query(
                index.search(df.filter("vec_id % 4 = 1"), budget=calibration.budget)
            ),
            vectors,
        )
        >= 0.9
    )


def test_skewed_cell_is_split_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors[::2] = vectors[0]
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df)
    assert index.segments.agg(F.max(size("ids"))).first()[0] < 600
    assert [
        row.vec_id for row in group_by_query(index.search(df.filter("vec_id = 4")))[4]
    ] == [0, 2, 6, 8, 10]


def test_search_does_not_broadcast_probes_or_segments(spark):
    vectors = np.random.default_rng(3).normal(size=(1000, 8))
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results_df = neighbours.build_index(df).search(
        df.filter("vec_id % 50 = 0"), budget=500
    )
    assert len(results_df.collect()) == 100 and "Broadcast" not in physical_plan(
        results_df
    )


def test_multi_segment_shards_preserve_all_entries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SEGMENT_ROWS", 4)
    vectors = np.random.default_rng(4).normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results_by_query = group_by_query(
        neighbours.build_index(df).search(df.filter("vec_id < 6"), budget=1500)
    )
    assert len(results_by_query) == 6 and recall(results_by_query, vectors) == 1
    assert [row.vec_id for row in results_by_query[3]] == [0, 6, 9, 12, 15]


def test_exhaustive_search_routes_less_than_one_byte_per_query_cell_pair():
    rng = np.random.default_rng(5)
    codebook = neighbours.Codebook(4, rng.normal(size=(2, 40, 2)))
    cell_sizes = np.full(1600, 16)
    router = neighbours._QueryRouter(codebook, cell_sizes, 512, 16, cell_sizes.sum())
    query_batch = pa.record_batch(
        {"id": range(64), "vector": rng.normal(size=(64, 4)).tolist()}
    )
    assert sum(batch.nbytes for batch in router.route([query_batch])) < 64 * 1600


def test_search_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (2, [-1e-200, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(
        create_small_dataframe(
            spark, [*valid_vector_rows, *enumerate(invalid_vectors, 3)], SCHEMA
        )
    )
    results_by_query = group_by_query(neighbours.build_index(df).search(df))
    assert list(results_by_query) == [0, 1, 2]
    assert [(row.vec_id, row.score) for row in results_by_query[0]] == [
        (1, pytest.approx(0.5**0.5)),
        (2, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [3.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_small_dataframe(spark, rows, SCHEMA)
    assert neighbours.build_index(df).search(df).collect() == []
