"""Approximate nearest neighbours by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is its *cell*.
A query probes cells in order of its summed distance to the two centroids until it reaches its
candidate budget. The candidates are then reranked by exact cosine similarity.

Cells are laid out contiguously and split into *segments* of bounded size, so a large cell spans several.
Consecutive segments form a *shard*. A block of queries is shuffled once to each shard that it probes, with
one bit per query and cell. Only centroids, cell sizes and bounded samples are collected, and no table is broadcast.

A row is excluded from both indexing and querying if its id or vector is null, or if the vector is zero, has a
null or non-finite component, or differs from the most common dimension. Rows are deduplicated by id, keeping the
maximum vector. Other columns are ignored.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from emberline.functions.sampling import DEFAULT_SEED
from emberline.llm.batches import to_list_array, offsets, find_run_offsets
from emberline.llm.grouping import get_shuffle_partitions
from emberline.operators.ranking import top_per_group
from emberline.workspace import materialize, new_scratch_path

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
# Limits on per-task memory: rows and components per segment, queries and probes per block, and segments per shard.
_SEGMENT_ROWS, _SEGMENT_VALUES = 4096, 1 << 18
_BLOCK_QUERIES, _BLOCK_PROBES = 512, 1 << 23
_SHARD_SEGMENTS = 16
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Codebook:
    """Centroids for the two halves of fixed-dimension vectors, with shape ``(2, centroids, half)``."""

    dimensions: int
    centroids: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert Arrow vectors to a scaled float64 matrix with one row per vector."""
        return _to_scaled_matrix(vectors.flatten(), self.dimensions)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared vector-to-centroid distances for each half, up to an additive constant per vector."""
        return [
            _distances(half, centroids)
            for half, centroids in zip(_normalize_and_split(vectors), self.centroids)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest cell."""
        first, second = self.distances(vectors)
        return (first.argmin(1) * first.shape[1] + second.argmin(1)).astype(np.int32)

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance.

        The heap holds the next cell for each first-half centroid reached so far.
        """
        first, second = (
            sorted(zip(half[0].tolist(), range(half.shape[1])))
            for half in self.distances(vector[None])
        )
        num_centroids = len(first)
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield first[row][1] * num_centroids + second[column][1]
            if column + 1 < num_centroids:
                heappush(heap, (first[row][0] + second[column + 1][0], row, column + 1))
            if column == 0 and row + 1 < num_centroids:
                heappush(heap, (first[row + 1][0] + second[0][0], row + 1, 0))


class Calibration(NamedTuple):
    """A per-query candidate ``budget`` and its ``recall``, measured against brute force on sample queries."""

    budget: int
    recall: float


@dataclass(frozen=True)
class MultiIndex:
    """A materialized index of a table's valid vectors. Queries must use the same id and vector columns."""

    id_column: str
    vector_column: str
    codebook: Codebook
    cell_sizes: np.ndarray
    segment_rows: int
    segments: DataFrame

    def search(
        self, queries: DataFrame, count: int = 5, budget: int | None = None
    ) -> DataFrame:
        """Return each query's approximate neighbours as ``(query_id, rank, vec_id, score)``, excluding its own id.

        Ranks start at 1 in descending cosine similarity, with ties broken by the smaller id. ``budget`` is the
        number of candidates per query; by default it comes from ``calibrate``. The result is empty if there
        are no queries or the index is empty.
        """
        budget = max(budget or self.calibrate(queries, count).budget, count + 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_segments = max(1, ceil(self.cell_sizes.sum() / self.segment_rows))
        shard_segments = min(ceil(num_segments / (3 * parallelism)), _SHARD_SEGMENTS)
        router = _QueryRouter(
            self.codebook, self.cell_sizes, self.segment_rows, shard_segments, budget
        )
        # Repartition explicitly: queries are small but costly to route, and AQE would coalesce them into a few tasks.
        probes = (
            self._usable(queries)
            .repartition(parallelism)
            .mapInArrow(router.route, _QueryRouter.SCHEMA)
        )
        dimensions = self.codebook.dimensions

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_list_rows(batches):
                segment = _Segment(row, dimensions)
                vectors = _to_scaled_matrix(row["queries"], dimensions)
                cosines = segment.probe(
                    vectors, row["probe_cells"].to_numpy(), row["probe_bits"].to_numpy()
                )
                yield segment.nearest(
                    row["query_ids"].to_numpy(), vectors, cosines, count
                )

        shards = self.segments.withColumn(
            "shard", expr(f"segment DIV {shard_segments}")
        )
        # Force a sort-merge join: Spark estimates the probes to be as small as the queries and would broadcast them.
        joined = (
            probes.hint("merge")
            .join(shards, "shard")
            .filter("array_contains(probe_segments, segment)")
        )
        matches = joined.drop("shard", "segment", "probe_segments").mapInArrow(
            rerank, _MATCH_SCHEMA
        )
        return _top_k_matches(matches, count).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def calibrate(
        self,
        queries: DataFrame,
        count: int = 5,
        target_recall: float = 0.97,
        sample_queries: int = 256,
    ) -> Calibration:
        """Find the smallest candidate budget that reaches ``target_recall`` on a sample of the queries.

        The ground truth comes from a brute-force search of the whole index, segment by segment.
        """
        sample = _sample(self._usable(queries), sample_queries)
        ids = sample["id"].to_numpy()
        vectors = self.codebook.matrix(sample["vector"].combine_chunks())
        dimensions = self.codebook.dimensions

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_list_rows(batches):
                segment = _Segment(row, dimensions)
                yield segment.nearest(
                    ids, vectors, _l2_normalize(vectors) @ segment.units.T, count
                )

        ground_truth = _top_k_matches(
            self.segments.drop("segment").mapInArrow(search_exact, _MATCH_SCHEMA), count
        ).toArrow()
        if not len(ground_truth):
            return Calibration(count + 1, 1.0)
        match_query_ids = ground_truth["query_id"].to_numpy()
        match_cells = ground_truth["cell"].to_numpy()
        min_budgets = []
        for query_id, first, second in zip(ids, *self.codebook.distances(vectors)):
            distances = np.add.outer(first, second).ravel()
            for cell in match_cells[match_query_ids == query_id]:
                min_budgets.append(
                    self.cell_sizes[distances <= distances[cell]].sum()
                    - self.cell_sizes[cell]
                    + 1
                )
        budget = int(np.quantile(min_budgets, target_recall, method="inverted_cdf"))
        result = Calibration(budget, float(np.mean(np.array(min_budgets) <= budget)))
        _log.info(
            "Gathering %d of %d entries gives a recall of %.3f",
            budget,
            self.cell_sizes.sum(),
            result.recall,
        )
        return result

    def _usable(self, queries: DataFrame) -> DataFrame:
        valid_df = _valid_vectors(queries, self.id_column, self.vector_column)
        return valid_df.filter(F.size("vector") == self.codebook.dimensions)


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_values: int = 1 << 21,
    seed: int = DEFAULT_SEED,
) -> MultiIndex:
    """Index every valid row. The centroids are fitted on a sample of at most ``sample_values`` vector components."""
    valid_df = materialize(_valid_vectors(df, id_column, vector_column))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    entries = valid_df.filter(F.size("vector") == dimensions)
    sample = _sample(entries, max(1, sample_values // dimensions), seed)[
        "vector"
    ].combine_chunks()
    num_centroids = max(
        1, min(isqrt(num_vectors // _ENTRIES_PER_CELL), MAX_CENTROIDS, len(sample))
    )
    halves = _normalize_and_split(_to_scaled_matrix(sample.flatten(), dimensions))
    codebook = Codebook(
        dimensions, np.stack([_k_means(half, num_centroids) for half in halves])
    )

    @arrow_udf("int")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _BLOCK_QUERIES):
                yield pa.array(
                    codebook.cells(
                        codebook.matrix(vectors[start : start + _BLOCK_QUERIES])
                    )
                )

    with_cells = materialize(entries.withColumn("cell", assign_cells("vector")))
    cell_counts = with_cells.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids * num_centroids, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_partition = max(
        256, num_vectors // get_shuffle_partitions(df.sparkSession)
    )
    segment_rows = min(
        rows_per_partition, _SEGMENT_ROWS, ceil(_SEGMENT_VALUES / dimensions)
    )

    @arrow_udf("bigint")
    def assign_segments(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (offsets(cell_sizes)[cell_ids] + hashes.to_numpy() % cell_sizes[cell_ids])
            // segment_rows
        )

    segments = (
        with_cells.withColumn("segment", assign_segments("cell", xxhash64("id")))
        .groupBy("segment")
        .agg(sort_array(collect_list(struct("cell", "id", "vector"))).alias("entry"))
        .selectExpr(
            "segment",
            "entry.cell AS cells",
            "entry.id AS ids",
            "flatten(entry.vector) AS vectors",
        )
    )
    return MultiIndex(
        id_column,
        vector_column,
        codebook,
        cell_sizes,
        segment_rows,
        _materialize_segments(segments),
    )


def _materialize_segments(segments: DataFrame) -> DataFrame:
    """Materialize segments as a scratch table. Rows are large, so small row groups limit how many are read at once."""
    path = new_scratch_path(segments.sparkSession)
    segments.write.option("parquet.page.size.row.check.min", 1).option(
        "parquet.block.size", 32 << 20
    ).parquet(path)
    return segments.sparkSession.read.schema(segments.schema).parquet(path)


class _QueryRouter:
    """Routes queries to shards, emitting one row per query block and shard with the segments and cells to probe.

    ``probe_bits`` holds a bitmask for each of the ``probe_cells``, with one bit per query, padded to whole bytes.
    """

    SCHEMA = (
        "shard bigint, query_ids array<bigint>, queries array<double>, "
        "probe_segments array<bigint>, probe_cells array<int>, probe_bits array<tinyint>"
    )

    def __init__(
        self,
        codebook: Codebook,
        cell_sizes: np.ndarray,
        segment_rows: int,
        shard_segments: int,
        budget: int,
    ):
        self._codebook = codebook
        self._sizes = cell_sizes.tolist()
        self._budget = budget
        self._shard_segments = shard_segments
        bounds = offsets(cell_sizes)
        self._first_segment = bounds[:-1] // segment_rows
        self._last_segment = (bounds[1:] - 1) // segment_rows
        shard_rows = segment_rows * shard_segments
        starts = np.arange(0, bounds[-1], shard_rows)
        # The half-open range of cells in each shard.
        self._shard_cells = np.array(
            [
                bounds[1:].searchsorted(starts + 1),
                bounds.searchsorted(starts + shard_rows),
            ]
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, num_probes = [], 0
        for batch in batches:
            for query_id, vector in zip(
                batch["id"].to_numpy(), self._codebook.matrix(batch["vector"])
            ):
                cells = self._cells_within_budget(vector)
                block.append((query_id, vector, cells))
                num_probes += len(cells) + self._shard_cells.size
                if len(block) == _BLOCK_QUERIES or num_probes >= _BLOCK_PROBES:
                    yield from self._by_shard(*zip(*block))
                    block, num_probes = [], 0
        if block:
            yield from self._by_shard(*zip(*block))

    def _cells_within_budget(self, vector: np.ndarray) -> np.ndarray:
        cells, num_candidates = [], 0
        for cell in self._codebook.traverse(vector):
            if self._sizes[cell]:
                cells.append(cell)
                num_candidates += self._sizes[cell]
                if num_candidates >= self._budget:
                    break
        return np.sort(np.array(cells, np.int32))

    def _by_shard(
        self, ids: tuple, vectors: tuple, cell_lists: tuple
    ) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.array(ids), np.array(vectors)
        starts, ends = np.stack(
            [cells.searchsorted(self._shard_cells) for cells in cell_lists], axis=-1
        )
        for shard in np.flatnonzero((starts < ends).any(1)):
            query_indices = np.flatnonzero(starts[shard] < ends[shard])
            cells_per_query = [
                cell_lists[i][starts[shard, i] : ends[shard, i]] for i in query_indices
            ]
            probed = np.unique(np.concatenate(cells_per_query))
            probe_mask = np.zeros((len(probed), len(query_indices)), bool)
            for position, cells in enumerate(cells_per_query):
                probe_mask[probed.searchsorted(cells), position] = True
            segments = shard * self._shard_segments + np.arange(self._shard_segments)
            overlaps = (self._first_segment[probed, None] <= segments) & (
                segments <= self._last_segment[probed, None]
            )
            columns = {
                "query_ids": ids[query_indices],
                "queries": vectors[query_indices].ravel(),
                "probe_segments": segments[overlaps.any(0)],
                "probe_cells": probed,
                "probe_bits": np.packbits(probe_mask, axis=1).view(np.int8).ravel(),
            }
            row = {
                name: to_list_array([0, len(values)], values)
                for name, values in columns.items()
            }
            yield pa.record_batch({"shard": [shard], **row})


class _Segment:
    """The index entries of one segment, sorted by cell."""

    def __init__(self, row: dict[str, pa.Array], dimensions: int):
        self.cells = row["cells"].to_numpy()
        self.ids = row["ids"].to_numpy()
        self.vectors = _to_scaled_matrix(row["vectors"], dimensions)
        self.norms = _norms(self.vectors)
        self.units = self.vectors / self.norms[:, None]

    def probe(
        self, queries: np.ndarray, probe_cells: np.ndarray, probe_bits: np.ndarray
    ) -> np.ndarray:
        """Return each query's cosine similarity to the entries in its probed cells, and ``-inf`` elsewhere."""
        cosines = np.full((len(queries), len(self.ids)), -np.inf)
        unit_queries = _l2_normalize(queries)
        bits = probe_bits.view(np.uint8).reshape(len(probe_cells), -1)
        starts, ends = np.searchsorted(self.cells, [probe_cells, probe_cells + 1])
        in_segment = starts < ends
        for start, end, mask in zip(
            starts[in_segment],
            ends[in_segment],
            np.unpackbits(bits[in_segment], axis=1),
        ):
            (query_indices,) = mask.nonzero()
            cosines[query_indices, start:end] = (
                unit_queries[query_indices] @ self.units[start:end].T
            )
        return cosines

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        cosines: np.ndarray,
        count: int,
    ) -> pa.RecordBatch:
        """Return each query's top matches. Candidates are rescored individually so identical vectors tie exactly."""
        cosines[query_ids[:, None] == self.ids] = -np.inf
        # Per-chunk maxima give a lower bound on the top-k scores, with far fewer values to rank.
        chunk_starts = np.arange(
            0, len(self.ids), max(1, len(self.ids) // (16 * count))
        )
        chunk_maxima = np.maximum.reduceat(cosines, chunk_starts, axis=1)
        kth = max(len(chunk_starts) - count, 0)
        lower_bounds = (
            np.maximum(np.partition(chunk_maxima, kth, axis=1)[:, kth], -1) - 1e-9
        )
        query_indices, entry_indices, scores = [], [], []
        for i, (query, norm) in enumerate(zip(queries, _norms(queries))):
            candidates = np.flatnonzero(cosines[i] >= lower_bounds[i])
            exact_scores = (self.vectors[candidates] * query).sum(1) / (
                self.norms[candidates] * norm
            )
            top_k = np.lexsort((self.ids[candidates], -exact_scores))[:count]
            query_indices += [i] * len(top_k)
            entry_indices += candidates[top_k].tolist()
            scores += exact_scores[top_k].tolist()
        arrays = [
            query_ids[query_indices],
            self.ids[entry_indices],
            np.array(scores, float),
            self.cells[entry_indices],
        ]
        return pa.record_batch(arrays, ["query_id", "vec_id", "score", "cell"])


def _valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample(vectors: DataFrame, size: int, seed: int = DEFAULT_SEED) -> pa.Table:
    """Collect up to ``size`` rows in a seeded order. Filtering first avoids fetching that many from every task."""
    sample_key = pmod(xxhash64(lit(seed), "id"), lit(1 << 52)) / (1 << 52)
    return (
        vectors.filter(sample_key * vectors.count() < 2 * size + 20)
        .orderBy(sample_key, "id")
        .limit(size)
        .toArrow()
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], count)


def _iter_list_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i].values for name in batch.schema.names}


def _to_scaled_matrix(values: pa.Array, dimensions: int) -> np.ndarray:
    """Convert flat values to a float64 matrix, scaling each row by a power of two.

    The scaling preserves cosine similarity and avoids overflow and underflow when squaring.
    """
    vectors = values.to_numpy().astype(float).reshape(-1, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(
        np.pad(_l2_normalize(vectors), ((0, 0), (0, vectors.shape[1] % 2))), 2
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids * centroids).sum(1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, size: int, num_iterations: int = 10) -> np.ndarray:
    """Fit ``size`` centroids with Lloyd's algorithm.

    The points are in random order, so the first ones are the initial centroids. An empty cluster keeps its centroid.
    """
    if not len(points):
        return np.zeros((size, points.shape[1]))
    centroids = points[:size].copy()
    blocks = np.array_split(points, ceil(len(points) / _SEGMENT_ROWS))
    for _ in range(num_iterations):
        labels = np.concatenate(
            [_distances(block, centroids).argmin(1) for block in blocks]
        )
        cluster_sizes = np.bincount(labels, minlength=size)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, component, size) for component in points.T]
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
