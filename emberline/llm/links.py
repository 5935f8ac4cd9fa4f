"""Count exact Jaccard similarity links within neighbourhoods of similar texts, without emitting a row per pair.

The *centroid* of a large neighbourhood is the set of shingles found in the majority of a small sample of members.
Two sets containing ``a`` and ``b`` of its ``c`` shingles share at least ``a + b - c``, so any two close enough to it
are guaranteed to be linked. These sets form the *core*, whose links are counted without pairwise comparison.
The choice of centroid affects only performance, never the result.

All other pairs are compared in tiles of bounded size. The cost is the number of non-core sets times the total
number of sets, so it is linear for a large group of near-duplicates that differ only in a date or a name.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, xxhash64

from emberline.llm.batches import iter_batch_rows, map_to_rows, iter_slices
from emberline.llm.grouping import (
    broadcast_if_small,
    get_shuffle_partitions,
    with_group_aggregates,
)
from emberline.llm.shingles import Shingler, compute_intersection_sizes
from emberline.workspace import materialize

# For neighbourhoods with at most this many sets, core detection costs more than it saves.
SMALL_NEIGHBOURHOOD = 256
# Approximate number of members sampled to compute the centroid of a larger neighbourhood.
_VOTERS = 15
# Target block sizes. Each tile compares two blocks.
_MIN_BLOCK_SETS = 64
_MAX_BLOCK_SETS = 1024
_BLOCK_SHINGLES = 1 << 19
_MEMBER = ("root", "id", "size", "copies")
_TOTALS = {
    "outer_sets": ("sum", "if(in_core, 0, 1)"),
    "outer_shingles": ("sum", "if(in_core, 0, size)"),
    "core_sets": ("sum", "if(in_core, 1, 0)"),
    "core_shingles": ("sum", "if(in_core, size, 0)"),
    "core_documents": ("sum", "if(in_core, copies, 0)"),
    "core_root": ("min", "if(in_core, id, NULL)"),
}


def compute_exact_links(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``(id, root, texts, documents)`` rows: a set, a set in the same component, and partial link counts.

    ``members`` is a materialized table of ``(root, id, text_hash, size, copies)`` in which each root belongs to
    its own neighbourhood. ``texts`` has columns ``(id, text)``. Sets with no links are omitted.
    """
    member_texts = texts.join(broadcast_if_small(members.select("id")), "id", "semi")
    deduplicated_texts = member_texts.withColumn(
        "text_hash", xxhash64("text")
    ).dropDuplicates(["id", "text_hash"])
    counted_df = with_group_aggregates(members, "root", "id", {"sets": ("sum", "1")})
    joined_df = materialize(
        counted_df.join(deduplicated_texts, ["id", "text_hash"]).select(
            *_MEMBER, "sets", "text"
        )
    )

    is_small = col("sets") <= SMALL_NEIGHBOURHOOD
    small_groups_df = joined_df.filter(is_small).selectExpr(
        *_MEMBER, "false AS in_core"
    )
    large_groups_df = materialize(
        _flag_core_members(joined_df.filter(~is_small), threshold, shingle_words)
    )
    stats_df = with_group_aggregates(
        small_groups_df.union(large_groups_df), "root", "id", _TOTALS
    )

    core_df = stats_df.filter("in_core AND core_sets > 1")
    candidates_df = stats_df.filter("outer_sets > 0").join(
        joined_df.select("id", "text"), "id"
    )
    tile_links_df = _compare_tiles(
        _tiles(candidates_df, members.count()), threshold, shingle_words
    )
    return tile_links_df.union(
        core_df.selectExpr(
            "id", "core_root", "core_sets - 1", "core_documents - copies"
        )
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1, np.int32)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots


def is_in_core(shingles: np.ndarray, centroid: np.ndarray, threshold: float) -> bool:
    """Return whether a set is close enough to ``centroid`` to be linked to every other set that passes this check.

    Two sets are linked if ``(1 + threshold) * overlap >= threshold * (size + other size)``. Substituting the lower
    bound on their overlap gives the sum of this check's inequalities for the two sets.
    """
    centroid_overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
    return (1 + threshold) * (centroid_overlap - len(centroid) / 2) > threshold * len(
        shingles
    ) * (1 + 1e-12)


def _flag_core_members(members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Flag members with ``in_core``. Neighbourhoods are split across tasks, each part preceded by the centroid sample."""
    num_parts_sql = f"least(ceil(sets / {_MAX_BLOCK_SETS}), {get_shuffle_partitions(members.sparkSession)})"
    sample_df = members.filter(f"id = root OR pmod(xxhash64(id), sets) < {_VOTERS}")
    partitioned_df = (
        sample_df.selectExpr(
            f"explode(sequence(0, {num_parts_sql} - 1)) AS part",
            "true AS votes",
            *_MEMBER,
            "text",
        )
        .union(
            members.selectExpr(
                f"pmod(hash(id), {num_parts_sql})", "false", *_MEMBER, "text"
            )
        )
        .repartition("part", "root")
        .sortWithinPartitions("part", "root", desc("votes"))
    )

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, is_sample, _), rows in groupby(
            _iter_shingled_rows(batches, width), itemgetter(0, 1, 2)
        ):
            if is_sample:
                sample_sets = [shingles for *_, shingles in rows]
                unique_shingles, counts = np.unique(
                    np.concatenate(sample_sets), return_counts=True
                )
                centroid = unique_shingles[counts > len(sample_sets) / 2]
            else:
                yield from (
                    (*member, is_in_core(shingles, centroid, threshold))
                    for _, _, *member, shingles in rows
                )

    return map_to_rows(
        partitioned_df,
        flag_partition,
        partitioned_df.selectExpr(*_MEMBER, "votes AS in_core").schema,
    )


def _tiles(members: DataFrame, total: int) -> DataFrame:
    """Return one row per member and tile. Every pair of blocks forms a tile, unless both are core blocks."""
    num_partitions = get_shuffle_partitions(members.sparkSession)
    # Each extra block replicates the texts again, so use only as many as memory and load balancing require.
    balanced_size_sql = f"greatest({max(total // num_partitions, _MIN_BLOCK_SETS)}, (outer_sets + core_sets) / (2 * sqrt({num_partitions})))"

    def build_block_count_sql(kind: str) -> str:
        target_count_sql = f"greatest({kind}_sets / least({balanced_size_sql}, {_MAX_BLOCK_SETS}), {kind}_shingles / {_BLOCK_SHINGLES})"
        return f"least({kind}_sets, ceil({target_count_sql})) AS {kind}_blocks"

    block_id_sql = "if(in_core, outer_blocks, 0) + pmod(hash(id), if(in_core, core_blocks, outer_blocks))"
    num_pairs_sql = "outer_blocks + if(in_core, 0, core_blocks)"
    return (
        members.selectExpr(
            "*", build_block_count_sql("outer"), build_block_count_sql("core")
        )
        .selectExpr(
            "*",
            f"{block_id_sql} AS block",
            f"explode(sequence(0, {num_pairs_sql} - 1)) AS other",
        )
        .withColumn(
            "tile",
            expr(
                "least(block, other) * (outer_blocks + core_blocks) + greatest(block, other)"
            ),
        )
        .selectExpr("root", "tile", "block - other AS side", "id", "copies", "text")
        .repartition("root", "tile")
        .sortWithinPartitions("root", "tile", "side", "id")
    )


def _compare_tiles(tiles: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each set's component ``root`` and its counts of linked ``texts`` and ``documents`` within each tile."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile in groupby(_iter_shingled_rows(batches, width), itemgetter(0, 1)):
            sides, ids, copies, sets = list(zip(*tile))[2:]
            adjacency = _find_tile_links(list(sets), np.array(sides), threshold)
            link_stats = zip(
                ids,
                find_component_roots(adjacency),
                adjacency.sum(1).tolist(),
                (adjacency @ np.array(copies)).tolist(),
            )
            yield from (
                (set_id, ids[root_index], *degrees)
                for set_id, root_index, *degrees in link_stats
                if degrees[0]
            )

    return map_to_rows(
        tiles,
        compare_partition,
        tiles.selectExpr("id", "root", "copies AS texts", "copies AS documents").schema,
    )


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield each row as a tuple, with ``text`` dropped and its shingle set appended."""
    shingler = Shingler(width)
    for batch in batches:
        sets = (
            shingles
            for text_slice in iter_slices(batch["text"])
            for shingles in shingler(text_slice.to_pylist())
        )
        yield from (
            (*row, shingles)
            for row, shingles in zip(
                iter_batch_rows([batch.drop_columns("text")]), sets
            )
        )


def _find_tile_links(
    sets: list[np.ndarray], sides: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the adjacency matrix of sets whose Jaccard similarity is at least ``threshold``.

    ``sides`` must be ascending: all 0 when a block is compared with itself, otherwise of opposite sign per block.
    """
    rows = slice(0, (sides <= 0).sum())
    columns = slice((sides < 0).sum(), len(sets))
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = compute_intersection_sizes(sets, rows, columns)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[rows, columns] = (
        intersection_sizes / (sizes[rows, None] + sizes[columns] - intersection_sizes)
        >= threshold
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T
