"""Exact top-k movie recommendations per user, without a cross join of users and movies.

A score is a dot product, so it is bounded by the product of the two vectors' norms. Movies are
therefore split into tiers of bounded size by descending norm. The first tier, which for most
catalogues is the only one, is broadcast, and tasks score their users against it with matrix
products. A remaining tier is searched for a user only if its largest norm could still beat the
user's k-th best score. Based on Teflioudi, Gemulla and Mykytiuk, "LEMP" (SIGMOD 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from emberline.functions.vectors import dot
from emberline.operators.ranking import rank_all, top_per_group
from emberline.workspace import materialize

# Maximum movies per tier: about 4 MB at rank 8.
TIER_SIZE = 100_000
# Target users per salted group; each group is scored against one replica of a tier in one task.
GROUP_SIZE = 20_000
# Number of scores a task holds in memory at a time.
_BLOCK_CELLS = 1 << 18
_PICKS_SCHEMA = "user_id int, place int, movie_id int, score double"


def top_movies(
    users: DataFrame,
    movies: DataFrame,
    k: int = 10,
    exclude: DataFrame | None = None,
    tier_size: int = TIER_SIZE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` movies as ``(user_id, place, movie_id, score)``.

    The inputs are factor vectors ``(user_id | movie_id, factors)``. Ties go to the smaller movie id.
    ``exclude`` holds ``(user_id, movie_id)`` pairs that must not be recommended.
    """
    if k < 1:
        raise ValueError(f"A list needs at least one place, not {k}")
    movies = movies.withColumn("length", _factor_norm())
    top_by_norm = (
        movies.orderBy(desc("length"), "movie_id").limit(tier_size + 1).toArrow()
    )
    if top_by_norm.num_rows <= tier_size:
        tiers = movies.withColumn("tier", lit(0))
        return _search_first_tier(
            users, top_by_norm, _group_exclusions_by_tier(exclude, tiers), k
        )

    ranked = rank_all(movies, [desc("length"), "movie_id"])
    tiers = materialize(
        ranked.withColumn("tier", floor((col("place") - 1) / tier_size).cast("int"))
    )
    exclusions = _group_exclusions_by_tier(exclude, tiers)
    first_tier_recs = materialize(
        _search_first_tier(users, top_by_norm.slice(0, tier_size), exclusions, k)
    )
    user_tiers = _select_candidate_tiers(
        users, first_tier_recs.filter(col("place") == k), tiers
    )
    remaining_recs = _search_remaining_tiers(
        user_tiers, tiers, exclusions, k, group_size
    )
    candidates = first_tier_recs.unionByName(remaining_recs).drop("place")
    top_k = top_per_group(candidates, ["user_id"], [desc("score"), "movie_id"], k)
    return top_k.select("user_id", "place", "movie_id", "score")


def _factor_norm() -> Column:
    return sqrt(dot(col("factors"), col("factors")))


def _group_exclusions_by_tier(
    exclude: DataFrame | None, tiers: DataFrame
) -> DataFrame | None:
    """Return ``(user_id, tier, excluded)``. Each set is bounded by the tier size, even for very active users."""
    if exclude is None:
        return None
    pairs = exclude.select("user_id", "movie_id").join(
        tiers.select("movie_id", "tier"), "movie_id"
    )
    return pairs.groupBy("user_id", "tier").agg(
        collect_set("movie_id").alias("excluded")
    )


def _join_exclusions(user_tiers: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    if exclusions is None:
        return user_tiers.withColumn("excluded", lit(None).cast("array<int>"))
    return user_tiers.join(exclusions, ["user_id", "tier"], "left")


def _search_first_tier(
    users: DataFrame, tier: pa.Table, exclusions: DataFrame | None, k: int
) -> DataFrame:
    broadcast_tier = users.sparkSession.sparkContext.broadcast(tier.sort_by("movie_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tier(
                pa.Table.from_batches([batch]), broadcast_tier.value, k
            ).to_batches()

    return _join_exclusions(users.withColumn("tier", lit(0)), exclusions).mapInArrow(
        search, _PICKS_SCHEMA
    )


def _select_candidate_tiers(
    users: DataFrame, kth_scores: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return ``(user_id, factors, tier)`` for each remaining tier that might improve a user's top k."""
    max_norms = (
        tiers.filter(col("tier") > 0)
        .groupBy("tier")
        .agg(F.max("length").alias("length"))
    )
    bounds = max_norms.select(collect_list(struct("tier", "length"))).scalar()
    # A user with fewer than k results has no score threshold. The tolerance covers floating-point error.
    threshold = coalesce("score", lit(-np.inf))
    padded_norm = col("length") * (1 + 1e-9)
    candidate_tiers = F.filter(
        "bounds", lambda bound: bound["length"] * padded_norm >= threshold
    )
    user_scores = users.join(kth_scores.select("user_id", "score"), "user_id", "left")
    user_scores = user_scores.withColumns({"length": _factor_norm(), "bounds": bounds})
    return materialize(
        user_scores.select(
            "user_id", "factors", explode(candidate_tiers["tier"]).alias("tier")
        )
    )


def _search_remaining_tiers(
    user_tiers: DataFrame,
    tiers: DataFrame,
    exclusions: DataFrame | None,
    k: int,
    group_size: int,
) -> DataFrame:
    """Salt each tier's users into groups of bounded size and score each group against a replica of the tier."""
    salt_counts = materialize(
        user_tiers.groupBy("tier").agg(ceil(count("*") / group_size).alias("copies"))
    )
    tier_users = _join_exclusions(user_tiers, exclusions).join(salt_counts, "tier")
    tier_users = tier_users.withColumn(
        "salt", pmod(xxhash64("user_id"), col("copies"))
    ).drop("copies")
    salts = explode(sequence(lit(0), col("copies") - 1)).alias("salt")
    replicated_tiers = tiers.join(salt_counts, "tier").select(
        "tier", salts, "movie_id", "factors"
    )

    def search(users: pa.Table, tier: pa.Table) -> pa.Table:
        return _top_k_in_tier(users, tier.sort_by("movie_id"), k)

    groups = tier_users.groupBy("tier", "salt").cogroup(
        replicated_tiers.groupBy("tier", "salt")
    )
    return groups.applyInArrow(search, _PICKS_SCHEMA)


def _top_k_in_tier(users: pa.Table, tier: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies in ``tier``, which must be sorted by movie id."""
    results = [(np.empty(0, np.int32),) * 3 + (np.empty(0),)]
    if users.num_rows and tier.num_rows:
        movie_ids = tier["movie_id"].to_numpy()
        movie_factors = _to_factor_matrix(tier).T
        block_size = max(1, _BLOCK_CELLS // tier.num_rows)
        for start in range(0, users.num_rows, block_size):
            block = users.slice(start, block_size)
            scores = _to_factor_matrix(block) @ movie_factors
            excluded = block["excluded"].combine_chunks()
            excluded_columns = np.searchsorted(movie_ids, excluded.flatten().to_numpy())
            scores[pc.list_parent_indices(excluded).to_numpy(), excluded_columns] = (
                -np.inf
            )
            rows, ranks, columns = _top_k_per_row(scores, k)
            results.append(
                (
                    block["user_id"].to_numpy()[rows],
                    ranks,
                    movie_ids[columns],
                    scores[rows, columns],
                )
            )
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)],
        ["user_id", "place", "movie_id", "score"],
    )


def _to_factor_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(vectors["factors"])
        .to_numpy()
        .astype(np.float64)
        .reshape(vectors.num_rows, -1)
    )


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, rank and column of each row's top ``k`` finite scores; ties go to the smaller column."""
    cutoff_index = max(scores.shape[1] - k, 0)
    cutoff = np.maximum(
        np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]],
        np.finfo(float).min,
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= cutoff), scores.shape[1])
    columns = columns[np.lexsort((columns, -scores[rows, columns], rows))]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    in_top_k = ranks <= k
    return rows[in_top_k], ranks[in_top_k], columns[in_top_k]
