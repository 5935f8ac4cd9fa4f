"""Jaccard similarity self-join on word shingles, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Compute a MinHash sketch for each document. Documents with identical shingle sets are exact duplicates
   (``copies``), represented in later steps by the one with the smallest id.
2. Each *run* samples token positions and buckets the sets by their tokens at those positions. Large buckets are
   split recursively on newly sampled positions, in several branches. The target recall sets the number of runs.
3. Compare the sketches in small buckets by brute force. A large bucket whose sets are too similar for splitting
   to shrink it is accepted whole. Both yield candidate edges, which group the sets into connected components.
4. Count links exactly within each component, without materializing a row per pair; see ``links``.

Near-duplicates that are close to a common text take linear time. Only the outliers of a large group
are compared with the whole group, and that work is distributed across the cluster.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from emberline.functions.sampling import DEFAULT_SEED
from emberline.llm.batches import apply_text_udf, sanitize_utf8
from emberline.llm.grouping import (
    broadcast_if_small,
    connected_components,
    salted_left_join,
    with_group_aggregates,
)
from emberline.llm.links import compute_exact_links, find_component_roots
from emberline.llm.shingles import SKETCH_TOKENS, Shingler, MinHashSketcher
from emberline.workspace import materialize, new_scratch_path, temporary_tables

_SKETCH_TYPE = "struct<digest: binary, size: int, bits: bigint, sketch: binary>"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings and the search parameters derived from them.

    ``recall`` is the probability of finding a pair that is exactly at the ``threshold`` and has no other link.
    Recall is higher for more similar pairs and for pairs in larger groups. There are no false positives.
    Buckets with at most ``small_bucket`` sets are not split further.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 250
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall < 1 - 1e-9
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Expected a threshold from 0.2 to 1, a recall below 1 and a word or more per shingle"
            )

    @property
    def split_tokens(self) -> int:
        """Number of tokens sampled per split, chosen so that a similar pair collides about half of the time."""
        return max(1, int(log(0.5) / log(min(self.threshold, 0.9))))

    @property
    def branches(self) -> int:
        """Number of branches per bucket, chosen so that a similar pair is expected to collide in two of them."""
        return ceil(2 / self.threshold**self.split_tokens)

    @property
    def crowd_similarity(self) -> float:
        """Mean similarity above which splitting a bucket increases the total number of candidate pairs."""
        return self.branches ** (-1 / self.split_tokens)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens between two sketches. Uses at most half of the false-negative budget."""
        return int(
            np.searchsorted(self._agreement_odds().cumsum(), (1 - self.recall) / 2)
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall at any split depth."""
        pmf = self._agreement_odds()[self.min_agreement :]
        p_collide = (
            np.arange(self.min_agreement, SKETCH_TOKENS + 1) / SKETCH_TOKENS
        ) ** self.split_tokens
        p_survive = np.ones_like(p_collide)
        for _ in range(100):
            p_survive = 1 - (1 - p_collide * p_survive) ** self.branches
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - (1 - p_collide * p_survive) ** runs) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch tokens for a pair at the threshold."""
        p, n = self.threshold, SKETCH_TOKENS
        return np.array(
            [comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def jaccard_join(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``copy_of``, ``n_links`` and ``n_linked_texts``.

    Two documents are linked if their similarity is at least the threshold. ``class_id`` is the smallest id in the
    connected component, and ``copy_of`` the smallest id with the same shingle set. ``n_links`` counts linked
    documents, including exact duplicates. ``n_linked_texts`` counts their distinct shingle sets, excluding the
    document's own.

    Null text is treated as empty. Texts without words are linked only to identical texts; see ``Shingler``.
    Rows with a null id are dropped. Rows with the same id count as one document, whose text is chosen by hash.
    Other columns are ignored.
    """
    texts = documents.select(
        col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    ).dropna(subset="id")
    output_path = new_scratch_path(documents.sparkSession)
    with temporary_tables():
        return materialize(
            _assign_duplicate_classes(texts, config).withColumnRenamed("id", id_column),
            output_path,
        )


def drop_near_duplicates(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` class, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are passed through without comparison.
    """
    classes = jaccard_join(documents, config, id_column, text_column)
    rows = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    dropped_ids = classes.filter(col(id_column) != col("class_id")).select(
        col(id_column).alias("id")
    )
    repeated_ids = materialize(
        rows.dropna(subset="id").groupBy("id").count().filter("count > 1").select("id")
    )
    result = rows.join(
        broadcast_if_small(dropped_ids.union(repeated_ids)), "id", "anti"
    )
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(
            repeated_ids.join(dropped_ids, "id", "anti"), "id", "semi"
        )
        deduped = repeated_rows.withColumn(
            "text_hash", xxhash64(col("row")[text_column])
        ).dropDuplicates(["id", "text_hash"])
        result = result.union(deduped.drop("text_hash"))
    return result.select("row.*")


def _assign_duplicate_classes(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, config))
    grouped = with_group_aggregates(
        sketches, "digest", "id", {"copy_of": ("min", "id"), "copies": ("sum", "1")}
    )
    copies = materialize(grouped.select("id", "copy_of", "copies"))
    distinct_sets = sketches.join(
        broadcast_if_small(copies.filter("id != copy_of").select("id")), "id", "anti"
    )

    components = connected_components(
        materialize(_find_candidate_edges(distinct_sets, config))
    )
    roots = components.select(col("root").alias("id"), "root").distinct()
    members = (
        components.union(roots)
        .join(sketches.select("id", "text_hash", "size"), "id")
        .join(copies, "id")
    )
    links = materialize(
        compute_exact_links(
            materialize(members.drop("copy_of")),
            texts,
            config.threshold,
            config.shingle_words,
        )
    )

    degrees = links.groupBy("id").agg(
        F.sum("texts").alias("texts"), F.sum("documents").alias("documents")
    )
    link_stats = degrees.join(
        connected_components(links.select("id", "root")), "id", "left"
    )
    return salted_left_join(
        copies, link_stats.withColumnRenamed("id", "copy_of"), "copy_of", spread="id"
    ).selectExpr(
        "id",
        "coalesce(root, copy_of) AS class_id",
        "copy_of",
        "copies - 1 + coalesce(documents, 0) AS n_links",
        "coalesce(texts, 0) AS n_linked_texts",
    )


def _compute_sketches(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute the shingle set ``digest`` and ``size``, the MinHash ``sketch`` and ``bits`` for each id.

    ``bits`` packs the lowest bit of each of the first 64 sketch tokens.
    """

    def make_batch_sketcher():
        shingler = Shingler(config.shingle_words)
        sketcher = MinHashSketcher(config.seed)

        def sketch_batch(batch: pa.Array) -> pa.Array:
            shingle_sets = shingler(batch.to_pylist())
            tokens = np.array([sketcher(shingles) for shingles in shingle_sets])
            columns = {
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
                ),
                "size": pa.array(
                    [len(shingles) for shingles in shingle_sets], pa.int32()
                ),
                "bits": pa.array(np.packbits(tokens[:, :64] & 1).view("<i8")),
                "sketch": pa.array([row.tobytes() for row in tokens]),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        return sketch_batch

    sketches = texts.select(
        "id",
        xxhash64("text").alias("text_hash"),
        apply_text_udf("text", make_batch_sketcher, _SKETCH_TYPE),
    )
    packed = sketches.toDF("id", "text_hash", "own").selectExpr(
        "id", "struct(text_hash, own.*) AS own"
    )
    return packed.groupBy("id").agg(F.max("own").alias("own")).select("id", "own.*")


def _split(bucket: Column, num_branches: int, config: ChosenPathConfig) -> Column:
    """Explode to one row per branch, hashing the tokens at that branch's sampled positions into a child bucket."""

    def hash_child_bucket(branch: Column) -> Column:
        hashes = [xxhash64(bucket, branch, lit(i)) for i in range(config.split_tokens)]
        tokens = [
            substring("sketch", 2 * pmod(h, lit(SKETCH_TOKENS)).cast("int") + 1, 2)
            for h in hashes
        ]
        return xxhash64(bucket, branch, *tokens)

    return explode(transform(sequence(lit(1), lit(num_branches)), hash_child_bucket))


def _find_candidate_edges(
    distinct_sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return edges connecting all candidate near-duplicates. All runs are processed together, level by level."""
    initial_buckets = distinct_sets.select(
        "id", _split(lit(config.seed), config.runs, config).alias("bucket")
    )
    with_counts = with_group_aggregates(
        initial_buckets, "bucket", "id", {"members": ("sum", "1")}
    )
    level = materialize(
        with_counts.filter("members > 1").select("id", "bucket", "members")
    )
    # Most sets have no collision in any of their initial buckets and are pruned here.
    candidate_ids = broadcast_if_small(level.select("id"))
    sketches = materialize(
        distinct_sets.select("id", "bits", "sketch").join(candidate_ids, "id", "semi")
    )

    is_small = col("members") <= config.small_bucket
    leaves = [level.filter(is_small).select("id", "bucket")]
    dense_edges = []
    pending = level.filter(~is_small).drop("members").join(sketches, "id")
    has_pending = not level.filter(~is_small).isEmpty()
    while has_pending:
        level = materialize(_with_bucket_statistics(pending).filter("members > 1"))
        is_dense = col("similarity") >= config.crowd_similarity
        leaves.append(level.filter(is_small).select("id", "bucket"))
        dense_edges.append(level.filter(~is_small & is_dense).select("id", "anchor"))
        to_split = level.filter(~is_small & ~is_dense)
        pending = to_split.select(
            "id",
            "bits",
            "sketch",
            _split(col("bucket"), config.branches, config).alias("bucket"),
        )
        has_pending = not to_split.isEmpty()
    return reduce(
        DataFrame.union,
        dense_edges,
        _brute_force_edges(reduce(DataFrame.union, leaves), sketches, config),
    )


def _with_bucket_statistics(df: DataFrame) -> DataFrame:
    """Add each bucket's size as ``members``, its smallest id as ``anchor``, and its mean pairwise ``similarity``.

    Two sets match on a bit with probability (1 + similarity) / 2, so the mean is estimated from the bias of each bit.
    """
    bit_sums = {f"ones{bit}": ("sum", f"getbit(bits, {bit})") for bit in range(64)}
    totals = with_group_aggregates(
        df,
        "bucket",
        "id",
        {"members": ("sum", "1"), "anchor": ("min", "id"), **bit_sums},
    )
    similarity_sum = " + ".join(
        f"pow(2 * {name} / members - 1, 2)" for name in bit_sums
    )
    return totals.selectExpr(
        *df.columns,
        "members",
        "anchor",
        f"({similarity_sum}) / {len(bit_sums)} AS similarity",
    )


def _brute_force_edges(
    leaves: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return edges connecting sets with similar sketches in each small bucket. Identical buckets are deduplicated."""
    id_lists = leaves.groupBy("bucket").agg(sort_array(collect_list("id")).alias("ids"))
    members = (
        id_lists.groupBy("ids")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", explode("ids").alias("id"))
    )
    buckets = (
        members.join(sketches, "id")
        .groupBy("bucket")
        .agg(collect_list(struct("id", "sketch")).alias("sets"))
    )
    min_agreement = config.min_agreement

    @arrow_udf("array<int>")
    def find_bucket_roots(sketch_lists: pa.Array) -> pa.Array:
        roots = []
        for bucket in sketch_lists:
            tokens = np.frombuffer(b"".join(bucket.as_py()), "<u2").reshape(
                -1, SKETCH_TOKENS
            )
            roots.append(
                find_component_roots(
                    (tokens[:, None] == tokens).sum(2, dtype=np.uint16) >= min_agreement
                )
            )
        return pa.array(roots, pa.list_(pa.int32()))

    with_roots = buckets.select(
        col("sets.id").alias("ids"), posexplode(find_bucket_roots("sets.sketch"))
    )
    return with_roots.filter("pos != col").selectExpr(
        "ids[pos] AS id", "ids[col] AS anchor"
    )
