"""Detect benchmark contamination in training documents using only built-in Spark functions.

An item is *contained* in a document if the document has at least a given fraction of the item's distinct
word shingles. Jaccard similarity is unsuitable because it decreases as the document gets longer.

1. Items are bucketed by size, in powers of two. An item's MinHash signature is its k smallest shingle
   hashes, where k exceeds the number of missing shingles allowed for the bucket's largest item.
2. A document's sketch for a bucket holds its hashes up to the maximum hash in those signatures, so it grows
   with the document. A bucket is skipped for documents too short to contain any of its items.
3. A document is a candidate for an item if its sketch matches enough of the signature. The choice of k
   guarantees no false negatives.
4. Candidates are verified by exact shingle comparison.

Words are lowercased runs of letters, marks and digits. Text shorter than one shingle, including null or
empty text, has no shingles: such an item matches nothing and such a document is never flagged.
Each row is evaluated on its own text, even if its id is null or duplicated.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    concat_ws,
    count,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from emberline.llm.grouping import broadcast_if_small
from emberline.operators.frames import with_column_evaluated_once
from emberline.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Minimum number of signature hashes to match, so that a single common phrase does not produce a candidate.
_EXTRA_SIGNATURE_HASHES = 2
_WORD = r"[a-z\p{L}\p{M}\p{N}]+"


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, row_hash, item_id, containment)`` for each benchmark item contained in a document.

    ``documents`` needs ``doc_id`` and ``text``, and ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. ``row_hash`` distinguishes different texts with the same id. Duplicate rows produce a single match.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1] and a shingle needs at least one word"
        )
    texts = documents.select("doc_id", _row_hash().alias("row_hash"), "text")
    distinct_items = items.select("item_id", "text").distinct()
    indexed_items = materialize(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    item_shingles = materialize(
        _build_item_shingles(indexed_items.drop("item_id"), threshold, shingle_words)
    )
    candidates = materialize(
        _find_candidates(texts, item_shingles.filter("in_signature"), shingle_words)
    )

    candidate_docs = texts.drop("doc_id").join(
        broadcast_if_small(candidates.select("row_hash")), "row_hash", "semi"
    )
    doc_shingles = _explode_shingles(candidate_docs, shingle_words).join(
        broadcast_if_small(item_shingles.select("hash")), "hash", "semi"
    )
    expected_shingles = candidates.join(
        item_shingles.select("item", "shingle", "size", "required"), "item"
    )
    overlap = expected_shingles.join(
        doc_shingles.select("row_hash", "shingle").distinct(), ["row_hash", "shingle"]
    )
    contained = (
        overlap.groupBy("doc_id", "row_hash", "item", "size", "required")
        .count()
        .filter("count >= required")
    )
    matches = contained.join(indexed_items.select("item", "item_id"), "item")
    return materialize(
        matches.selectExpr(
            "doc_id", "row_hash", "item_id", "count / size AS containment"
        )
    )


def flag_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment)`` per row, with its maximum containment or 0 if unmatched.

    ``options`` are passed to ``find_contamination``.
    """
    matches = find_contamination(documents, items, **options)
    match_stats = matches.groupBy(struct("doc_id", "row_hash").alias("row")).agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    row_keys = documents.select(
        struct("doc_id", _row_hash().alias("row_hash")).alias("row")
    )
    flagged = row_keys.join(match_stats, "row", "left").fillna(
        0, ["n_items", "containment"]
    )
    return flagged.select(
        "row.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop contaminated rows, keeping all columns. ``options`` are passed to ``find_contamination``."""
    matches = find_contamination(documents, items, **options)
    contaminated = broadcast_if_small(
        matches.select(col("doc_id").alias("id"), "row_hash")
    )
    join_condition = documents["doc_id"].eqNullSafe(contaminated["id"]) & (
        _row_hash() == contaminated["row_hash"]
    )
    return documents.join(contaminated, join_condition, "anti")


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its ``hash`` and the text's shingle count (``positions``)."""
    keys = [name for name in texts.columns if name != "text"]
    tokenized = with_column_evaluated_once(
        texts, "text", regexp_extract_all(lower("text"), lit(_WORD), 0)
    )
    with_positions = tokenized.withColumn(
        "positions", F.size("text") - (width - 1)
    ).filter("positions > 0")
    shifted = [
        F.slice("text", start + 1, col("positions")).alias(f"word{start}")
        for start in range(width)
    ]
    words = [f"word{start}" for start in range(width)]
    exploded = with_positions.select(
        *keys, "positions", inline(arrays_zip(*shifted)).alias(*words)
    )
    return exploded.select(
        *keys,
        "positions",
        concat_ws(" ", *words).alias("shingle"),
        xxhash64(*words).alias("hash"),
    )


def _build_item_shingles(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each item's distinct shingles with its size bucket, signature membership and required match counts."""

    def min_overlap(size: Column) -> Column:
        return ceil(size * threshold - 1e-9)

    shingles = materialize(
        _explode_shingles(items, width).select("item", "shingle", "hash").distinct()
    )
    # Rank shingles shared by many items last for the signature, as they would pair a document with all those items.
    common_hashes = materialize(
        shingles.groupBy("hash").agg(count("*").alias("items")).filter("items > 1")
    )
    item_window = Window.partitionBy("item")
    ranked = shingles.join(
        broadcast_if_small(common_hashes), "hash", "left"
    ).withColumns(
        {
            "size": count("*").over(item_window),
            "rank": row_number().over(item_window.orderBy("items", "hash")),
        }
    )
    size = col("size")
    bucket_max_size = F.pow(2, ceil(log2(size))).cast("bigint")
    signature_length = least(
        bucket_max_size - min_overlap(bucket_max_size) + _EXTRA_SIGNATURE_HASHES, size
    )
    return ranked.drop("items").withColumns(
        {
            "size_partition": bucket_max_size,
            "required": min_overlap(size),
            "in_signature": col("rank") <= signature_length,
            "required_hits": signature_length - (size - min_overlap(size)),
        }
    )


def _find_candidates(texts: DataFrame, signatures: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, row_hash, item)`` where a document's sketch matches enough of an item's signature."""
    # Safe to collect: there is only one row per power of two.
    buckets = (
        signatures.groupBy("size_partition")
        .agg(F.min("required"), F.max("hash"))
        .collect()
    )
    in_sketch = [
        (col("positions") >= min_size) & (col("hash") <= max_hash)
        for _, min_size, max_hash in buckets
    ]
    sketches = _explode_shingles(texts, width).filter(
        reduce(or_, in_sketch, lit(False))
    )
    hits = sketches.join(
        broadcast_if_small(signatures.select("hash", "item", "required_hits")), "hash"
    )
    hit_counts = hits.groupBy("doc_id", "row_hash", "item", "required_hits").count()
    return hit_counts.filter("count >= required_hits").select(
        "doc_id", "row_hash", "item"
    )
