"""Deterministic, hash-based sampling by row key."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, conv, lit, md5, substring

# Default seed for all data splits and estimators.
DEFAULT_SEED = 1234


def deterministic_uniform(*key_cols: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 hash of ``seed:key:key``.

    Null keys hash as empty strings. Unlike ``rand``, the result is stable across runs, clusters and task retries.
    Equal keys get the same value, so duplicate rows never leak across a train/test split.
    """
    if not key_cols:
        raise ValueError("A draw needs at least one key column")
    key_parts = [coalesce(col(key).cast("string"), lit("")) for key in key_cols]
    digest = md5(concat_ws(":", lit(str(seed)), *key_parts))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)
