"""Helpers for running NumPy and Arrow code over columns in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20


def sanitize_utf8(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole string or binary values, each at most ``max_bytes`` plus one value."""
    if len(values):
        end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
        num_slices = -(-end_offsets[-1] // max_bytes)
        for start, end in pairwise(
            find_run_offsets((end_offsets - 1) * num_slices // end_offsets[-1])
        ):
            yield values[start:end]


def apply_text_udf(
    text: Column | str,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function to slices of whole texts. ``factory`` is called once per task to create the function."""
    return apply_text_iterator_udf(
        text, lambda chunks: map(factory(), chunks), return_type, SLICE_BYTES
    )


def apply_text_iterator_udf(
    text: Column | str,
    transform: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``transform`` to each task's text slices. It must yield one value per text, in arrays of any length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transform(
            chunk for batch in batches for chunk in iter_slices(batch, max_bytes)
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_utf8(text))


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch[start : start + 256].columns)
            )


def map_to_rows(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields narrow rows as tuples."""
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = transform(batches)
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(list_offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``list_offsets``."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)
