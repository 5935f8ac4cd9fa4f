"""Sparse vectors represented as struct columns: ``struct<width, entries: array<struct<index, value>>>``.

MLlib's encoders store schema metadata for every vector dimension, which stalls query planning at a few
hundred thousand categories. The cost of these expressions is independent of width. Use ``to_mllib`` and
``from_mllib`` to interoperate with MLlib stages.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnan,
    lit,
    sequence,
    size,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType


def make_entry(index: Column, value: Column) -> Column:
    """Build an ``(index, value)`` struct for a vector's ``entries``."""
    return struct(index.alias("index"), value.cast("double").alias("value"))


def _make_vector(width: Column, entries: Column) -> Column:
    return struct(width.alias("width"), entries.alias("entries"))


def from_array(values: Column) -> Column:
    """Convert a numeric array to a vector."""
    return _make_vector(
        size(values), transform(values, lambda value, index: make_entry(index, value))
    )


def one_hot(index: Column, width: int) -> Column:
    """One-hot encode ``index``. A null index produces a zero vector."""
    return _make_vector(
        lit(width),
        when(index.isNull(), array()).otherwise(array(make_entry(index, lit(1)))),
    )


def concatenate(vectors: Sequence[Column]) -> Column:
    """Concatenate vectors in order."""

    def shift_indices(vector: Column, offset: Column) -> Column:
        return transform(
            vector["entries"],
            lambda entry: make_entry(entry["index"] + offset, entry["value"]),
        )

    *offsets, width = accumulate(
        (vector["width"] for vector in vectors), initial=lit(0)
    )
    return _make_vector(width, concat(*map(shift_indices, vectors, offsets)))


def from_mllib(vector: Column) -> Column:
    """Convert a sparse or dense MLlib vector to the struct representation."""
    udt_struct = unwrap_udt(vector)
    width = coalesce(udt_struct["size"], size(udt_struct["values"]))
    indices = coalesce(udt_struct["indices"], sequence(lit(0), width - 1))
    return _make_vector(
        width, arrays_zip(indices.alias("index"), udt_struct["values"].alias("value"))
    )


def to_mllib(vector: Column) -> Column:
    """Convert to a sparse MLlib vector. A JSON round trip is the only way to build the UDT without leaving the JVM."""
    udt_struct = struct(
        lit(0).alias("type"),
        vector["width"].alias("size"),
        vector["entries"]["index"].alias("indices"),
        vector["entries"]["value"].alias("values"),
    )
    return from_json(to_json(array(udt_struct)), ArrayType(VectorUDT()))[0]


def decode_one_hot(vector: Column) -> Column:
    """Return the index of the first entry that is not zero, NaN or null. Return null if there is none."""
    return get(F.filter(vector["entries"], lambda entry: _is_set(entry["value"])), 0)[
        "index"
    ]


def decode_flags(columns: Sequence[str]) -> Column:
    """Decode a one-hot vector stored as one column per flag, following the same rules as ``decode_one_hot``."""
    return coalesce(
        *(when(_is_set(col(name)), index) for index, name in enumerate(columns))
    )


def _is_set(flag: Column) -> Column:
    return (flag != 0) & ~isnan(flag)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two numeric arrays in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
