"""Schema inference for JSON Lines data.

Spark's JSON reader merges the schema in a single process, drops fields that only ever contain ``{}``, and
treats the elements of a top-level array as records. This module merges types per field in a grouped aggregation.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    regexp_extract,
    schema_of_variant,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import ArrayType, DataType, FractionalType, StructType

from emberline.functions.json_lines import FieldType, parse_object
from emberline.session import clone_session

# Maps the prefix of a merged variant type to its schema type name. All other types default to string.
_TYPE_NAMES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each line that is a single JSON object into a ``record`` column mapping field names to values.

    Duplicate keys in a variant can only be allowed through a Spark config, so the result uses a cloned session.
    """
    lines_df = clone_session(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ).read.text(path)
    objects_df = lines_df.filter(parse_object(col("value"), []).isNotNull())
    return objects_df.select(from_json("value", "map<string, variant>").alias("record"))


def describe_fields(records_df: DataFrame) -> DataFrame:
    """Return ``(field, data_type, nested_type)`` for each top-level field, inferred from all of its values."""
    types_df = (
        _explode_fields(records_df)
        .groupBy("field")
        .agg(schema_of_variant_agg("value").alias("nested_type"))
    )
    type_names = [
        when(col("nested_type").startswith(prefix), name)
        for prefix, name in _TYPE_NAMES.items()
    ]
    return types_df.select(
        "field", coalesce(*type_names, lit("string")).alias("data_type"), "nested_type"
    )


def infer_field_types(
    records_df: DataFrame, declared: dict[str, FieldType]
) -> dict[str, FieldType]:
    """Return the types of the ``declared`` fields, followed by those inferred for all other fields at any depth.

    A field with conflicting types falls back to ``"text"``, unless it is declared, in which case values
    that do not match the declared type are ignored.
    """
    shape = regexp_extract(schema_of_variant("value"), "^(OBJECT|ARRAY|VOID)", 0).alias(
        "shape"
    )
    types_df = (
        _explode_fields(records_df)
        .groupBy("field", shape)
        .agg(schema_of_variant_agg("value"))
    )
    observed: dict[str, list[FieldType]] = {}
    for field, shape, variant_type in types_df.orderBy("field").collect():
        observed.setdefault(field, []).extend(
            []
            if shape == "VOID"
            else [_to_field_type(_parse_variant_type(variant_type))]
        )
    inferred = {}
    for field, candidates in observed.items():
        compatible = [
            dtype
            for dtype in candidates
            if field not in declared or type(dtype) is type(declared[field])
        ]
        inferred[field] = compatible[0] if len(compatible) == 1 else "text"
    return _merge_field_types(declared, inferred)


def _explode_fields(records_df: DataFrame) -> DataFrame:
    return records_df.select(explode("record").alias("field", "value"))


def _parse_variant_type(variant_type: str) -> DataType:
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", variant_type)
    )


def _to_field_type(data_type: DataType) -> FieldType:
    if isinstance(data_type, StructType):
        return {
            field.name: _to_field_type(field.dataType) for field in data_type
        } or "text"
    if isinstance(data_type, ArrayType):
        return [_to_field_type(data_type.elementType)]
    if isinstance(data_type, FractionalType):
        return "double"
    return (
        name if (name := data_type.simpleString()) in ("bigint", "boolean") else "text"
    )


def _merge_field_types(declared: FieldType, inferred: FieldType) -> FieldType:
    if isinstance(declared, dict) and isinstance(inferred, dict):
        return (
            declared
            | inferred
            | {
                name: _merge_field_types(dtype, inferred.get(name, dtype))
                for name, dtype in declared.items()
            }
        )
    return (
        inferred
        if isinstance(declared, list) and isinstance(inferred, list)
        else declared
    )
