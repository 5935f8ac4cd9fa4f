"""Strict JSON Lines parsing (one object per line) using only built-in Spark functions.

Spark's parser normalizes numbers and does not report whether a value returned as text was a JSON string. Every
string and number is therefore *tagged* first: ``"a"`` becomes ``":a"`` and ``1.50`` becomes ``"1.50:"``. When parsed
as text, a value's first character then identifies its type, and numbers keep their original digits.

``cast_tagged_value`` converts a tagged value to a *field type*: ``"string"``, ``"bigint"``, ``"double"``,
``"boolean"``, a list holding one element type, a dict of types by field name, or ``"text"`` to accept any value.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

FieldType = str | list | dict

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_KEY = rf'"{_STRING_CONTENT}"\s*+:'
# Each match is anchored to the end of the previous one, so a match never starts inside a string.
_NEXT_SCALAR = (
    rf'\G((?:[^"\d-]++|{_KEY})*+)(?:"({_STRING_CONTENT})"|({_NUMBER})(?=\s*+[,\]}}]))'
)
_NEXT_TAGGED = rf'\G((?:[^"]++|{_KEY})*+)(?:"([^":]++):"|("):({_STRING_CONTENT}"))'
_GUARD = "\x00"


def parse_object(line: Column, field_names: Sequence[str]) -> Column:
    """Return an array of tagged values for ``field_names``, or null unless the line is exactly one JSON object.

    For duplicate keys, the last value is used. Spark's parser stops after the first value and ignores
    trailing content, so the line is wrapped in an array between two guard objects. Each guard contains
    an untagged string, which the input cannot forge.
    """
    guard = '{"\\u0000":"guard"}'
    tagged = regexp_replace(line, _NEXT_SCALAR, '$1"$3:$2"')
    envelope = concat(lit(f'{{"items":[{guard},'), tagged, lit(f",{guard}]}}"))
    schema = (
        StructType()
        .add("items", ArrayType(_build_string_schema([_GUARD, *field_names])))
        .add("bad", "string")
    )

    def unwrap_envelope(parsed: Column) -> Column:
        first, record, last = (get(parsed["items"], index) for index in range(3))
        has_valid_guards = (
            (size(parsed["items"]) == 3)
            & (first[_GUARD] == "guard")
            & (last[_GUARD] == "guard")
        )
        return when(
            parsed["bad"].isNull() & has_valid_guards & record.isNotNull(),
            _values(record, len(field_names) + 1, skip=1),
        )

    return _bind_once(
        from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def cast_tagged_value(value: Column, field_type: FieldType) -> Column:
    """Cast a tagged value to ``field_type``, or null on a type mismatch. ``"text"`` returns non-strings as JSON."""
    if isinstance(field_type, list):
        items = from_json(value, "array<string>")
        return when(
            value.startswith("["),
            transform(items, lambda item: cast_tagged_value(item, field_type[0])),
        )
    if isinstance(field_type, dict):
        values = _bind_once(
            from_json(value, _build_string_schema(field_type)),
            lambda fields: _values(fields, len(field_type)),
        )
        return when(
            value.startswith("{"),
            _bind_once(values, lambda tagged: struct(*cast_fields(tagged, field_type))),
        )
    string_value = when(value.startswith(":"), substr(value, lit(2)))
    if field_type == "string":
        return string_value
    if field_type == "text":
        untagged = regexp_replace(value, _NEXT_TAGGED, "$1$2$3$4")
        return string_value.when(
            value.endswith(":"), _extract_number_text(value)
        ).otherwise(untagged)
    if field_type == "boolean":
        return when(value.isin("true", "false"), value == "true")
    return when(
        value.rlike(r"^-?\d+:" if field_type == "bigint" else r"^[\d-]"),
        _extract_number_text(value).try_cast(field_type),
    )


def cast_fields(values: Column, field_types: Mapping[str, FieldType]) -> list[Column]:
    """Cast each tagged value to a named column. ``values`` must be in the same order as ``field_types``."""
    indexed_fields = enumerate(
        zip(disambiguate_column_names(field_types), field_types.values())
    )
    return [
        cast_tagged_value(values[index], field_type).alias(name)
        for index, (name, field_type) in indexed_fields
    ]


def disambiguate_column_names(field_names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to each name that collides with an earlier one, as column names are case-insensitive."""
    name_counts, column_names = Counter(), []
    for name in field_names:
        name_counts[name.lower()] += 1
        column_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
    return column_names


def _build_string_schema(field_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _values(struct_col: Column, num_fields: int, skip: int = 0) -> Column:
    """Convert a struct of strings to an array. Select by position, as Spark resolves field names case-insensitively."""
    indexed_struct = struct_col.cast(_build_string_schema(map(str, range(num_fields))))
    return array(*(indexed_struct[str(index)] for index in range(skip, num_fields)))


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _extract_number_text(tagged_number: Column) -> Column:
    return substring_index(tagged_number, ":", 1)
