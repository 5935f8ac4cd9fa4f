"""Field splitting and numeric parsing expressions that never fail a job on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit, replace, rtrim, split, when

_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 340


def split_drop_trailing_empty(text: Column, pattern: str, separators: str) -> Column:
    """Split on ``pattern``, which must match the characters in ``separators``, and drop trailing empty fields.

    Other empty fields are kept. An empty string yields one empty field; a separator-only string yields an empty array.
    """
    trimmed = rtrim(text, lit(separators))
    has_only_separators = (trimmed == "") & (text != "")
    return when(has_only_separators, array().cast("array<string>")).otherwise(
        split(trimmed, pattern)
    )


def split_record(line: Column, separator: str) -> Column:
    """Split a single line on the literal ``separator``, left to right, and drop trailing empty fields."""
    return split_drop_trailing_empty(
        replace(line, lit(separator), lit("\n")), "\n", "\n"
    )


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign. Return null for padded or invalid input and on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing an exponent and surrounding spaces. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL), when(is_finite(number), number))


def is_finite(number: Column) -> Column:
    """Return whether a number is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def format_plain_decimal(number: Column) -> Column:
    """Format a float or double in its shortest form with at least one decimal place and no scientific notation."""
    shortest = number.cast("string")
    fixed_point = call_function(
        "format_number", shortest.cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
    )
    return when(shortest.contains("E"), fixed_point).otherwise(shortest)
