"""Helpers for separating valid and rejected input rows.

Every parser preserves all input rows and adds typed columns plus a ``fault`` column, which is null for
valid rows and holds an error code otherwise. Valid and rejected rows therefore always add up to the input.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class BadInputError(ValueError):
    """Raised when invalid input must fail the job, such as a malformed line in a strict load."""


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the ``fault`` and raw ``line`` columns."""
    return parsed_df.filter(col("fault").isNull()).drop("fault", "line")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original input and ``fault`` code."""
    return parsed_df.filter(col("fault").isNotNull())


def require_no_errors(
    parsed_df: DataFrame, faults: Collection[str] | None = None
) -> None:
    """Raise ``BadInputError`` if any row has an error. If ``faults`` is given, check only those codes."""
    rejected_df = (
        get_rejected_rows(parsed_df)
        if faults is None
        else parsed_df.filter(col("fault").isin(*faults))
    )
    first_error = rejected_df.select("fault", "line").first()
    if first_error is not None:
        raise BadInputError(f"Bad {first_error.fault} in line {first_error.line!r}")
