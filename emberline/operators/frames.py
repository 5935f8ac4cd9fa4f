"""DataFrame utilities shared across operators."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters or lambdas.

    Spark inlines the expression of a plain projection into filters and lambdas, so it is evaluated
    repeatedly. Wrapping it in a generator prevents this, because generator output cannot be inlined.
    """
    return df.withColumn(name, explode(array(expression)))


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the tables with the source table name as the first column. Missing columns are filled with nulls."""
    tagged_dfs = [
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*version_columns)).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it starts no Python worker."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
