"""Encode text, categorical and numeric columns as feature vectors in the ``functions.vectors`` format."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import NumericType

from emberline.functions import vectors
from emberline.functions.text import tokenize
from emberline.operators.ranking import rank_all
from emberline.workspace import materialize


def hash_terms(
    df: DataFrame, column: str, num_features: int, out: str = "features"
) -> DataFrame:
    """Add a sparse term frequency vector hashed into ``num_features`` buckets. Null text has no tokens."""
    tokenized_df = df.withColumn("_tokens", coalesce(tokenize(col(column)), array()))
    hashed_df = HashingTF(
        numFeatures=num_features, inputCol="_tokens", outputCol=out
    ).transform(tokenized_df)
    return hashed_df.withColumn(out, vectors.from_mllib(col(out))).drop("_tokens")


def assemble(
    rows: DataFrame, columns: Sequence[str], suffix: str = "", out: str = "features"
) -> DataFrame:
    """Concatenate the ``<column><suffix>`` columns into a new feature vector column.

    Inputs may be numbers, vectors or MLlib vectors, and must have no missing values.
    """
    _check_columns(columns)

    def to_vector(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, VectorUDT):
            return vectors.from_mllib(col(name))
        return (
            vectors.from_array(array(name))
            if isinstance(data_type, NumericType)
            else col(name)
        )

    return rows.withColumn(
        out, vectors.concatenate([to_vector(column + suffix) for column in columns])
    )


class CategoryIndex:
    """Maps categorical values to zero-based indices by descending frequency, then ascending value.

    MLlib's ``StringIndexer`` holds all values in the memory of a single process. This class stores the
    mapping in a distributed ``table`` with columns ``(column_name, category, category_index, n)`` and
    applies it with joins.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.table = table
        self.columns = list(columns)

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Build the index from the non-null values of all ``columns`` in a single pass."""
        _check_columns(columns)
        strings_df = rows.select(*(col(column).cast("string") for column in columns))
        values_df = strings_df.unpivot(
            [], list(columns), "column_name", "category"
        ).dropna()
        counts_df = values_df.groupBy("column_name", "category").agg(
            count("*").alias("n")
        )
        ranked_df = rank_all(counts_df, [desc("n"), "category"], group=["column_name"])
        category_index = (col("place") - 1).cast("int").alias("category_index")
        return cls(
            materialize(
                ranked_df.select("column_name", "category", category_index, "n")
            ),
            columns,
        )

    @cached_property
    def widths(self) -> dict[str, int]:
        """The number of categories in each column."""
        return dict.fromkeys(self.columns, 0) | dict(
            self.table.groupBy("column_name").count().collect()
        )

    def index(
        self, rows: DataFrame, suffix: str = "_index", allow_unseen: bool = False
    ) -> DataFrame:
        """Add each value's category index as ``<column><suffix>``, preserving nulls.

        A value not seen during fitting fails the job, or maps to null if ``allow_unseen`` is set.
        """
        indexed_df = rows
        for column in self.columns:
            lookup_df = self.table.filter(col("column_name") == column).select(
                col("category").alias("_category"),
                col("category_index").alias("_number"),
            )
            value = col(column).cast("string")
            category_index = col("_number")
            if not allow_unseen:
                error = raise_error(concat(lit(f"Unseen value in {column}: "), value))
                category_index = when(
                    category_index.isNull() & value.isNotNull(), error
                ).otherwise(category_index)
            joined_df = indexed_df.join(lookup_df, value == col("_category"), "left")
            indexed_df = joined_df.withColumn(column + suffix, category_index).drop(
                "_category", "_number"
            )
        return indexed_df

    def one_hot(
        self, rows: DataFrame, suffix: str = "_vector", allow_unseen: bool = False
    ) -> DataFrame:
        """One-hot encode each column as a sparse vector ``<column><suffix>`` with one dimension per category.

        Nulls, and unseen values if allowed, are encoded as zero vectors.
        """
        encoded = {
            name + suffix: vectors.one_hot(col(name + suffix), self.widths[name])
            for name in self.columns
        }
        return self.index(rows, suffix, allow_unseen).withColumns(encoded)


def _check_columns(columns: Sequence[str] | None) -> None:
    if not columns:
        raise ValueError("Name at least one column")
