"""Readers for raw input files."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from emberline.functions.json_lines import disambiguate_column_names
from emberline.operators.faults import BadInputError
from emberline.operators.ranking import POSITION_COLUMN, add_global_row_number
from emberline.session import clone_session

# Standard CSV quoting: embedded quotes are doubled, nothing else is escaped, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``line`` column, with one row per line."""
    return spark.read.text(path).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``(line_id, line)``, numbering lines from 1 across all files in file name order."""
    return _with_row_number(spark.read.text(path), "line_id").withColumnRenamed(
        "value", "line"
    )


def _with_row_number(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a 1-based row number to a file scan. The numbering is independent of input splits."""
    with_position_df = scan_df.select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias(POSITION_COLUMN),
    )
    return add_global_row_number(
        with_position_df, ["file_path", "file_block_start"], output_col
    ).select(output_col, *scan_df.columns)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines. Without a schema, Spark infers one in an extra pass over the files.

    If an object's field names differ only by case, at any nesting level, later ones get a numeric suffix.
    """
    if schema is not None:
        return spark.read.json(path, schema)
    inferred_schema = (
        clone_session(spark, {"spark.sql.caseSensitive": "true"}).read.json(path).schema
    )
    renamed_schema = _deduplicate_field_names(inferred_schema)
    if renamed_schema == inferred_schema:
        return spark.read.json(path, inferred_schema)
    lines_df = read_lines(spark, path).filter(col("line").rlike(r"\S"))
    return lines_df.select(
        inline(array(from_json("line", inferred_schema).cast(renamed_schema)))
    )


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = zip(disambiguate_column_names(data_type.names), data_type)
        return StructType(
            [
                StructField(name, _deduplicate_field_names(field.dataType))
                for name, field in fields
            ]
        )
    return (
        ArrayType(_deduplicate_field_names(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read delimited text. A schema is applied by position; without one, types are inferred in an extra pass.

    Empty fields and fields that cannot be parsed as their declared type are read as null.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=header,
        inferSchema=schema is None,
        **CSV_DIALECT,
    )


def read_samples(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """Read ``(sample_id, *features, label)`` from CSV files with a header.

    Columns are matched by position, and the features and label are read as doubles. If the leading ID
    column is missing, rows are numbered from 0 in file name order.
    """
    schema_ddl = ", ".join(f"{name} double" for name in (*features, "label"))
    header = read_lines(spark, path).first()
    num_columns = len(next(csv.reader(header))) if header else None
    if num_columns == len(features) + 1:
        return _with_row_number(
            read_csv(spark, path, schema_ddl), "sample_id"
        ).withColumn("sample_id", col("sample_id") - 1)
    if num_columns not in (None, len(features) + 2):
        raise BadInputError(
            f"Expected an id, {len(features)} features and a label, but {path} has {num_columns} columns"
        )
    return read_csv(spark, path, f"sample_id bigint, {schema_ddl}")


def read_snippets(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(passage, snippet_text, class_name)`` from headerless tab-separated files."""
    return read_csv(
        spark,
        path,
        "passage string, snippet_text string, class_name string",
        "\t",
        header=False,
    )


def read_mail_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(label, file_name)`` from headerless space-separated files, keeping labels as strings."""
    return read_csv(spark, path, "label string, file_name string", " ", header=False)
