"""Output writers. All of them fail if the target already exists instead of overwriting it."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from emberline.filesystem import SharedPath
from emberline.operators.frames import union_named_tables
from emberline.sources.files import CSV_DIALECT
from emberline.workspace import materialize

FORMATS = ("csv", "json", "parquet", "avro")

# Spark bundles the Avro data source, but only an optional module registers its short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}
# CSV stores null as an empty field and the empty string as "". Spark's reader only distinguishes them
# when nullValue is non-empty, so use a newline, which no single-line field can match.
_WRITE_OPTIONS = {"csv": CSV_DIALECT}
_READ_OPTIONS = {"csv": {**CSV_DIALECT, "nullValue": "\n"}}


def write_table(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` as headerless CSV, JSON Lines, Parquet or Avro."""
    options = _WRITE_OPTIONS.get(file_format, {})
    df.write.format(_resolve_provider(file_format)).mode("errorifexists").options(
        **options
    ).save(path)


def read_written_table(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by ``write_table``. Multiline CSV fields are not supported."""
    options = _READ_OPTIONS.get(file_format, {})
    return (
        spark.read.format(_resolve_provider(file_format))
        .schema(schema)
        .options(**options)
        .load(path)
    )


def _resolve_provider(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return _PROVIDERS.get(file_format, file_format)


def export(
    df: DataFrame,
    folder: str,
    formats: Sequence[str] = FORMATS,
    single_file: bool = False,
) -> DataFrame:
    """Materialize ``df`` once, write it to ``folder/<format>`` for each format, and return the union of the outputs.

    The result has a leading ``format`` column. Nothing is written if any target exists.
    ``single_file`` writes each format in a single task, so use it only for small results.
    """
    spark = df.sparkSession
    target_paths = {file_format: f"{folder}/{file_format}" for file_format in formats}
    for file_format, path in target_paths.items():
        _resolve_provider(file_format)
        SharedPath(spark, path).require_absent()

    pending_paths = dict(target_paths)
    if single_file:
        source_df = materialize(df).coalesce(1)
    else:
        # If Parquet output is requested, reuse it as the source for the other formats.
        source_df = materialize(df, pending_paths.pop("parquet", None))
    for file_format, path in pending_paths.items():
        write_table(source_df, path, file_format)
    dfs_by_format = {
        name: read_written_table(spark, path, name, df.schema)
        for name, path in target_paths.items()
    }
    return union_named_tables(dfs_by_format, "format")


def write_run(lines_df: DataFrame, folder: str) -> str:
    """Write a single-column DataFrame as text to a new ``folder/run/<uuid>/txt`` and return that path."""
    path = f"{folder}/run/{uuid4()}/txt"
    lines_df.write.text(path)
    return path


class IngestResult(NamedTuple):
    """Stored ingestion output: a typed ``table`` of valid rows and a ``quarantine`` of rejected input rows."""

    table: DataFrame
    quarantine: DataFrame


def write_with_quarantine(parsed_df: DataFrame, folder: str) -> IngestResult:
    """Write parsed rows in a single pass, partitioned by validation outcome.

    Valid rows go to ``folder/outcome=accepted`` without their raw ``line``. Rejected rows go to
    ``folder/outcome=rejected`` with their original input and the rejection reason in ``fault``.
    """
    is_rejected = col("fault").isNotNull()
    output_df = parsed_df.withColumn(
        "outcome", when(is_rejected, "rejected").otherwise("accepted")
    )
    if "line" in parsed_df.columns:
        output_df = output_df.withColumn("line", when(is_rejected, col("line")))
    output_df.write.partitionBy("outcome").parquet(folder)
    stored_df = parsed_df.sparkSession.read.schema(output_df.schema).parquet(folder)
    return IngestResult(
        stored_df.filter(col("outcome") == "accepted").drop("outcome", "fault", "line"),
        stored_df.filter(col("outcome") == "rejected").drop("outcome"),
    )
