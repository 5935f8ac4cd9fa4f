"""Restore archived tables to their raw file formats, for use as input to file-based jobs.

Each function writes a new scratch folder from the executors and returns its path.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract

from emberline.filesystem import SharedPath, publishing, resolve_task_filesystem
from emberline.sources.files import CSV_DIALECT
from emberline.sources.folders import BYTE_ORDER_MARK, to_storage_name
from emberline.workspace import new_scratch_path

# Replaced in output paths with the writing task's partition ID. NUL cannot occur in a real file name.
_TASK_ID_PLACEHOLDER = "\0"


def restore_lines(df: DataFrame) -> str:
    """Write the ``line`` column to text files in no particular order."""
    folder = new_scratch_path(df.sparkSession)
    df.select("line").write.text(folder)
    return folder


def restore_ordered_lines(df: DataFrame) -> str:
    """Write text files that preserve ``line_id`` order when read in file name order."""
    return restore_lines(df.orderBy("line_id"))


def restore_csv(df: DataFrame, sep: str = ",", header: bool = True) -> str:
    """Write ``df`` to delimited files, preserving column order."""
    folder = new_scratch_path(df.sparkSession)
    # With a whitespace delimiter, an unquoted all-null row would be a blank line, which readers skip.
    df.write.csv(folder, sep=sep, header=header, quoteAll=sep.isspace(), **CSV_DIALECT)
    return folder


def restore_text_folder(text_lines: DataFrame) -> str:
    """Write ``(file_path, line)`` rows to a folder tree, preserving each line's subfolder and file extension.

    Each task writes its own part files, so a very large file never passes through a single task. Readers strip
    one byte order mark (BOM) per file, so each part file starts with one to preserve any BOM in the data.
    """
    subfolder = regexp_extract("file_path", r"(?s)^.*/", 0)
    suffix = regexp_extract("file_path", r"\.\w+\z", 0)
    chunks_df = text_lines.select(
        concat(subfolder, lit(f"part-{_TASK_ID_PLACEHOLDER}"), suffix).alias("path"),
        concat("line", lit("\n")).cast("binary").alias("content"),
    )
    return _write_files(chunks_df.sortWithinPartitions("path"), BYTE_ORDER_MARK)


def restore_mail_folder(messages: DataFrame) -> str:
    """Write one file per ``(file_name, raw_bytes)`` row, named by ``to_storage_name``. Rows with nulls are skipped."""
    return _write_files(
        messages.selectExpr("file_name AS path", "raw_bytes AS content").dropna()
    )


def _write_files(chunks_df: DataFrame, prefix_bytes: bytes = b"") -> str:
    """Write consecutive ``(path, content)`` rows with the same path to one file.

    Spark's built-in writers do not support custom file names.
    """
    folder = new_scratch_path(chunks_df.sparkSession)
    folder_uri = SharedPath(chunks_df.sparkSession, folder).make_folder()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(folder_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
        )
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            target_path = f"{root}/{to_storage_name(path.replace(_TASK_ID_PLACEHOLDER, str(TaskContext.get().partitionId())))}"
            if "/" in path:
                fs.create_dir(target_path.rpartition("/")[0])
            with publishing(fs, target_path) as stream:
                stream.write(prefix_bytes)
                stream.writelines(content for _, content in file_rows)
        yield from ()

    chunks_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    return folder
