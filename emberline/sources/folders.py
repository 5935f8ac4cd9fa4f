"""Folder readers that support arbitrary file names.

Spark skips files whose names start with a dot or an underscore, and fails on names with a colon. These files
are opened directly on the executors instead, which requires a filesystem accessible to PyArrow.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from hashlib import sha256
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from emberline.filesystem import SharedPath, resolve_task_filesystem
from emberline.operators.frames import create_small_dataframe

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
SPLIT_BYTES = 32 << 20
_INVALID_NAME_PATTERN = r"^[._]|:|\._COPYING_$"
_MAX_NAME_BYTES = 255


def read_text_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.txt",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the top-level files in ``folder`` that match ``pattern`` into a ``line`` column, one row per line.

    A leading byte order mark (BOM) is stripped from each file. Large files are read in splits.
    """
    # Recursive lookup disables partition discovery on subfolders such as year=2024.
    scan_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    lines_df = scan_df.filter(
        ~_relative_file_path(spark, folder).rlike(f"/|{_INVALID_NAME_PATTERN}")
    ).select(col("value").alias("line"))
    folder_path = SharedPath(spark, folder)
    unsupported_names = [
        name
        for name in folder_path.child_names()
        if re.search(_INVALID_NAME_PATTERN, name) and fnmatchcase(name, pattern)
    ]
    return (
        lines_df.union(
            _read_line_splits(
                spark, folder_path.qualified(), unsupported_names, split_bytes
            )
        )
        if unsupported_names
        else lines_df
    )


def read_named_files(file_names_df: DataFrame, folder: str) -> DataFrame:
    """Read ``(file_name, raw_bytes)`` for each distinct ``file_name`` on the executors, without listing the folder.

    ``raw_bytes`` is null if the file is missing, permission is denied, or the path points outside the folder.
    """
    spark = file_names_df.sparkSession
    folder_uri = SharedPath(spark, folder).require_present().qualified()

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = resolve_task_filesystem(folder_uri)

        def read_file(name: str) -> bytes | None:
            if "\0" in name or {"", ".", ".."} & set(name.split("/")):
                return None
            try:
                info = fs.get_file_info(f"{root}/{to_storage_name(name)}")
                if info.type != FileType.File:
                    return None
                with fs.open_input_file(info.path) as stream:
                    return stream.read()
            except (FileNotFoundError, PermissionError):
                return None

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for name in batch.to_pylist():
                buffer.append(read_file(name))
                if (
                    buffered_bytes := buffered_bytes + len(buffer[-1] or b"")
                ) >= SPLIT_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.array(buffer, pa.binary())

    # Repartition explicitly: file names are tiny compared to the files, so AQE would coalesce them into too few tasks.
    repartitioned_df = (
        file_names_df.select("file_name")
        .dropna()
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    return repartitioned_df.withColumn("raw_bytes", read_contents("file_name"))


def read_mail_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in ``folder`` as ``(file_name, raw_bytes)``, including hidden and empty files.

    Files are listed in a single task and then read in parallel.
    """
    folder_uri = SharedPath(spark, folder).require_present().qualified()

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(folder_uri)
        pending_dirs = [root]
        while pending_dirs:
            children = fs.get_file_info(FileSelector(pending_dirs.pop()))
            pending_dirs += [
                child.path for child in children if child.type == FileType.Directory
            ]
            file_names = [
                child.path.removeprefix(f"{root}/")
                for child in children
                if child.is_file
            ]
            yield pa.record_batch({"file_name": pa.array(file_names, pa.string())})

    return read_named_files(
        spark.range(0, 1, 1, 1).mapInArrow(list_files, "file_name string"), folder
    )


def to_storage_name(name: str) -> str:
    """Return the on-disk relative path, replacing components over the name length limit with their SHA-256 digest."""
    parts = (part.encode() for part in name.split("/"))
    return "/".join(
        part.decode() if len(part) <= _MAX_NAME_BYTES else sha256(part).hexdigest()
        for part in parts
    )


def _read_line_splits(
    spark: SparkSession, folder_uri: str, file_names: list[str], split_bytes: int
) -> DataFrame:
    """Read the given files in byte-range splits. As in Hadoop, each split reads the lines that start within it."""

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(folder_uri)
        for batch in batches:
            for info in fs.get_file_info(
                [f"{root}/{name}" for name in batch["name"].to_pylist()]
            ):
                if offsets := list(
                    range(0, info.size if info.is_file else 0, split_bytes)
                ):
                    yield pa.record_batch(
                        {"path": [info.path] * len(offsets), "start": offsets}
                    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_task_filesystem(folder_uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with BufferedReader(fs.open_input_file(split["path"])) as stream:
                if split["start"]:
                    stream.seek(split["start"] - 1)
                    stream.readline()
                content = stream.read(
                    max(split["start"] + split_bytes - stream.tell(), 0)
                )
                if content and not content.endswith(b"\n"):
                    content += stream.readline()
            text = content if split["start"] else content.removeprefix(BYTE_ORDER_MARK)
            yield pa.record_batch({"line": pa.array(text.splitlines(), pa.binary())})

    files_df = create_small_dataframe(
        spark, [(name,) for name in file_names], "name string"
    )
    splits_df = files_df.mapInArrow(plan_splits, "path string, start bigint")
    repartitioned_df = splits_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(read_splits, "line binary").select(
        col("line").cast("string")
    )


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the source file path relative to ``folder``. Filters on it prune files before they are opened."""
    depth = SharedPath(spark, folder).qualified().rstrip("/").count("/") + 1
    encoded_path = regexp_replace("_metadata.file_path", f"^(?:[^/]*/){{{depth}}}", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
