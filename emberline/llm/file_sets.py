"""Directories of binary files that Spark tasks write and read directly, tracked by a Parquet manifest.

File names are derived from the partition ID and a sequence number, and files become visible only once complete.
A retried task therefore overwrites its own output. The manifest is committed last.
"""

from collections.abc import Callable, Iterator
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from emberline.filesystem import SharedPath, publishing, resolve_task_filesystem

TARGET_FILE_BYTES = 256 << 20
_MANIFEST_SCHEMA = "file string, bytes bigint, items bigint"


class FileChunk(NamedTuple):
    """Bytes that must not be split across files, and the number of records or tokens they contain."""

    content: bytes
    items: int


def write_files(
    df: DataFrame,
    directory: str,
    suffix: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[FileChunk]],
    header: Callable[[str], bytes],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Encode each partition with ``encode``, write the files to ``directory``, and return the manifest.

    Row order within each partition must be deterministic. File names sort in partition order. Each file
    starts with ``header(name)`` and is closed after the chunk that brings it to at least ``target_file_bytes``.
    """
    location = SharedPath(df.sparkSession, directory).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_task_filesystem(location)
        chunks = encode(batches)
        for file_index, first_chunk in zip(count(), chunks):
            name = f"part-{TaskContext.get().partitionId():07}-{file_index:06}{suffix}"
            num_items = 0
            with publishing(filesystem, f"{root}/{name}") as stream:
                bytes_written = stream.write(header(name))
                for chunk in chain([first_chunk], chunks):
                    bytes_written += stream.write(chunk.content)
                    num_items += chunk.items
                    if bytes_written >= target_file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "bytes": [bytes_written], "items": [num_items]}
            )

    df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )
    return read_manifest(df.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(file, bytes, items)`` for each file that ``write_files`` wrote to ``directory``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def read_files(
    manifest_df: DataFrame,
    directory: str,
    decode: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read the files listed in ``manifest_df``, calling ``decode`` with each open stream and its manifest row."""
    location = SharedPath(manifest_df.sparkSession, directory).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_task_filesystem(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_stream(
                f"{root}/{entry['file']}", compression=None
            ) as stream:
                yield from decode(stream, entry)

    num_files, total_bytes = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    num_tasks = max(
        2 * manifest_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TARGET_FILE_BYTES,
    )
    return manifest_df.repartition(max(1, min(num_files, num_tasks))).mapInArrow(
        read_partition, schema
    )
