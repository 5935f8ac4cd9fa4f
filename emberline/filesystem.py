"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._apache = self._jvm.org.apache
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(self._configuration)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.qualified()} already exists")

    def require_present(self) -> "SharedPath":
        """Return this path, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.qualified()} does not exist")
        return self

    def child_names(self) -> list[str]:
        """List the names of this directory's immediate children, including hidden ones."""
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        # Join the paths in the JVM to avoid a Py4J round trip per path.
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def row_group_sizes(self) -> list[int]:
        """Return the uncompressed size in bytes of each row group in this Parquet file."""
        footer = self._apache.parquet.hadoop.ParquetFileReader.readFooter(
            self._configuration, self._path
        )
        row_groups = footer.getBlocks()
        return [
            row_groups.get(index).getTotalByteSize()
            for index in range(row_groups.size())
        ]

    def make_folder(self) -> str:
        """Create this directory, which must not already exist, and return its qualified path."""
        self.require_absent()
        self._system.mkdirs(self._path)
        return self.qualified()

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the JVM exits."""
        temp_dir = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def remove(self) -> None:
        """Delete this path recursively. Callers must only delete paths they created in the current run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.require_absent()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self.qualified()}")


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, since Python tasks cannot call Hadoop."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


@contextmanager
def publishing(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success, so task failures and retries are safe."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.draft"
    with system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        yield stream
    system.move(temp_path, path)
