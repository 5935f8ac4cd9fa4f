"""Intermediate tables and output directories under the cluster's shared checkpoint directory.

Data stored here survives executor loss. Scratch data is deleted when the application exits;
output directories are retained.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import normpath
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberline.filesystem import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_scratch_roots: dict[tuple[str, str], str] = {}
_temporary_folders: ContextVar[list | None] = ContextVar(
    "temporary_folders", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="emberline-")
    if normpath(urlparse(root).path or "/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_folder(spark: SparkSession, name: str, path: str | None = None) -> str:
    """Log and return the output directory: ``path`` if given, otherwise a new unique path."""
    folder = path or f"{get_checkpoint_root(spark)}/emberline/{name}-{uuid4().hex}"
    _log.info("Storing %s in %s", name, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    key = (spark.sparkContext.applicationId, get_checkpoint_root(spark))
    if key not in _scratch_roots:
        _scratch_roots[key] = SharedPath(
            spark, f"{key[1]}/emberline"
        ).make_temporary_child("scratch")
    folder = f"{_scratch_roots[key]}/{uuid4().hex}"
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append((spark, folder))
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete scratch directories created in this block when it exits, rather than at application exit.

    Data needed after the block must be written to a path allocated before entering it.
    """
    tracked_folders: list[tuple[SparkSession, str]] = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for spark, folder in tracked_folders:
            SharedPath(spark, folder).remove()


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet, at a scratch path by default, and read it back.

    Besides truncating the lineage, this improves join planning. Spark knows the table's actual
    size and broadcasts it only if it is small. Otherwise both join sides are plain shuffles, the
    only plan shape in which adaptive query execution (AQE) splits a skewed key across tasks.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partitioning and row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
