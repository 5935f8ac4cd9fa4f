"""A Parquet table with atomic commits and exactly-once writes per batch ID.

Each batch is written to a new folder under ``data/`` and becomes visible once a numbered commit file
under ``commits/`` references it. A run that stops before committing leaves the table unchanged, so the
batch can be retried safely. Each commit holds the full table state, so only the latest is read.
Data folders are immutable, giving readers snapshot isolation. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.filesystem import SharedPath

# Merge newer parts into an older part once their total size reaches this fraction of its size.
COMPACTION_RATIO = 0.5
# Append mode only: the minimum number of parts to compact, and the size at which a part is no longer compacted.
COMPACT_PARTS, FULL_PART_BYTES = 8, 1 << 30
TARGET_FILE_BYTES = 64 << 20


class BatchTable:
    """An incremental table at ``path``. Batches are merged if ``combine`` is given and appended otherwise.

    ``combine`` must reduce rows to one per key regardless of how they were previously grouped, as with
    sum, min, max or latest-record deduplication. This allows merge-on-read: a small batch is stored as a
    separate part instead of rewriting a large table, until enough data accumulates to justify compaction.
    Each row is rewritten a logarithmic number of times.

    Files are sorted by ``cluster_by`` so that filters on that column can skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._combine = combine
        self._cluster_by = cluster_by
        self._lock = Lock()
        self._commits = 0
        self._applied = _BatchIds()
        self._parts: list[dict] = []
        self._schema: dict | None = None
        self._written: set[str] = set()

    def has_parts(self) -> bool:
        """Return whether any batch has been committed."""
        self._refresh()
        return bool(self._parts)

    def has(self, batch_id: int | str) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        self._refresh()
        return str(batch_id) in self._applied

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        if not self.has_parts():
            raise FileNotFoundError(f"No batch has been stored in {self._path}")
        return self._read(self._parts)

    def add(self, df: DataFrame, batch_id: int | str) -> None:
        """Append or merge a batch unless it is already committed. To merge, ``df`` must have one row per key."""
        if not self.has(batch_id):
            self._commit(df, str(batch_id), replaces=0)
        if (num_eligible_parts := self._parts_due()) >= (
            2 if self._combine else COMPACT_PARTS
        ):
            self._merge_newest(num_eligible_parts)

    def replace(self, df: DataFrame, batch_id: int | str) -> None:
        """Overwrite the table with ``df`` unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(df, str(batch_id), replaces=len(self._parts))

    def compact(self) -> None:
        """Compact the table into a single part so that reads are a plain scan."""
        self._refresh()
        self._merge_newest(len(self._parts))

    def superseded_parts(self) -> list[str]:
        """List the folders under ``data/`` not referenced by the latest commit, including those from earlier runs."""
        if not self.has_parts():
            return []
        data_folders = {
            f"data/{name}"
            for name in SharedPath(self._spark, f"{self._path}/data").child_names()
        }
        return [
            f"{self._path}/{folder}"
            for folder in sorted(data_folders - self._live_folders())
        ]

    def remove_superseded(self) -> None:
        """Delete superseded parts written by this instance. Only safe if no reader is using an older snapshot."""
        self._refresh()
        for folder in self._written - self._live_folders():
            SharedPath(self._spark, f"{self._path}/{folder}").remove()
        self._written &= self._live_folders()

    def _live_folders(self) -> set[str]:
        return {part["folder"] for part in self._parts}

    def _parts_due(self) -> int:
        num_parts, total_bytes = 0, 0
        for part in reversed(self._parts):
            is_full = not self._combine and part["bytes"] >= FULL_PART_BYTES
            if is_full or (
                num_parts
                and total_bytes < COMPACTION_RATIO * part["bytes"]
                and part["bytes"] > self._small_bytes()
            ):
                break
            num_parts = num_parts + 1
            total_bytes = total_bytes + part["bytes"]
        return num_parts

    def _small_bytes(self) -> int:
        """Return the size up to which appended parts can be compacted regardless of ``COMPACTION_RATIO``."""
        return 0 if self._combine else FULL_PART_BYTES >> 10

    def _merge_newest(self, num_parts: int) -> None:
        if num_parts > 1:
            parts = self._parts[-num_parts:]
            df = self._read(parts)
            num_files = 1 + sum(part["bytes"] for part in parts) // TARGET_FILE_BYTES
            self._commit(
                df if self._combine else df.coalesce(num_files),
                None,
                replaces=num_parts,
            )

    def _read(self, parts: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(self._schema))
        df = reader.parquet(*(f"{self._path}/{part['folder']}" for part in parts))
        return self._combine(df) if self._combine and len(parts) > 1 else df

    def _commit(self, df: DataFrame, batch_id: str | None, replaces: int) -> None:
        folder = f"data/{uuid4().hex}"
        clustered_df = (
            df.sortWithinPartitions(self._cluster_by) if self._cluster_by else df
        )
        clustered_df.write.parquet(f"{self._path}/{folder}")
        self._written.add(folder)
        part = {
            "folder": folder,
            "bytes": SharedPath(self._spark, f"{self._path}/{folder}").size(),
        }
        state = {
            "parts": [*self._parts[: len(self._parts) - replaces], part],
            "schema": df.schema.jsonValue(),
            "applied": (
                self._applied if batch_id is None else self._applied.with_id(batch_id)
            ),
        }
        self._commit_file(self._commits).publish_text(json.dumps(state))
        self._refresh()

    def _refresh(self) -> None:
        """Find the latest commit by exponential search and load its state if it is new."""
        with self._lock:
            num_commits, step = self._commits, 1
            while self._commit_file(num_commits + step - 1).exists():
                num_commits, step = num_commits + step, 2 * step
            while step := step // 2:
                num_commits += step * self._commit_file(num_commits + step - 1).exists()
            if num_commits > self._commits:
                state = json.loads(self._commit_file(num_commits - 1).read_text())
                self._parts, self._schema, self._applied = (
                    state["parts"],
                    state["schema"],
                    _BatchIds(*state["applied"]),
                )
                self._commits = num_commits

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/commits/{version:010d}.json")


class _BatchIds(NamedTuple):
    """A set of batch IDs. Streaming batch IDs are consecutive from 0, so only their count is stored."""

    numbered: int = 0
    named: Sequence[str] = ()

    def __contains__(self, batch_id: str) -> bool:
        is_numeric = batch_id.isdecimal() and str(int(batch_id)) == batch_id
        return (is_numeric and int(batch_id) < self.numbered) or batch_id in self.named

    def with_id(self, batch_id: str) -> "_BatchIds":
        next_id = self.numbered
        named_ids = {*self.named, batch_id}
        while str(next_id) in named_ids:
            named_ids.remove(str(next_id))
            next_id += 1
        return _BatchIds(next_id, sorted(named_ids))
