"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staymart import storage

_GENERATION_PREFIX = "generation-"
_COMMIT_MARKER_PREFIX = "_COMPLETE-"
# Estimated cost of opening a file, in bytes read. Matches Spark's default `openCostInBytes`.
_FILE_COST_BYTES = 4 * 2**20


class _Generation(NamedTuple):
    path: str
    first_cost: int


class KeyedTable:
    """A stored table with one row per key. Supports one writer at a time.

    `merge` reduces rows with the table's schema to one per key. It must be insensitive to row order
    and duplicates. This makes upserts idempotent, so they can be fully or partially retried after
    a failure.

    An upsert appends to the current generation, a folder of Parquet files that is merged on read.
    Once appends have doubled the read cost, the table is compacted into a new generation. The
    amortized cost of an upsert therefore scales with the size of the changes, not of the table.
    Files are never deleted, so earlier reads stay valid; `superseded` lists the generations that a
    retention job can remove.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._folder = folder
        self._merge = merge

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"Nothing has been stored at {self._folder}.")
        stored_df = self._spark.read.parquet(current.path)
        return (
            stored_df
            if self._cost(current.path) == current.first_cost
            else self._merge(stored_df)
        )

    def upsert(
        self, changes: DataFrame, compact: bool = False, *, one_per_key: bool = False
    ) -> None:
        """Merge `changes` into the table. `compact` forces compaction, so reads need no merge.

        Set `one_per_key` if the changes are already unique by key to append them without a shuffle.
        A new generation is always merged, because `read` assumes it has no duplicate keys.
        """
        current = self._current()
        if current is None:
            self.replace(changes)
        elif compact or self._cost(current.path) >= 2 * current.first_cost:
            self.replace(
                changes.sparkSession.read.parquet(current.path).unionByName(changes)
            )
        else:
            merged_df = changes if one_per_key else self._merge(changes)
            merged_df.write.parquet(current.path, mode="append")

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table with the merged rows of `df`."""
        generation_numbers = (int(path.split("-")[-2]) for path in self._generations())
        path = f"{self._folder}/{_GENERATION_PREFIX}{max(generation_numbers, default=0) + 1:09d}-{uuid.uuid4().hex}"
        self._merge(df).write.parquet(path)
        cost_with_marker = self._cost(path) + _FILE_COST_BYTES
        storage.touch(self._spark, f"{path}/{_COMMIT_MARKER_PREFIX}{cost_with_marker}")

    def superseded(self) -> list[str]:
        """Return the paths of the generations older than the current one."""
        current = self._current()
        return [path for path in self._generations() if current and path < current.path]

    def _generations(self) -> list[str]:
        names = storage.list_child_names(
            self._spark, self._folder, f"{_GENERATION_PREFIX}*"
        )
        return [f"{self._folder}/{name}" for name in names]

    def _current(self) -> _Generation | None:
        for path in reversed(self._generations()):
            if markers := storage.list_child_names(
                self._spark, path, f"{_COMMIT_MARKER_PREFIX}*"
            ):
                return _Generation(
                    path, int(markers[0].removeprefix(_COMMIT_MARKER_PREFIX))
                )
        return None

    def _cost(self, path: str) -> int:
        file_count, size_bytes = storage.get_storage_usage(self._spark, path)
        return size_bytes + file_count * _FILE_COST_BYTES
