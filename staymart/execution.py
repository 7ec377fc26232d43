"""Checkpoints with size statistics for choosing execution plans, and concurrent job helpers.

Two session settings control the thresholds:

* `spark.sql.autoBroadcastJoinThreshold`: the maximum size of a broadcast table.
* `spark.staymart.rowsPerTask`: the maximum number of rows to rank in a single task.
"""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from staymart.functions.names import quoted
from staymart.storage import get_checkpoint_folder

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
ROWS_PER_TASK = "spark.staymart.rowsPerTask"

_OBSERVATION_TIMEOUT_SECONDS = 2
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

Result = TypeVar("Result")
# Materializes a DataFrame to storage and returns the stored copy.
Store = Callable[[DataFrame], DataFrame]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    number, unit = re.search(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(BROADCAST_LIMIT).lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and uncompressed size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.rows <= rows_per_task(self.frame.sparkSession)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage so that it survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def store_and_observe(
    frame: DataFrame, store: Store, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and return it with the named metrics observed in the same pass."""
    observation = Observation()
    start_time = time.monotonic()
    stored_df = store(frame.observe(observation, *metrics))
    # Metrics arrive through Spark's listener bus, which lags and drops events under load, so `get`
    # could block forever. Recomputing them from the stored copy can take as long as the write did,
    # so wait at least that long before falling back.
    deadline = time.monotonic() + max(
        time.monotonic() - start_time, _OBSERVATION_TIMEOUT_SECONDS
    )
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return stored_df, stored_df.agg(*metrics).first().asDict()
        time.sleep(0.002)
    return stored_df, observation.get


def measure(frame: DataFrame, store: Store = checkpoint) -> Measured:
    """Materialize `frame`, collecting its row count and estimated size in the same pass."""
    size_exprs = [f"{8 * (len(frame.columns) + 1)}L"] + [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in frame.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    metrics = "count(*) AS rows", f"coalesce(sum({' + '.join(size_exprs)}), 0) AS bytes"
    stored_df, stats = store_and_observe(frame, store, *map(expr, metrics))
    return Measured(stored_df, **stats)


def measure_all(*frames: DataFrame) -> list[Measured]:
    return run_concurrently(
        frames[0].sparkSession, [partial(measure, frame) for frame in frames]
    )


def repartition_scan(scan: DataFrame, num_splits: int | None = None) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle.

    Use this before expensive per-row work. `num_splits` is the number of tasks that can read the
    input. It is optional for Parquet, whose footers show how many splits contain a row group.
    A scan that already has enough parallelism is not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if num_splits is None:
        num_splits = scan.select().rdd.getNumPartitions()
        if cores < 2 * num_splits <= 4 * cores:
            num_splits = scan.select(spark_partition_id()).distinct().count()
    return scan.repartition(cores) if 2 * num_splits <= cores else scan


@contextmanager
def background(
    spark: SparkSession, at_once: int = 8
) -> Iterator[Callable[..., Future]]:
    """Yield `submit(action, *args)`, which runs a Spark action in a background thread.

    Overlapping actions keeps the cluster busy while straggler tasks finish. Exiting the context
    waits for all submitted actions.
    """
    get_checkpoint_folder(spark)
    with ThreadPoolExecutor(at_once) as pool:

        def submit(action: Callable, *args) -> Future:
            # In PySpark's pinned thread mode, the thread inherits job groups and tags.
            decorator = inheritable_thread_target(spark)
            return pool.submit(
                decorator(action) if callable(decorator) else action, *args
            )

        yield submit


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with background(spark, at_once) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
