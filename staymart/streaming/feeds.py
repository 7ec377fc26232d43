"""Streaming sources that read Parquet files from landing folders."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staymart import storage
from staymart.operators.columns import nan_to_null


@dataclass(frozen=True)
class Feed:
    """A streaming file source with its landing folder, rate limit and trigger.

    With an `interval` such as `"1 minute"`, a job runs until it is stopped. Otherwise it processes
    the files added since its last run, in micro-batches of `files_per_batch`, and then terminates.
    """

    inbox: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        storage.require_path(spark, self.inbox)
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark ignores files a week older than the newest. Accept files of any age.
        return nan_to_null(reader.option("maxFileAge", "36500d").parquet(self.inbox))

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key`, no matter how late its duplicates arrive.

    A watermark would let late duplicates through, so the state store retains every key, but no
    other columns. Spark shuffles all rows by key, so each Arrow batch is deduplicated before the
    shuffle; otherwise a burst of redeliveries would skew the load onto a single task.
    """

    # Self-contained, so that executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
