"""Streaming jobs that each maintain one table, using the same rules as the batch jobs.

A job stores its checkpoint next to its table. When restarted with the same output folder, it
resumes from that checkpoint and replays any interrupted micro-batch idempotently.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staymart import storage
from staymart.operators.columns import create_literal_table
from staymart.operators.ordering import latest_per_key
from staymart.plans.cleaning import standardize, validate
from staymart.plans.current_listings import UPDATE_ORDER
from staymart.plans.enrichment import summarize_reviews
from staymart.sources import schemas
from staymart.sources.keyed_table import KeyedTable
from staymart.streaming.feeds import Feed, deduplicate_stream

_SECONDS_PER_DAY = 86_400


class StreamingJob(ABC):
    """Base class for jobs that stream a feed with `schema` into a table under `<output>/<name>`.

    For jobs that store full updates, `columns` prunes what is read, shuffled and written.
    """

    name: str
    schema: str

    def __init__(
        self, spark: SparkSession, output: str, columns: Sequence[str] = ("*",)
    ):
        self.spark = spark
        self.columns = columns
        self._folder = f"{output}/{self.name}"

    def start(self, feed: Feed) -> StreamingQuery:
        writer = self.transform(feed.read(self.spark, self.schema)).writeStream
        writer = writer.option("checkpointLocation", f"{self._folder}/checkpoint")
        return self._sink(writer.trigger(**feed.trigger)).start()

    def run(self, feed: Feed) -> None:
        """Start the job and block until it terminates or fails."""
        self.start(feed).awaitTermination()

    def read(self) -> DataFrame:
        """Return the output table as of the latest micro-batch; empty before the first one."""
        empty_df = self.transform(
            create_literal_table(self.spark, [], self.schema)
        ).limit(0)
        return self._read_stored(empty_df)

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the feed's rows into the rows passed to the sink."""

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure `writer` to write to the output table."""

    @abstractmethod
    def _read_stored(self, empty_df: DataFrame) -> DataFrame:
        """Return the output table, or `empty_df` if it does not exist yet."""


class ValidatedUpdatesJob(StreamingJob):
    """Standardizes, validates and deduplicates listing updates. Invalid ones are kept, flagged."""

    name = "validated_updates"
    schema = schemas.LISTING_UPDATES

    def transform(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            validate(standardize(df)).select(*self.columns), "update_id"
        )

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self._folder}/table")

    def _read_stored(self, empty_df: DataFrame) -> DataFrame:
        if not storage.exists(self.spark, f"{self._folder}/table"):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(f"{self._folder}/table")


class UpsertJob(StreamingJob):
    """Base class for jobs that upsert each micro-batch's changed rows into a `KeyedTable`."""

    # Whether `transform` already reduces a micro-batch to one row per key.
    one_per_key = False

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self._folder}/table", self.merge)

    @abstractmethod
    def merge(self, versions: DataFrame) -> DataFrame:
        """Reduce all stored versions of each key to its current row."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(
                batch_df, one_per_key=self.one_per_key
            )
        )

    def _read_stored(self, empty_df: DataFrame) -> DataFrame:
        return self.table.read() if self.table.exists() else empty_df


class ReviewSummaryJob(UpsertJob):
    """Maintains each listing's review count and date range, with one small state entry each."""

    name = "review_summary"
    schema = schemas.REVIEWS
    one_per_key = True

    def transform(self, df: DataFrame) -> DataFrame:
        return summarize_reviews(df)

    def merge(self, versions: DataFrame) -> DataFrame:
        """Merge versions with min and max, as the count only grows and the range only widens."""
        return versions.groupBy("listing_id").agg(
            F.max("review_count_raw").alias("review_count_raw"),
            F.min("first_review_date").alias("first_review_date"),
            F.max("last_review_date").alias("last_review_date"),
        )


class LatestListingsJob(UpsertJob):
    """Maintains the latest version of each listing. The output table is the only state."""

    name = "newest_listings"
    schema = schemas.LISTING_UPDATES

    def transform(self, df: DataFrame) -> DataFrame:
        return standardize(df).select(*self.columns)

    def merge(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, ["id"], UPDATE_ORDER)


class DailyFlagCountsJob(UpsertJob):
    """Maintains the share of invalid updates per UTC scrape date.

    Late-arriving updates revise the counts for the date on which they were scraped.
    """

    name = "daily_flag_counts"
    schema = schemas.LISTING_UPDATES

    def transform(self, df: DataFrame) -> DataFrame:
        epoch_day_sql = f"int(floor(unix_seconds(scraped_at) / {_SECONDS_PER_DAY}))"
        updates = validate(standardize(df.filter("scraped_at IS NOT NULL"))).selectExpr(
            "update_id",
            f"date_from_unix_date({epoch_day_sql}) AS scrape_day",
            "price IS NULL AS is_unpriced",
            "validation_flags != '' AS is_flagged",
        )
        return (
            deduplicate_stream(updates, "update_id")
            .groupBy("scrape_day")
            .agg(
                count("*").alias("n_updates"),
                count_if("is_unpriced").alias("unpriced"),
                count_if("is_flagged").alias("flagged"),
            )
            .withColumn("flagged_share", col("flagged") / col("n_updates"))
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, ["scrape_day"], ["n_updates"])


JOBS = {
    job.name: job
    for job in (
        ReviewSummaryJob,
        ValidatedUpdatesJob,
        LatestListingsJob,
        DailyFlagCountsJob,
    )
}
