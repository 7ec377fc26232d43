"""Read and write typed Parquet tables in a folder."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from staymart import storage
from staymart.execution import Measured, run_concurrently, measure
from staymart.operators.columns import nan_to_null

# Compresses text-heavy tables much better than Spark's default codec.
TEXT_CODEC = "zstd"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read Parquet and convert NaN to null, so downstream steps need not handle NaN.

    The conversion blocks predicate pushdown for later filters on floating-point columns. `where` is
    still pushed down because it applies to the raw values, in which NaN is the largest number.
    """
    storage.require_path(spark, path)
    raw_df = spark.read.parquet(path)
    return nan_to_null(raw_df if where is None else raw_df.filter(where))


def read_table(
    spark: SparkSession, folder: str, name: str, where: Column | None = None
) -> DataFrame:
    return read_parquet(spark, table_path(folder, name), where)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables with `read_table`, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )


def write_table(
    df: DataFrame, folder: str, name: str, codec: str | None = None
) -> DataFrame:
    """Overwrite the data and schema of table `name` in `folder`, and return the stored table."""
    path = table_path(folder, name)
    df.write.parquet(path, mode="overwrite", compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_measured_table(df: DataFrame, folder: str, name: str) -> Measured:
    """Write a table with `write_table` and return it with its measured size."""
    return measure(df, lambda observed_df: write_table(observed_df, folder, name))
