"""Column expressions and scratch table helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from staymart.execution import shuffle_partitions
from staymart.functions.names import ColumnOrName, as_column, quoted
from staymart.sources.tables import write_table
from staymart.storage import create_scratch_folder

# A word is a sequence of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def word_count(text: ColumnOrName) -> Column:
    return regexp_count(null_to_empty(text), lit(NON_WHITESPACE_PATTERN)).cast("long")


def text_digest(text: ColumnOrName) -> Column:
    """Return a 16-byte digest to shuffle instead of the full text. Null is treated as empty."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32)).alias("digest")


def join_key(value: ColumnOrName) -> Column:
    """Encode `value` as a non-null string key, so that a join and a window can share a shuffle."""
    return coalesce(concat(lit("="), as_column(value).cast("string")), lit(""))


def pack_row(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a struct to avoid collisions with temporary columns.

    The struct is named `row`; select `row.*` to unpack it.
    """
    return struct(*map(quoted, df.drop(*excluded).columns)).alias("row")


def _salt(by: str, rows: DataFrame) -> Column:
    """Hash the column `by` into a salt that spreads a key's rows across shuffle partitions."""
    return pmod(F.hash(by), lit(shuffle_partitions(rows.sparkSession)))


def salted_join(rows: DataFrame, lookup_df: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join, replicating each `lookup_df` row only to the salts its key has in `rows`."""
    rows = rows.withColumn("salt", _salt(by, rows))
    replicated_df = rows.select(key, "salt").distinct().join(lookup_df, key)
    return rows.join(replicated_df, [key, "salt"]).drop("salt")


def with_group_values(
    rows: DataFrame,
    key: str,
    by: str,
    having: str = "true",
    **values: tuple[Callable[[Column], Column], ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to each row, and keep only the groups that satisfy `having`.

    Each value is an (aggregate function, input column) pair. The function must also be able to
    merge its own partial results, as `sum` and `min` can. Groups are salted on the column `by`,
    so a group's rows are never gathered into one partition as they would be by a plain window.
    """
    rows = rows.withColumn("salt", _salt(by, rows))
    partials_df = rows.groupBy(key, "salt").agg(
        *(
            agg_fn(as_column(column)).alias(name)
            for name, (agg_fn, column) in values.items()
        )
    )
    window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in values.items()
    }
    return rows.join(
        partials_df.withColumns(final_aggs).filter(having), [key, "salt"]
    ).drop("salt")


def bounded_sample(df: DataFrame, rows: int, seed: int, *keys: str) -> DataFrame:
    """Sample up to `rows` rows with the lowest hash of `keys`, ordered by that hash.

    The result is independent of partitioning. A hash threshold first filters the input to about
    twice the sample size, so each task returns few rows.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    fraction = (2 * rows + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(rows)


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch folder, so it survives executor loss."""
    return write_table(df, create_scratch_folder(df.sparkSession, label), label)
