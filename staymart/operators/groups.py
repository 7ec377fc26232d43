"""Group size counts and filters. Rows with a null key are excluded from all groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from staymart.execution import checkpoint
from staymart.functions.numeric import total
from staymart.operators.lookup import join_lookup


def count_rows_per_group(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the row count for each non-null `key` as `count_col`."""
    return df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias(count_col))


@dataclass(frozen=True)
class GroupFilterResult:
    """Rows that pass a minimum group size filter, with kept and excluded counts."""

    rows: DataFrame
    kept_groups: int
    excluded_groups: int
    kept_rows: int
    excluded_rows: int


def keep_large_groups(
    df: DataFrame, key: str, min_rows: int, count_col: str
) -> GroupFilterResult:
    """Filter to groups with at least `min_rows` rows, and add the group size as `count_col`."""
    sizes = checkpoint(df.groupBy(key).agg(count("*").alias(count_col)))
    is_kept = isnotnull(key) & (col(count_col) >= min_rows)
    stats = sizes.agg(
        count_if(is_kept),
        count_if(isnotnull(key) & ~is_kept),
        total(count_col, is_kept),
        total(count_col, ~is_kept),
    ).first()
    return GroupFilterResult(
        join_lookup(df, sizes.filter(is_kept), [key], how="inner"), *stats
    )
