"""Deterministic sampling from row values and a seed, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, xxhash64

from staymart.execution import shuffle_partitions
from staymart.operators.ordering import with_running_totals

# Rows with up to this many copies are exploded without repartitioning.
_MAX_INLINE_COPIES = 16
# Rows with more copies are distributed across tasks in blocks of this size.
_COPIES_PER_BLOCK = 8192


def with_random_draw(
    df: DataFrame, seed: int, hash_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add `draw`, a reproducible random bigint that is independent even between duplicate rows.

    The draw hashes `hash_cols` (all columns by default) with the row's index among its duplicates.
    Without that index, all copies of a row would be selected or skipped together, even if they made
    up a third of the table. Adding columns outside `hash_cols` does not change the draws.
    """
    hash_cols = list(hash_cols or df.columns)
    other_cols = [name for name in df.columns if name not in hash_cols]
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    if other_cols:
        row_counts = with_running_totals(row_counts, ["_copies"], other_cols, hash_cols)
    else:
        row_counts = row_counts.withColumn("_copies_before", lit(0))
    draw = xxhash64(lit(seed), *hash_cols, expr("_copies_before + _copy"))
    return _explode_copies(row_counts).select(*df.columns, draw.alias("draw"))


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, indexed by `_copy`, splitting large counts across tasks."""
    small_groups = row_counts.filter(f"_copies <= {_MAX_INLINE_COPIES}").withColumn(
        "_start", expr("0L")
    )
    large_groups = (
        row_counts.filter(f"_copies > {_MAX_INLINE_COPIES}")
        .withColumn(
            "_start", expr(f"explode(sequence(0, _copies - 1, {_COPIES_PER_BLOCK}))")
        )
        .repartition(
            shuffle_partitions(row_counts.sparkSession), *row_counts.columns, "_start"
        )
    )
    copy_index = expr(
        f"explode(sequence(_start, least(_start + {_COPIES_PER_BLOCK}, _copies) - 1))"
    )
    return small_groups.unionByName(large_groups).withColumn("_copy", copy_index)


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer."""
    return (
        with_random_draw(df, seed).orderBy("draw", *df.columns).limit(size).drop("draw")
    )


def with_fold(
    df: DataFrame, num_folds: int, seed: int, hash_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add `fold`, a reproducible random integer from 0 to `num_folds - 1`."""
    with_draw = with_random_draw(df, seed, hash_cols)
    return with_draw.select(*df.columns, expr(f"int(pmod(draw, {num_folds})) AS fold"))
