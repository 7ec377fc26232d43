"""Order-dependent operators that avoid sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from staymart.execution import checkpoint, measure, shuffle_partitions
from staymart.functions.names import ColumnOrName
from staymart.operators.lookup import join_lookup

# Slices are hash-partitioned, so several are needed per partition to balance the load.
_SLICES_PER_PARTITION = 4


def with_running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum `<weight>_before` and the total `<weight>_total` per group.

    `keys` and `order` together should uniquely identify a row. The input is measured first and,
    if too large for one task, range-partitioned into slices. Each slice is summed independently
    and offset by the sum of the preceding slices, so the only window that spans a whole group
    processes one row per slice.
    """
    slice_keys = [*keys, "_slice"]
    slice_sums = _build_window_sums(weights, order, slice_keys)
    measured = measure(df.withColumn("_slice", lit(0)))
    if measured.fits_one_task:
        return measured.frame.coalesce(1).withColumns(slice_sums).drop("_slice")

    # Range bounds are sampled, so checkpoint the slices to keep them stable across both reads.
    n_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    partitioned = measured.frame.repartitionByRange(n_slices, *keys, *order)
    sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    # Only groups that cross a slice boundary need an offset: at most two rows per slice.
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(_build_window_sums(weights, ["_slice"], keys))
        .withColumn("_slices", count("*").over(Window.partitionBy(*keys)))
        .filter("_slices > 1")
        .drop("_slices", *weights)
    )
    group_sums = {}
    for before_col, total_col in (
        (f"{weight}_before", f"{weight}_total") for weight in weights
    ):
        group_sums[before_col] = coalesce(before_col, lit(0)) + slice_sums[before_col]
        group_sums[total_col] = coalesce(total_col, slice_sums[total_col])
    return (
        join_lookup(sliced, offsets, slice_keys, nulls_match=True)
        .withColumns(group_sums)
        .drop("_slice")
    )


def _build_window_sums(
    weights: Sequence[str], order: Sequence[ColumnOrName], keys: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for weight in weights:
        sums[f"{weight}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        sums[f"{weight}_total"] = F.sum(weight).over(full_window)
    return sums


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str = "position",
    dtype: str = "bigint",
    start: int = 1,
) -> DataFrame:
    """Prepend a column of consecutive row numbers to a DataFrame of any size."""
    counts = with_running_totals(df.withColumn("_row", lit(1)), ["_row"], order)
    return counts.select(
        expr(f"{dtype}(_row_before + {start})").alias(output_col), *df.columns
    )


def get_top_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task keeps only its local top `n`."""
    # A window would also work for so few rows, but would log spurious single-partition warnings.
    top_rows = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.selectExpr(
        "int(monotonically_increasing_id() + 1) AS position", "*"
    )


def nulls_last(*columns: str) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def desc_with_tie_breaker(value_col: str, tie_breaker: str) -> list[Column]:
    """Return a sort order of `value_col` descending, then `tie_breaker` ascending, nulls last."""
    return [desc_nulls_last(value_col), asc_nulls_last(tie_breaker)]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the `order` columns of each key's first row by `order` (nulls last), plus aggregates.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    sort_fields = ", ".join(
        f"{name} IS NULL AS _{name}_is_null, {name}" for name in order
    )
    first = df.groupBy(*keys).agg(
        expr(f"min(struct({sort_fields})) AS _first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return first.selectExpr(*keys, *(f"_first.{name}" for name in order), *aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order` (nulls sort lowest), plus any aggregates."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_last"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    original_cols = (name if name in keys else f"_last.{name}" for name in df.columns)
    return latest.select(*original_cols, *aggregates)


def first_non_null(value_col: str, order: str) -> Column:
    """Aggregate to the first non-null value by `order`, breaking ties by the smallest value."""
    return F.min(when(isnotnull(value_col), struct(order, value_col)))[value_col]
