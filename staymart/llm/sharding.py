"""Assign rows to shards with the same source mixture, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Dividing a rank by the size of its
source gives a fraction between 0 and 1, and sorting by that fraction spreads every source evenly
over the global order. Any contiguous range of that order therefore has the corpus's mixture, and
the shards are consecutive ranges of it.

No source, key or shard is ranked in a single task. Each ranking is split into buckets, which are
numbered independently and offset by the count of preceding rows. All rows stay in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from staymart.execution import checkpoint, rows_per_task, shuffle_partitions
from staymart.functions.names import as_column
from staymart.llm.frames import join_key, pack_row
from staymart.operators.ordering import with_running_totals

# Buckets are hash-partitioned, so several are needed per partition to balance the load.
_PIECES_PER_PARTITION = 8
# Duplicate rows hash to adjacent ranks. Distributing ranks round-robin over groups separates them.
_PILES = 11


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    stratum: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and its `slot` in that shard's read order, both zero-based.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not
    on the input partitioning.

    A null `stratum` is treated as its own source. Rows with duplicate or null `keys`, and fully
    duplicate rows, get distinct, widely spaced slots and may make up any share of the table. Texts
    are passed through, so their length does not matter. With fewer rows than shards, some shards
    stay empty, and empty input gives empty output. Existing `shard` or `slot` columns are
    replaced, and all others are preserved.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    num_buckets = _PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(lit(seed), *map(as_column, keys))
    drawn = rows.select(
        pack_row(rows, "shard", "slot"),
        join_key(stratum).alias("stratum"),
        key_hash.alias("draw"),
        floor(_to_unit_interval(key_hash) * num_buckets).alias("cell"),
    )
    ranked, ranks = _rank(
        drawn.withColumn("content", xxhash64(col("row").cast("string")))
    )
    group_sql = f"rank % {_PILES}"
    round_robin_sql = f"{group_sql} * (total div {_PILES}) + least({group_sql}, total % {_PILES}) + rank div {_PILES}"
    ranked = ranked.withColumn("rank", expr(round_robin_sql))
    range_offsets = _with_offsets(
        _add_rank_fraction_and_range(ranks, num_buckets, seed)
        .groupBy("stretch")
        .count(),
        "stretch",
    )

    range_window = Window.partitionBy("stretch").orderBy("fraction", "stratum", "rank")
    sharded = (
        _add_rank_fraction_and_range(ranked, num_buckets, seed)
        .select("row", "stratum", "rank", "fraction", "stretch")
        .join(broadcast(range_offsets), "stretch")
        .withColumn("position", col("before") + row_number().over(range_window) - 1)
        .withColumn("shard", expr(f"int(position * {num_shards} div total)"))
        .withColumn(
            "slot",
            expr(f"position - (shard * total + {num_shards - 1}) div {num_shards}"),
        )
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by `shard` and sorted by `slot`. `path` must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _rank(drawn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their per-stratum `rank` and `total`, and the ranks without row data.

    Rows are ranked per hash bucket (`cell`). Rows with the same key share a bucket, so if a hot key
    would overload a task, they are materialized and split evenly instead. The ranks are identical.
    """
    spark = drawn.sparkSession
    order_by = ["draw", "content"]
    num_partitions = shuffle_partitions(spark)
    buckets = checkpoint(
        _with_offsets(drawn.groupBy("stratum", "cell").count(), "cell", "stratum")
    )
    max_bucket_size, n_rows = buckets.agg(F.max("count"), F.sum("count")).first()
    if n_rows and max_bucket_size > max(rows_per_task(spark), n_rows / num_partitions):
        # The ID only breaks ties between identical rows, so a split boundary can fall among them.
        with_ids = drawn.withColumns(
            {"number": monotonically_increasing_id(), "one": lit(1)}
        )
        running_totals = with_running_totals(
            with_ids, ["one"], [*order_by, "number"], ["stratum"]
        )
        ranked = running_totals.withColumnsRenamed(
            {"one_before": "rank", "one_total": "total"}
        )
        return ranked, ranked.select("stratum", "rank", "total")

    rank_in_bucket = (
        row_number().over(Window.partitionBy("stratum", "cell").orderBy(*order_by)) - 1
    )
    ranked = drawn.join(buckets, ["stratum", "cell"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )
    # Generate the ranks from the bucket counts to avoid scanning the rows. A source's buckets are
    # co-located, so repartition first to keep one task from generating all of that source's ranks.
    exploded_ranks = expr("explode(sequence(before, before + count - 1))")
    return ranked, buckets.repartition(num_partitions, "stratum", "cell").withColumn(
        "rank", exploded_ranks
    )


def _to_unit_interval(hash_col: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 24) / 2**40 + 0.5


def _with_offsets(counts: DataFrame, bucket_col: str, *group_cols: str) -> DataFrame:
    """Add each bucket's row offset (`before`) and its group's `total`, given per-bucket counts."""
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy(bucket_col)) - col("count")
    return counts.withColumns(
        {"before": offset, "total": F.sum("count").over(group_window)}
    )


def _add_rank_fraction_and_range(
    ranked: DataFrame, num_ranges: int, seed: int
) -> DataFrame:
    """Add each rank's `fraction` and the range of the global order (`stretch`) that contains it."""
    # Use a per-source jitter, or all single-row sources would get the same fraction.
    jitter = _to_unit_interval(xxhash64(lit(seed), "stratum"))
    fraction = (col("rank") + jitter) / col("total")
    return ranked.withColumns(
        {"fraction": fraction, "stretch": floor(fraction * num_ranges)}
    )
