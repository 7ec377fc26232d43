"""Lookup joins that are robust to skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from staymart.execution import Measured, checkpoint, measure, shuffle_partitions
from staymart.functions.names import quoted
from staymart.operators.columns import union_all

# Hot keys are salted into splits much smaller than an average partition, so hashing several
# splits to the same partition does not cause skew.
_SPLITS_PER_PARTITION = 16
# Rows are counted per hash slot rather than per key to bound the aggregation size. With this
# many slots, few other keys collide with a hot key and get replicated along with it.
_SLOTS_PER_SPLIT = 16
# Maximum build-side size per task for a shuffle hash join.
_HASHED_BYTES_PER_TASK = 64 * 2**20


def join_lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    *,
    how: str = "left",
    nulls_match: bool = False,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to the lookup `table` on `keys`, using a `left` or `inner` join.

    `table` must have one row per key, and its size determines the join strategy. Within the
    broadcast threshold it is broadcast, which avoids shuffling `rows`. Otherwise hot keys are
    salted and a shuffle hash join is used, or a sort-merge join if a partition of `table` would
    not fit in memory. `key_rows` is a materialized copy of the key columns of `rows`, which saves
    a scan when detecting hot keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}.")
    measured = table if isinstance(table, Measured) else measure(table)
    if measured.fits_broadcast:
        return _join(rows, broadcast(measured.frame), keys, how, nulls_match)
    salted_rows, salted_table = _salt_hot_keys(
        rows, measured.frame, keys, key_rows or rows
    )
    fits_memory = measured.bytes <= _HASHED_BYTES_PER_TASK * shuffle_partitions(
        rows.sparkSession
    )
    salted_table = salted_table.hint("shuffle_hash" if fits_memory else "merge")
    return _join(salted_rows, salted_table, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


class LookupTable(NamedTuple):
    """A lookup table for `join_lookups`. `otherwise` fills its added columns for unmatched rows."""

    table: Measured
    keys: Sequence[str]
    nulls_match: bool = False
    otherwise: bool | float | str | None = None

    @property
    def added(self) -> list[str]:
        return [name for name in self.table.frame.columns if name not in self.keys]

    def attach(self, rows: DataFrame, **options) -> DataFrame:
        return join_lookup(
            rows, self.table, self.keys, nulls_match=self.nulls_match, **options
        )


def join_lookups(
    rows: DataFrame, lookups: Sequence[LookupTable], key_rows: DataFrame | None = None
) -> DataFrame:
    """Left join `rows` to each lookup table, shuffling the full rows at most once.

    If several tables are too large to broadcast, they are first combined using only the key
    columns. Passing a materialized copy of those as `key_rows` means `rows` is scanned only once.
    Lookup columns replace columns of the same name in `rows`.
    """
    added_cols = [name for lookup in lookups for name in lookup.added]
    rows = rows.drop(*added_cols)
    large_lookups = [lookup for lookup in lookups if not lookup.table.fits_broadcast]
    if len(large_lookups) > 1:
        large_lookups = [_combine_lookup_tables(key_rows or rows, large_lookups)]
    joined = rows
    for lookup in [
        *large_lookups,
        *(lookup for lookup in lookups if lookup.table.fits_broadcast),
    ]:
        joined = lookup.attach(joined, key_rows=key_rows)
    for lookup in lookups:
        if lookup.otherwise is not None:
            joined = joined.fillna(lookup.otherwise, lookup.added)
    return (
        joined.selectExpr(*map(quoted, [*rows.columns, *added_cols]))
        if large_lookups
        else joined
    )


def _combine_lookup_tables(
    rows: DataFrame, lookups: Sequence[LookupTable]
) -> LookupTable:
    keys = list(dict.fromkeys(key for lookup in lookups for key in lookup.keys))
    matches = union_all(
        lookup.attach(rows.select(*keys), how="inner") for lookup in lookups
    )
    aggregates = (
        F.max(name).alias(name) for lookup in lookups for name in lookup.added
    )
    return LookupTable(
        measure(matches.groupBy(*keys).agg(*aggregates)), keys, nulls_match=True
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        equal_null(key, alias) if nulls_match else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in proportion to their frequency, and replicate their lookup rows per salt."""
    n_splits = _SPLITS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    slot = pmod(xxhash64(*typed_keys), lit(n_splits * _SLOTS_PER_SPLIT))

    counts = checkpoint(key_rows.groupBy(slot.alias("_slot")).count())
    fraction = col("count") / counts.agg(F.sum("count")).scalar()
    # Each hot slot holds more than 1/n_splits of the rows, so there are fewer than `n_splits`.
    hot_slots = counts.select(
        "_slot", ceil(fraction * n_splits).alias("_salts")
    ).filter("_salts > 1")
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_slot", slot).join(
            broadcast(hot_slots), "_slot", "left"
        )
        return joined.withColumn("_salt", salt).drop("_slot", "_salts")

    # Salts must be deterministic across task retries. The first non-key bigint column, usually
    # an id, spreads most rows; the input partition id also spreads duplicate rows.
    id_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if dtype == "bigint" and name not in keys
    ]
    return (
        with_salt(rows, pmod(F.hash(spark_partition_id(), *id_cols[:1]), n_salts)),
        with_salt(table, explode(sequence(lit(0), n_salts - 1))),
    )
