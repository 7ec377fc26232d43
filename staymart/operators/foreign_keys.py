"""Referential integrity checks without joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from staymart.functions.numeric import total
from staymart.operators.columns import union_all


def check_foreign_keys(
    parent: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null keys, orphans and unreferenced parent keys for each child table.

    Each DataFrame must contain only its key column. All keys are counted in one aggregation, so
    the parent is scanned once and hot keys are partially aggregated before the shuffle.
    """
    dfs = [parent, *children.values()]
    keys_df = union_all(
        df.toDF("key").withColumn("source", lit(source))
        for source, df in enumerate(dfs)
    )
    key_counts = keys_df.groupBy("key").agg(
        *(
            expr(f"count_if(source = {source}) AS rows{source}")
            for source in range(len(dfs))
        )
    )
    in_parent = expr("key IS NOT NULL AND rows0 > 0")
    is_orphan = expr("key IS NOT NULL AND rows0 = 0")
    child_metrics = []
    for source, name in enumerate(children, start=1):
        row_count = col(f"rows{source}")
        child_metrics.append(
            struct(
                lit(name).alias("child_table"),
                total(row_count).alias("child_rows"),
                total(row_count, isnull("key")).alias("null_key_rows"),
                total(row_count, is_orphan).alias("orphan_rows"),
                count_if(is_orphan & (row_count > 0)).alias("orphan_keys"),
                count_if(in_parent & (row_count == 0)).alias("unused_parent_keys"),
            )
        )
    return key_counts.agg(array(*child_metrics).alias("findings")).select(
        inline("findings")
    )
