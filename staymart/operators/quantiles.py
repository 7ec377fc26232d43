"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` collect all of a group's values in one task. Here the rows are
reduced to a frequency table, which is ranked across tasks; a quantile is then a plain aggregate:

    rank_distinct_values(listings, "price", ["area"]).groupBy("area").agg(median(), quantile(0.99))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from staymart.functions.names import ColumnOrName, as_column
from staymart.operators.ordering import with_running_totals


def rank_distinct_values(
    df: DataFrame, value: ColumnOrName, keys: Sequence[str] = (), **partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct `value`, with its frequency and rank.

    `n` counts the value, `n_before` the group's smaller values and `n_total` all of its values.
    Nulls are kept with an `n` of 0 so that no group is dropped; the `rows` column does count them.
    `partial_aggs` are extra aggregates to roll up alongside the quantiles in the same pass.
    """
    frequencies = (
        df.withColumn("value", as_column(value))
        .groupBy(*keys, "value")
        .agg(
            expr("count(*) AS rows"),
            *(agg.alias(name) for name, agg in partial_aggs.items()),
        )
        .selectExpr("*", "nvl2(value, rows, 0) AS n", "double(value) * rows AS mass")
    )
    return with_running_totals(frequencies, ["n", "mass"], ["value"], keys)


def quantile(q: float, weight: str = "n") -> Column:
    """Aggregate ranked values into the quantile interpolated at position `q * (n - 1)`."""
    if not 0 <= q <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {q}.")
    position = f"({weight}_total - 1) * {float(q)!r}D"
    low, high = (
        f"max(if({weight} > 0 AND {weight}_before <= {round_fn}({position}), double(value), NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return expr(f"if({low} = {high}, {low}, {low} + ({high} - {low}) * {fraction})")


def median(weight: str = "n") -> Column:
    """Aggregate ranked values into the median, averaging the middle two for an even count."""
    return quantile(0.5, weight)


def mean(weight: str = "n") -> Column:
    """Aggregate a frequency table into the weighted mean of its values."""
    return expr(f"try_divide(sum(double(value) * {weight}), sum({weight}))")


def variance(weight: str = "n", sum_col: str = "mass") -> Column:
    """Aggregate ranked values into the sample variance, exactly 0 if all values are equal.

    Deviations are measured from the mean, derived from the total of `sum_col` (`value * weight`).
    """
    sum_sq = (
        f"sum({weight} * pow(value - try_divide({sum_col}_total, {weight}_total), 2))"
    )
    has_multiple_values = f"count_if({weight} > 0) > 1"
    return expr(
        f"if(sum({weight}) > 1, if({has_multiple_values}, {sum_sq}, 0) / (sum({weight}) - 1), NULL)"
    )


def scalar_quantile(ranked: DataFrame, q: float) -> Column:
    """Return the quantile of ungrouped ranked values as a literal; null if there are no values."""
    return lit(ranked.agg(quantile(q)).first()[0]).cast("double")


def trim_above_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """Keep the rows at or below a column's exact quantile, which is added as `<column>_cap`."""
    cap = scalar_quantile(rank_distinct_values(df, column), q)
    return df.filter(col(column) <= cap).withColumn(f"{column}_cap", cap)


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Return each group's exact median as `output_col`; null for a group with only nulls."""
    return (
        rank_distinct_values(df, value, keys)
        .groupBy(*keys)
        .agg(median().alias(output_col))
    )
