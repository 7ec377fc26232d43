"""Null-preserving expressions for rounding, ratios and binning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, var_samp, when

from staymart.functions.names import ColumnOrName, as_column


def round_half_even(value: Column, digits: int) -> Column:
    """Round to `digits` decimal places by scaling, with ties rounded to even.

    This rounds the binary value. `bround` rounds the decimal representation, so it turns 1.015,
    which is stored as 1.01499..., into 1.02.
    """
    return rint(value * 10**digits) / 10**digits


def round_half_away(value: Column, digits: int) -> Column:
    """Round to `digits` decimal places by scaling, with ties rounded away from zero."""
    return F.round(value * 10**digits) / 10**digits


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return try_divide(numerator, denominator) * 100


def total(count_col: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `count_col` over the rows that match `condition`, returning 0 if there are none."""
    counts = count_col if condition is None else when(condition, as_column(count_col))
    return coalesce(F.sum(counts), lit(0))


def sample_variance(value: ColumnOrName) -> Column:
    """Compute the sample variance, returning exactly 0 when all values are equal.

    `var_samp` alone can leave floating-point error when it merges partial aggregates.
    """
    return var_samp(value) * (F.min(value) != F.max(value)).cast("int")


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value, preserving nulls. `greatest` and `least` would replace them with the bound."""
    clipped = value
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = when(value > upper, upper).otherwise(clipped)
    return clipped


def assign_band(value: ColumnOrName, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label of the band with the highest lower bound at or below `value`."""
    value = as_column(value)
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return coalesce(
        *(when(value >= lower_bounds[label], label) for label in labels_desc)
    )
