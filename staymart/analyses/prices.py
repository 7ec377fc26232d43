"""Nightly price distributions for listings whose `price` column is already numeric.

A few extreme outliers would push all other prices into a single bin, so each chart table has two
variants: `all` prices, and `trimmed` prices at or below the 99th percentile.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
)

from staymart.execution import run_concurrently
from staymart.operators import distributions
from staymart.operators.columns import union_with_label
from staymart.operators.ordering import desc_with_tie_breaker, with_row_number
from staymart.operators.quantiles import (
    median,
    compute_group_medians,
    quantile,
    scalar_quantile,
    rank_distinct_values,
)

TRIM_QUANTILE = 0.99


class PriceDistribution:
    """Price statistics derived from value counts that are computed in a single scan."""

    def __init__(self, listings: DataFrame):
        self._ranked = rank_distinct_values(
            listings.filter("price IS NOT NULL"), "price"
        )

    def quantiles(self) -> DataFrame:
        return self._ranked.agg(
            expr("coalesce(sum(n), 0) AS n"),
            median().alias("median_price"),
            quantile(0.95).alias("p95_price"),
            quantile(0.99).alias("p99_price"),
            F.max("value").alias("max_price"),
        )

    def histogram(self, bins: int = 50) -> DataFrame:
        return self._both_variants(partial(distributions.histogram, bins=bins))

    def density_curve(self, points: int = 200) -> DataFrame:
        return self._both_variants(partial(distributions.density_curve, points=points))

    def _both_variants(
        self, build_chart: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        counts = self._ranked.select("value", "n")
        price_cap = scalar_quantile(self._ranked, TRIM_QUANTILE)
        variants = {"all": counts, "trimmed": counts.filter(col("value") <= price_cap)}
        charts = run_concurrently(
            counts.sparkSession, [partial(build_chart, df) for df in variants.values()]
        )
        return union_with_label(dict(zip(variants, charts)), "variant")


def median_price_ranking(listings: DataFrame, group_col: str) -> DataFrame:
    """Rank all non-null groups by exact median price, highest first."""
    medians = compute_group_medians(
        listings.filter(isnotnull(group_col)), [group_col], "price", "median_price"
    )
    return with_row_number(
        medians, desc_with_tie_breaker("median_price", group_col), dtype="int"
    )


def approximate_price_quantiles(
    listings: DataFrame,
    group_col: str,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate price percentiles per non-null group, with rank error at most n / `accuracy`.

    Only one sketch per group and task is shuffled.
    """
    approx_prices = percentile_approx("price", [p / 100 for p in percentiles], accuracy)
    percentile = get(lit(list(percentiles)), "place")
    return (
        listings.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(count("price").alias("n"), approx_prices.alias("prices"))
        .select(group_col, "n", posexplode("prices").alias("place", "approx_price"))
        .select(group_col, percentile.alias("percentile"), "n", "approx_price")
    )
