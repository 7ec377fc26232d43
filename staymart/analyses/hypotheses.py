"""Five market hypothesis tests, and confidence intervals for mean prices.

Prices are far from normally distributed, so cohort pairs are compared with a rank test. At this
sample size almost any difference is significant, so the report gives an effect size with each
p-value.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekday

from staymart.execution import run_concurrently
from staymart.functions.parsing import parse_date, parse_flag, parse_money
from staymart.operators import inference
from staymart.operators.columns import union_with_label
from staymart.operators.ordering import desc_with_tie_breaker

# Areas with fewer listings are too small for reliable statistics.
MIN_AREA_ROWS = 30

_SATURDAY = 5
_SIGNIFICANCE_COLUMNS = ("p_value", "significant")


class CohortComparison(NamedTuple):
    """A comparison of two cohorts. The one-sided alternative is that the first cohort is greater."""

    cohorts: DataFrame
    two_sided: bool

    def rank_test(self) -> DataFrame:
        result = inference.mann_whitney(self.cohorts, self.two_sided)
        return result.select(
            "n1", "n2", "median1", "median2", "u", "z", *_SIGNIFICANCE_COLUMNS
        )

    def effect_size(self) -> DataFrame:
        result = inference.with_cohens_d(inference.compute_cohort_moments(self.cohorts))
        return result.drop("variance1", "variance2")

    def finding(self) -> DataFrame:
        result = inference.with_cohens_d(
            inference.mann_whitney(self.cohorts, self.two_sided)
        )
        return result.selectExpr(
            "n1 + n2 AS n",
            "u AS statistic",
            *_SIGNIFICANCE_COLUMNS,
            "cohens_d AS effect_size",
            "effect_label",
        )


def compare_room_type_prices(summary: DataFrame) -> CohortComparison:
    """H1: entire homes cost more than private rooms."""
    homes_and_rooms = summary.filter(
        col("room_type").isin("Entire home/apt", "Private room")
    )
    cohorts = inference.assign_cohorts(
        homes_and_rooms, "price", col("room_type") == "Entire home/apt"
    )
    return CohortComparison(cohorts, two_sided=False)


def compare_superhost_ratings(listings: DataFrame) -> CohortComparison:
    """H2: superhost listings are rated higher than those of other hosts."""
    is_superhost = parse_flag("host_is_superhost")
    cohorts = inference.assign_cohorts(listings, "review_scores_rating", is_superhost)
    return CohortComparison(cohorts, two_sided=False)


def compare_prices_by_review_count(summary: DataFrame) -> CohortComparison:
    """H3: listings with more than ten reviews are priced differently."""
    cohorts = inference.assign_cohorts(summary, "price", col("number_of_reviews") > 10)
    return CohortComparison(cohorts, two_sided=True)


def compare_area_prices(summary: DataFrame, min_rows: int = MIN_AREA_ROWS) -> DataFrame:
    """H4: mean prices differ between areas with at least `min_rows` listings, priced or not."""
    area_moments = inference.compute_group_moments(summary, "neighbourhood", "price")
    result = inference.one_way_anova(area_moments.filter(col("rows") >= min_rows))
    return result.withColumnRenamed("n_values", "n_prices")


def compare_weekend_prices(calendar: DataFrame) -> CohortComparison:
    """H5: Saturday and Sunday nights are priced differently."""
    is_weekend = weekday(parse_date("date")) >= _SATURDAY
    priced_nights = calendar.filter("price IS NOT NULL")
    cohorts = inference.assign_cohorts(priced_nights, parse_money("price"), is_weekend)
    return CohortComparison(cohorts, two_sided=True)


def effect_sizes(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute Cohen's d for H1 to H3."""
    comparisons = {
        "H1": compare_room_type_prices(summary),
        "H2": compare_superhost_ratings(listings),
        "H3": compare_prices_by_review_count(summary),
    }
    return union_with_label(
        {name: comparison.effect_size() for name, comparison in comparisons.items()},
        "hypothesis",
    )


def report(summary: DataFrame, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Test H1 to H5 and return one row per hypothesis.

    A test that cannot be computed returns nulls and does not block the others.
    """
    tasks = {
        "H1": lambda: compare_room_type_prices(summary).finding(),
        "H2": lambda: compare_superhost_ratings(listings).finding(),
        "H3": lambda: compare_prices_by_review_count(summary).finding(),
        "H4": lambda: compare_area_prices(summary).selectExpr(
            "n_prices AS n",
            "f_statistic AS statistic",
            *_SIGNIFICANCE_COLUMNS,
            "eta_squared AS effect_size",
            "effect_label",
        ),
        "H5": lambda: compare_weekend_prices(calendar).finding(),
    }
    results = run_concurrently(summary.sparkSession, tasks.values())
    return union_with_label(dict(zip(tasks, results)), "hypothesis")


def price_intervals(
    summary: DataFrame, group_col: str, largest: int | None = None
) -> DataFrame:
    """Compute 95% confidence intervals for mean price per group, or for the `largest` groups only."""
    group_moments = inference.compute_group_moments(summary, group_col, "price")
    if largest is not None:
        group_moments = group_moments.orderBy(
            *desc_with_tie_breaker("rows", group_col)
        ).limit(largest)
    column_mapping = {"rows": "n_listings", "mean": "mean_price"}
    return inference.with_confidence_intervals(group_moments).withColumnsRenamed(
        column_mapping
    )
