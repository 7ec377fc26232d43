"""Guest rating and demand analyses, using reviews as a proxy for bookings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, posexplode, trunc, when

from staymart.execution import checkpoint, measure
from staymart.functions.numeric import clip, percent, total
from staymart.functions.parsing import parse_date, parse_money, strip_white_space
from staymart.operators import distributions
from staymart.operators.lookup import join_lookup
from staymart.operators.ordering import with_row_number
from staymart.operators.quantiles import mean, median, rank_distinct_values
from staymart.operators.sampling import sample_rows
from staymart.plans.enrichment import AREA


class RatingDistribution:
    """Rating statistics derived from value counts that are computed in a single scan."""

    def __init__(self, listings: DataFrame, rating_col: str = "review_scores_rating"):
        self._ranked = rank_distinct_values(
            listings.filter(isnotnull(rating_col)), rating_col
        )

    def summary(self, thresholds: Sequence[float] = (4.5, 4.8)) -> DataFrame:
        """Return the count, median, mean and percentage of ratings at or above each threshold."""
        threshold_pcts = (
            percent(total("n", col("value") >= threshold), total("n")).alias(
                f"pct_at_least_{threshold}".replace(".", "_")
            )
            for threshold in thresholds
        )
        return self._ranked.agg(
            total("n").alias("n"),
            median().alias("median_rating"),
            mean().alias("mean_rating"),
            *threshold_pcts,
        )

    def histogram(self, bins: int = 30) -> DataFrame:
        return distributions.histogram(self._ranked, bins)


def review_price_sample(
    listings: DataFrame, size: int = 2000, seed: int = 42, price_cap: float = 10_000.0
) -> DataFrame:
    """Sample raw listings for a scatter plot of price against review count."""
    eligible = listings.filter("price IS NOT NULL AND number_of_reviews > 0")
    sampled = sample_rows(
        eligible.select("id", "number_of_reviews", "price"), size, seed
    )
    capped_price = clip(parse_money("price"), upper=price_cap)
    return sampled.select("id", "number_of_reviews", capped_price.alias("capped_price"))


def monthly_review_demand(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Count distinct reviews, reviewers and listings per area and month.

    Unmatched listings get a null area. Exact counts shuffle up to three rows per review, so those
    rows carry a numeric area id, and area names are joined back after aggregation.
    """
    listing_areas = listings.groupBy(col("id").alias("listing_id")).agg(
        F.min(strip_white_space(AREA)).alias(AREA)
    )
    reviews_with_month = reviews.filter("id IS NOT NULL").select(
        "listing_id",
        "id",
        "reviewer_id",
        trunc(parse_date("date"), "month").alias("month_start"),
    )
    listings_with_area = checkpoint(listing_areas.filter(isnotnull(AREA)))
    area_lookup = measure(
        with_row_number(listings_with_area.select(AREA).distinct(), [AREA], "area_id")
    )
    area_ids = join_lookup(listings_with_area, area_lookup, [AREA]).drop(AREA)
    enriched_reviews = join_lookup(reviews_with_month, area_ids, ["listing_id"]).filter(
        "month_start IS NOT NULL"
    )
    id_cols_by_alias = {
        "n_reviews": "id",
        "n_reviewers": "reviewer_id",
        "n_listings": "listing_id",
    }
    counts = _count_distinct_ids(
        enriched_reviews, ["area_id", "month_start"], id_cols_by_alias
    )
    # One row per area and month rules out skew, and checking `counts` for it would compute it twice.
    counts_with_area = join_lookup(
        counts, area_lookup, ["area_id"], key_rows=area_lookup.frame
    )
    return counts_with_area.select(AREA, "month_start", *id_cols_by_alias)


def _count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_cols_by_alias: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null ids per group. `id_cols_by_alias` maps output names to id columns.

    Multiple `count_distinct` calls would shuffle one field per id column in every row; here the
    ids share a single field. Rows are still partitioned by value, so a large group is counted
    across many tasks.
    """
    exploded = df.select(
        *keys, posexplode(array(*id_cols_by_alias.values())).alias("kind", "value")
    )
    count_exprs = (
        count(when(col("kind") == index, col("value"))).alias(name)
        for index, name in enumerate(id_cols_by_alias)
    )
    return exploded.distinct().groupBy(*keys).agg(*count_exprs)
