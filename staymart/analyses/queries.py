"""Named market analyses over a folder of typed, uncleaned tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from staymart.analyses import (
    correlations,
    demand,
    geography,
    hosts,
    hypotheses,
    nights,
    prices,
)
from staymart.analyses.overview import write_market_overview
from staymart.operators.groups import count_rows_per_group, keep_large_groups
from staymart.operators.ordering import (
    desc_with_tie_breaker,
    with_row_number,
    get_top_rows,
)
from staymart.operators.quantiles import trim_above_quantile
from staymart.plans.cleaning import standardize
from staymart.plans.enrichment import AREA
from staymart.sources.tables import read_table, read_tables
from staymart.storage import create_scratch_folder

logger = logging.getLogger(__name__)


def _read_summary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings_summary")


def _read_listings(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    return read_table(spark, folder, "listings_detailed", where)


def _read_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_calendar")


def _read_market_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(
        spark, folder, "listings_summary", "listings_detailed", "listing_calendar"
    )


def market_overview_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the market overview's chart tables and return its summary metrics."""
    return write_market_overview(
        *_read_market_tables(spark, folder),
        output or create_scratch_folder(spark, "overview")
    )


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median, 95th percentile, 99th percentile and maximum price."""
    return prices.PriceDistribution(_read_summary(spark, folder)).quantiles()


def price_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the listings that are priced at or below the exact 99th percentile."""
    listings = _read_summary(spark, folder).select("id", "price")
    return trim_above_quantile(listings, "price", prices.TRIM_QUANTILE)


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count prices in 50 equal-width bins, with and without the top percentile."""
    return prices.PriceDistribution(_read_summary(spark, folder)).histogram()


def price_density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the smoothed price density at 200 points, with and without the top percentile."""
    return prices.PriceDistribution(_read_summary(spark, folder)).density_curve()


def median_price_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the room types by their exact median price."""
    return prices.median_price_ranking(_read_summary(spark, folder), "room_type")


def approx_area_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each area's price quartiles and upper tail using quantile sketches."""
    return prices.approximate_price_quantiles(
        standardize(_read_listings(spark, folder)), AREA
    )


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Measure rating inflation: the median, the mean and the shares of top ratings."""
    return demand.RatingDistribution(_read_listings(spark, folder)).summary()


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings in 30 equal-width bins."""
    return demand.RatingDistribution(_read_listings(spark, folder)).histogram()


def review_price_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample 2,000 priced, reviewed listings to compare reviews with price."""
    return demand.review_price_sample(_read_listings(spark, folder))


def monthly_review_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews per area and month, as a proxy for bookings."""
    return demand.monthly_review_demand(
        *read_tables(spark, folder, "reviews", "listings_detailed")
    )


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's listing count and portfolio band."""
    return hosts.host_portfolio(_read_listings(spark, folder))


def host_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count hosts and their listings in each portfolio band."""
    return hosts.host_segments(_read_listings(spark, folder))


def supply_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the share of single-listing hosts, and the supply that large operators control."""
    return hosts.supply_concentration(_read_listings(spark, folder))


def located_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that have both coordinates, as points for a map."""
    return geography.select_located_listings(
        _read_listings(spark, folder, geography.has_coordinates())
    )


def coordinate_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings with coordinates and compute their bounding box."""
    return geography.coordinate_extent(
        _read_listings(spark, folder, geography.has_coordinates())
    )


def listing_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings per 0.01-degree grid cell, for a heat map."""
    return geography.density_grid(
        _read_listings(spark, folder, geography.has_valid_coordinates())
    )


def top_areas_by_median_price(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the areas with the highest median price (five by default)."""
    medians = geography.area_median_prices(_read_listings(spark, folder))
    return get_top_rows(
        medians, desc_with_tie_breaker("median_price", "neighbourhood"), count
    )


def price_by_centre_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median price by distance from each city's centre."""
    listings, cities = read_tables(spark, folder, "listings_detailed", "city_registry")
    return geography.price_by_centre_distance(listings, cities)


def area_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all areas by their number of listings."""
    area_counts = count_rows_per_group(
        _read_summary(spark, folder), "neighbourhood", "n_listings"
    )
    return with_row_number(
        area_counts, desc_with_tie_breaker("n_listings", "neighbourhood")
    )


def area_size_filter(
    spark: SparkSession, folder: str, min_rows: int = hypotheses.MIN_AREA_ROWS
) -> DataFrame:
    """Keep the listings in areas that are large enough for reliable statistics."""
    listings = _read_summary(spark, folder).select("id", "neighbourhood", "price")
    filtered = keep_large_groups(listings, "neighbourhood", min_rows, "area_rows")
    logger.info(
        "Kept %d areas with %d listings; excluded %d areas and %d listings.",
        filtered.kept_groups,
        filtered.kept_rows,
        filtered.excluded_groups,
        filtered.excluded_rows,
    )
    return filtered.rows


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize calendar data quality: size, missing prices and availability flags."""
    return nights.summarize_coverage(_read_calendar(spark, folder))


def calendar_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for calendar prices and stay limits."""
    return nights.describe_calendar(_read_calendar(spark, folder))


def calendar_occupancy_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each listing's occupancy and revenue from its calendar."""
    return nights.occupancy_and_revenue(_read_calendar(spark, folder))


def seasonal_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly trend in nightly prices and availability."""
    return nights.seasonal_trend(_read_calendar(spark, folder))


def entire_home_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether entire homes cost more than private rooms."""
    return hypotheses.compare_room_type_prices(_read_summary(spark, folder)).rank_test()


def superhost_rating_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the listings of superhosts are rated higher than others."""
    return hypotheses.compare_superhost_ratings(
        _read_listings(spark, folder)
    ).rank_test()


def review_count_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether listings with more than ten reviews are priced differently."""
    return hypotheses.compare_prices_by_review_count(
        _read_summary(spark, folder)
    ).rank_test()


def area_price_anova(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether mean prices differ between areas (ANOVA) and report the variance explained."""
    return hypotheses.compare_area_prices(_read_summary(spark, folder))


def weekend_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether weekend and weekday nights are priced differently."""
    return hypotheses.compare_weekend_prices(_read_calendar(spark, folder)).rank_test()


def cohort_effect_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effect size (Cohen's d) for three cohort comparisons."""
    summary, listings = read_tables(
        spark, folder, "listings_summary", "listings_detailed"
    )
    return hypotheses.effect_sizes(summary, listings)


def hypothesis_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five hypothesis tests and report significance and effect size."""
    return hypotheses.report(*_read_market_tables(spark, folder))


def price_interval_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for the mean price of each room type."""
    return hypotheses.price_intervals(_read_summary(spark, folder), "room_type").drop(
        "n_listings"
    )


def price_interval_top_areas(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Compute 95% confidence intervals for mean price in the areas with the most listings."""
    return hypotheses.price_intervals(
        _read_summary(spark, folder), "neighbourhood", largest=count
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among price and six other listing features."""
    return correlations.compute_correlation_matrix(_read_listings(spark, folder))


def price_correlates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank six listing features by the strength of their correlation with price."""
    return correlations.rank_price_correlations(_read_listings(spark, folder))
