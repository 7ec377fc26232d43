"""Host segmentation by portfolio size, and supply concentration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from staymart.functions.numeric import assign_band, percent, total
from staymart.operators.ordering import first_non_null

# Minimum listing count for each portfolio band.
PORTFOLIO_BANDS = {
    "Single (1)": 1,
    "Small (2-5)": 2,
    "Medium (6-20)": 6,
    "Large (20+)": 21,
}


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Return each host's listing count, band, and first non-null name and superhost status."""
    return (
        listings.filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(
            first_non_null("host_name", "id").alias("host_name"),
            count("*").alias("total_listings"),
            first_non_null("host_is_superhost", "id").alias("is_superhost"),
        )
        .withColumn("host_type", assign_band("total_listings", PORTFOLIO_BANDS))
    )


def host_segments(listings: DataFrame) -> DataFrame:
    """Count hosts and their listings per portfolio band."""
    return (
        host_portfolio(listings)
        .groupBy("host_type")
        .agg(count("*").alias("n_hosts"), F.sum("total_listings").alias("n_listings"))
    )


def supply_concentration(listings: DataFrame) -> DataFrame:
    """Return a one-row summary of single-listing hosts and large operators.

    Total supply includes listings with a null `host_id`.
    """
    listing_count = col("count")
    has_host = isnotnull("host_id")
    is_large = has_host & (listing_count >= PORTFOLIO_BANDS["Large (20+)"])
    total_hosts, single_hosts, large_hosts = map(
        count_if, (has_host, has_host & (listing_count == 1), is_large)
    )
    return (
        listings.groupBy("host_id")
        .count()
        .agg(
            total_hosts.alias("total_hosts"),
            single_hosts.alias("single_hosts"),
            (total_hosts - single_hosts).alias("multi_hosts"),
            percent(single_hosts, total_hosts).alias("single_host_pct"),
            large_hosts.alias("large_hosts"),
            percent(large_hosts, total_hosts).alias("large_host_pct"),
            total(listing_count, is_large).alias("large_listings"),
            percent(total(listing_count, is_large), total(listing_count)).alias(
                "large_listing_pct"
            ),
        )
    )
